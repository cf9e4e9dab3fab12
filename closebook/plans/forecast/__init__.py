"""Jobs that transform the planning system's extract into the published working forecast."""
