"""Monthly refresh orchestration and the readiness checks that trigger it."""
