"""Scores and exports for the reporting tool."""
