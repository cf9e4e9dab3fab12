"""Load jobs, data quality checks and analyses for the long-format KPI table."""
