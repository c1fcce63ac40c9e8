"""Reports on data quality, usage, power and energy."""
