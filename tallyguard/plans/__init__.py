"""Bronze, silver and gold layer transformations and data quality checks."""
