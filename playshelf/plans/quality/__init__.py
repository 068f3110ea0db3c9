"""Data quality checks: schema drift, row validation and completeness."""
