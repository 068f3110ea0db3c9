"""Machine learning jobs. Each also writes a table of evaluation metrics for its model."""
