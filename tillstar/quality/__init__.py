"""Data quality checks for each layer, and quality gates that quarantine invalid rows and files."""
