"""Raw zone ingestion and data quality checks."""
