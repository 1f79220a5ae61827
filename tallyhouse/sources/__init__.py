"""Export ingestion and table storage."""
