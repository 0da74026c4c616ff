"""Bronze, silver and gold layers, from raw file ingestion to per-species averages."""
