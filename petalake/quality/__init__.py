"""Data quality checks for each layer, and audits of batches, sources and labels."""
