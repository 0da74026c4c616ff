"""Training, persistence and inference for the species classifier."""
