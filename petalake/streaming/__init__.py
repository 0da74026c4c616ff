"""Structured Streaming versions of the batch jobs. They reuse the batch transformations, so results match."""
