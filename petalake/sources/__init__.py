"""Data sources and sinks: inputs, published tables, exports and scratch storage."""
