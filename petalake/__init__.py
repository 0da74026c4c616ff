"""Spark jobs for medallion tables, a species classifier and pipeline monitoring."""

__version__ = "0.1.0"
