"""Operators that turn raw documents into training data for language models.

Operators read the ``text`` column. Metric operators add columns to their input, overwriting any
with the same name. Cleaning operators return exactly the input columns.
"""
