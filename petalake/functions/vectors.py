"""Arithmetic on ``array<double>`` vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, concat, forall, lit, when, zip_with

from petalake.functions.numbers import is_finite


def dot_product(left: Column, right: Column) -> Column:
    """Return the dot product, or null unless both vectors are non-null, equal in length and entirely finite.

    Nulls and length mismatches make the sum null, and NaN or infinity make it non-finite. The
    elements are rescanned only in those cases, to distinguish invalid input from overflow.
    """
    return aggregate(
        zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double")),
        lit(0.0),
        lambda acc, product: acc + product,
        lambda total: when(
            is_finite(total) | forall(concat(left, right), is_finite), total
        ),
    )
