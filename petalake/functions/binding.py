"""Helpers that avoid re-evaluating expensive subexpressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark's subexpression elimination does not extend to the lambdas of array functions, so the
    value would otherwise be recomputed for every reference and every array element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for a ``select`` so that downstream filters read the result instead of recomputing it."""
    return explode(array(value))
