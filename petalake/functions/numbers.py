"""Numeric predicates and conversions. The predicates never return null, so they are safe to negate."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    greatest,
    isnan,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    rpad,
    rtrim,
    stddev_samp,
    substr,
    translate,
    try_divide,
    when,
)

from petalake.functions.binding import let

# Valid numeric strings: no padding, thousands separators, units, NaN or infinity.
DECIMAL_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Capture groups: integer part, fractional part and exponent.
_NUMBER_PARTS = r"\A[+-]?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
_ORDINARY_NUMBER = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{1,2})?\z"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true."""
    return reduce(
        operator.add,
        (when(condition, 1).otherwise(0) for condition in conditions),
        lit(0),
    )


def is_missing(value: Column) -> Column:
    """Check whether the value is null or NaN."""
    return value.isNull() | isnan(value)


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def is_positive(value: Column) -> Column:
    """Check whether the value is positive. NaN is excluded explicitly because Spark orders it above every number."""
    return value.isNotNull() & (value > 0) & ~isnan(value)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Infinite values are preserved."""
    return when(~isnan(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent_to_one_decimal(count: Column, total: Column) -> Column:
    """Round ``100 * count / total`` half up to one decimal place, using integer arithmetic so ties are exact."""
    return integer_divide(2000 * count + total, 2 * total) / 10.0


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without the precision loss of a double."""
    return call_function("div", dividend, divisor)


def sample_stddev(value: Column) -> Column:
    """Aggregate to the sample standard deviation; exactly 0 for constant values, regardless of partitioning."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def is_decimal_number(text: Column) -> Column:
    """Check whether the entire string matches ``DECIMAL_NUMBER``."""
    return text.isNotNull() & text.rlike(rf"\A{DECIMAL_NUMBER}\z")


def parse_decimal_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null for invalid input such as ``True``, ``nan`` or ``1,5``."""
    return when(is_decimal_number(text), text.try_cast("double"))


def four_decimals(text: Column) -> Column:
    """Format a numeric string to four decimal places, rounding half away from zero; leave other text unchanged.

    The decimal digits are rounded directly, because casting to double could misround ties such as 0.00005.
    A number that overflows a double is formatted as ``inf``.
    """
    sign = when(text.startswith("-"), "-").otherwise("")
    decimal_text = when(
        text.rlike(_ORDINARY_NUMBER),
        F.abs(text.try_cast("decimal(38,4)")).cast("string"),
    )
    magnitude = F.abs(parse_decimal_number(text))
    fallback_text = (
        when(magnitude == 0, "0.0000")
        .when(magnitude == math.inf, "inf")
        .when(magnitude > 0, _round_digits_to_four_decimals(text))
    )
    return coalesce(concat(sign, coalesce(decimal_text, fallback_text)), text)


def _round_digits_to_four_decimals(text: Column) -> Column:
    """Round the absolute value using string operations, for numbers that exceed Spark's 38-digit decimals."""
    integer_part, fractional_part, exponent = (
        regexp_extract(text, _NUMBER_PARTS, group) for group in (1, 2, 3)
    )
    # The leading zero absorbs the carry when every retained digit is 9.
    digits = concat(lit("0"), integer_part, fractional_part)
    decimal_shift = coalesce(exponent.try_cast("double"), lit(0.0))
    precision = greatest(length(integer_part) + decimal_shift + 5, lit(0.0)).cast("int")
    should_round_up = substr(digits, precision + 1, lit(1)) >= "5"
    scaled_digits = let(
        rpad(digits, precision, "0"),
        lambda truncated: when(should_round_up, _increment_digits(truncated)).otherwise(
            truncated
        ),
    )
    return regexp_replace(
        concat(lit("00000"), scaled_digits), r"\A0*([0-9]+)([0-9]{4})\z", "$1.$2"
    )


def _increment_digits(digits: Column) -> Column:
    prefix = rtrim(digits, lit("9"))
    incremented_digit = translate(right(prefix, lit(1)), "012345678", "123456789")
    return rpad(
        concat(left(prefix, length(prefix) - 1), incremented_digit), length(digits), "0"
    )
