"""Data quality rules. All rules in a list are evaluated in a single aggregation, globally or per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from petalake.functions.numbers import (
    all_of,
    count_true,
    is_missing,
    nan_to_null,
    ratio_or_zero,
)

ERROR = "error"
WARN = "warn"


class QualityError(ValueError):
    """Raised when a blocking data quality check fails."""


@dataclass(frozen=True)
class Rule:
    """A data quality metric and the thresholds it must meet. A null metric fails.

    ``figure`` builds the metric's aggregate expression from the schema. Only ``ERROR`` rules affect
    the overall verdict. A rule with ``needs_shuffle`` set cannot be observed during a write.
    ``merge`` is an optional aggregate that combines partial metrics into the metric for the full table.
    ``only_reads`` names a column if the metric depends only on that column's distinct values.
    """

    name: str
    figure: Callable[[StructType], Column]
    at_least: float | None = None
    at_most: float | None = None
    above: float | None = None
    severity: str = ERROR
    needs_shuffle: bool = False
    merge: Callable[[Column], Column] | None = None
    only_reads: str | None = None

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARN):
            raise ValueError(
                f"Severity must be {ERROR!r} or {WARN!r}, not {self.severity!r}"
            )

    def named(self, name: str) -> Rule:
        """Return a copy of this rule with a new name."""
        return replace(self, name=name)

    def as_warning(self) -> Rule:
        """Return a copy of this rule with ``WARN`` severity, which does not affect the overall verdict."""
        return replace(self, severity=WARN)

    def passes(self) -> Column:
        """Build this rule's pass condition, to be evaluated on the output of ``observe``."""
        metric = col(self.name)
        bounds = (
            (self.at_least, metric.__ge__),
            (self.at_most, metric.__le__),
            (self.above, metric.__gt__),
        )
        return metric.isNotNull() & all_of(
            compare(bound) for bound, compare in bounds if bound is not None
        )


def missing_cell(schema: StructType, column: str) -> Column:
    """Check for null, or NaN in a floating-point column. Always true if the column is not in the schema."""
    if column not in schema.names:
        return lit(True)
    is_floating = isinstance(schema[column].dataType, (DoubleType, FloatType))
    return is_missing(col(column)) if is_floating else col(column).isNull()


def _column_or_null(schema: StructType, column: str) -> Column:
    return col(column) if column in schema.names else lit(None)


def _numeric_min(schema: StructType, column: str) -> Column:
    return F.min(nan_to_null(_column_or_null(schema, column).try_cast("double")))


def _sum_or_zero(counts: Column) -> Column:
    return coalesce(F.sum(counts), lit(0))


def row_count(at_least: int | None = None, at_most: int | None = None) -> Rule:
    """Check that the row count is within the given bounds."""
    return Rule(
        "row_count", lambda _: count("*"), at_least, at_most, merge=_sum_or_zero
    )


def no_missing_values(columns: Sequence[str]) -> Rule:
    """Check that the number of null or NaN values in ``columns`` is zero."""

    def build_metric(schema: StructType) -> Column:
        return _sum_or_zero(
            count_true(missing_cell(schema, column) for column in columns)
        )

    return Rule("missing_cells", build_metric, at_most=0, merge=_sum_or_zero)


def missing_share(column: str, at_most: float) -> Rule:
    """Check that the fraction of rows where ``column`` is null or NaN does not exceed ``at_most``."""

    def build_metric(schema: StructType) -> Column:
        return ratio_or_zero(count_if(missing_cell(schema, column)), count("*"))

    return Rule(f"{column}_missing_share", build_metric, at_most=at_most)


def distinct_values(
    column: str, at_least: int | None = None, at_most: int | None = None
) -> Rule:
    """Check that the number of distinct non-null values is within the given bounds."""

    def build_metric(schema: StructType) -> Column:
        return count_distinct(_column_or_null(schema, column))

    return Rule(
        f"{column}_count",
        build_metric,
        at_least,
        at_most,
        needs_shuffle=True,
        only_reads=column,
    )


def required_values(column: str, values: Sequence[str]) -> Rule:
    """Check that all ``values`` occur in ``column``. The metric is the number found."""

    def build_metric(schema: StructType) -> Column:
        return count_true(
            bool_or(_column_or_null(schema, column) == value) for value in values
        )

    return Rule(
        f"required_{column}", build_metric, at_least=len(values), only_reads=column
    )


def allowed_values(column: str, values: Sequence[str]) -> Rule:
    """Check that every non-null value is in ``values``. The metric is the number of violating rows."""
    return Rule(
        f"unexpected_{column}",
        lambda schema: count_if(~_column_or_null(schema, column).isin(*values)),
        at_most=0,
    )


def values_between(column: str, low: float, high: float) -> Rule:
    """Check that values are within the inclusive bounds. The metric is the number of out-of-range rows."""

    def build_metric(schema: StructType) -> Column:
        return count_if(~_column_or_null(schema, column).between(low, high))

    return Rule(f"{column}_out_of_range", build_metric, at_most=0)


def positive_minimums(columns: Sequence[str]) -> Rule:
    """Check that every column has a non-null, positive minimum. The metric is the number of columns that do."""

    def build_metric(schema: StructType) -> Column:
        return count_true(_numeric_min(schema, column) > 0 for column in columns)

    return Rule("positive_minimums", build_metric, at_least=len(columns))


def least_value(columns: Sequence[str], above: float) -> Rule:
    """Check that the minimum across ``columns``, ignoring null and NaN, is greater than ``above``."""

    def build_metric(schema: StructType) -> Column:
        return array_min(array(*(_numeric_min(schema, column) for column in columns)))

    return Rule("least_value", build_metric, above=above, merge=F.min)


def required_columns(columns: Sequence[str]) -> Rule:
    """Check that the schema contains all ``columns``. The metric is the number of missing columns."""
    return Rule(
        "required_columns",
        lambda schema: lit(len(set(columns) - set(schema.names))),
        at_most=0,
    )


def exact_columns(columns: Sequence[str]) -> Rule:
    """Check that the schema has exactly ``columns``, in order. The metric is 1 on a match and 0 otherwise."""
    return Rule(
        "exact_columns",
        lambda schema: lit(int(schema.names == list(columns))),
        at_least=1,
    )


def numeric_columns(columns: Sequence[str]) -> Rule:
    """Check that all ``columns`` are numeric. The metric is the number of missing or non-numeric columns."""

    def build_metric(schema: StructType) -> Column:
        return lit(
            len(
                set(columns)
                - {f.name for f in schema if isinstance(f.dataType, NumericType)}
            )
        )

    return Rule("numeric_columns", build_metric, at_most=0)


def figures(schema: StructType, rules: Sequence[Rule]) -> list[Column]:
    """Build each rule's metric expression, aliased to the rule name."""
    names = [rule.name for rule in rules]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"Give at least one rule, and each a name of its own: {names}")
    return [rule.figure(schema).alias(rule.name) for rule in rules]


def observe(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Compute the metrics, returning one row per group with a column named after each rule."""
    return df.groupBy(*by).agg(*figures(df.schema, rules))


def verdict(rules: Sequence[Rule]) -> Column:
    """Build a condition on the observed metrics that is true if every ``ERROR`` rule passed."""
    return all_of(rule.passes() for rule in rules if rule.severity == ERROR)


def failed_checks(rules: Sequence[Rule]) -> Column:
    """Build an array of the names of the ``ERROR`` rules that failed on the observed metrics."""
    names = (
        when(~rule.passes(), rule.name) for rule in rules if rule.severity == ERROR
    )
    return array_compact(array(*names).cast("array<string>"))


def build_check_results(
    metrics_df: DataFrame, rules: Sequence[Rule], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot metrics to one row per rule: check_name, severity, observed, passed and the overall verdict."""
    results = (
        struct(
            lit(rule.name).alias("check_name"),
            lit(rule.severity).alias("severity"),
            col(rule.name).cast("double").alias("observed"),
            rule.passes().alias("passed"),
        )
        for rule in rules
    )
    return metrics_df.select(
        *id_columns, inline(array(*results)), verdict(rules).alias("verdict")
    )


def run_checks(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the rules on the whole table, or on each group, and report one row per rule."""
    return build_check_results(observe(df, rules, by), rules, by)


def require_columns(
    df: DataFrame, columns: Sequence[str], *, in_order: bool = False
) -> None:
    """Raise ``QualityError`` if any of ``columns`` are missing or, with ``in_order``, out of order."""
    present = [column for column in df.columns if column in columns]
    if missing := [column for column in columns if column not in present]:
        raise QualityError(f"The input lacks the columns {missing}")
    if in_order and present != list(columns):
        raise QualityError(
            f"The input has its columns in the order {present}, not {list(columns)}"
        )
