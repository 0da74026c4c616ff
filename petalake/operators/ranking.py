"""Top-N row selection, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def get_top_n_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    n: int,
    *,
    by: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order``, with a 1-based row number in the ``position`` column.

    Spark limits each input partition to ``n`` rows per group before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives all rows of a skewed group.
    """
    candidates_df = df if by else df.orderBy(*order).limit(n)
    ranked_df = candidates_df.withColumn(
        position, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.where(col(position) <= n)
