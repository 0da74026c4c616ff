"""Quality gate: update a source's published rows only when its new delivery passes the checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from petalake.operators.checks import Rule, failed_checks, figures, verdict
from petalake.operators.lookup import join_lookup
from petalake.operators.merge import insert_new, replace_groups
from petalake.quality.rules import DELIVERY_RULES
from petalake.sources.scratch import snapshot
from petalake.sources.warehouse import Warehouse

_DELIVERY_KEYS = ("source", "batch_id")


def publish_passing_deliveries(
    warehouse: Warehouse,
    bronze: DataFrame,
    target: str = "published",
    rules: Sequence[Rule] = DELIVERY_RULES,
) -> DataFrame:
    """Replace each source's published rows with its latest passing delivery, unless the published rows are newer.

    ``bronze`` must contain complete deliveries. Failing deliveries are not published and are recorded,
    with their failed checks, in ``<target>_refused``. Returns the published table.
    """
    recency = struct("delivered_at", "batch_id")
    delivered_at = F.max("ingestion_timestamp").alias("delivered_at")
    table = warehouse.table(target)
    with snapshot(
        bronze.groupBy(*_DELIVERY_KEYS).agg(
            delivered_at, *figures(bronze.schema, rules)
        )
    ) as metrics:
        rejects = metrics.rows.where(~verdict(rules)).withColumn(
            "failed_checks", failed_checks(rules)
        )
        insert_new(warehouse.table(f"{target}_refused"), rejects, _DELIVERY_KEYS)

        latest_passing = (
            metrics.rows.where(verdict(rules))
            .groupBy("source")
            .agg(F.max(recency).alias("last"))
        )
        with snapshot(latest_passing.select("source", "last.*")) as to_publish:
            replace_groups(
                table,
                join_lookup(bronze, to_publish, _DELIVERY_KEYS),
                ["source"],
                precedence=recency,
            )
    return table.read()
