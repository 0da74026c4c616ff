"""Incremental bronze ingestion, with a ledger that tracks every delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, nullif, sha2, struct, when

from petalake.layers import deliveries
from petalake.monitoring.monitor import Monitor
from petalake.operators.lookup import join_lookup
from petalake.operators.merge import filter_new_rows
from petalake.schemas import LONG, STRING, TIMESTAMP, build_schema
from petalake.sources.inputs import conform_to_schema, create_empty_df
from petalake.sources.scratch import Snapshot, scratch_scope, snapshot
from petalake.sources.tables import Table
from petalake.sources.warehouse import Warehouse

LOADED = "loaded"
REJECTED = "refused"
DUPLICATE = "repeat"

LEDGER_SCHEMA = build_schema(
    file_id=LONG,
    path=STRING,
    arrived_at=TIMESTAMP,
    fingerprint=STRING,
    outcome=STRING,
    repeat_of=LONG,
)


@scratch_scope()
def load_new_files(
    warehouse: Warehouse, files: DataFrame, target: str = "bronze_history"
) -> None:
    """Append the rows of new CSV ``files`` to bronze, and record every new file in ``<target>_ledger``.

    A file with the same path and content as an earlier one is skipped as a duplicate. The ledger is written first,
    then files marked as loaded but missing from bronze are appended. A run can therefore be interrupted at any
    point and retried safely, and existing rows are never rewritten.
    """
    bronze = warehouse.table(target)
    ledger = warehouse.table(f"{target}_ledger")
    csv_files = deliveries.filter_by_format(files, "csv")
    fingerprint = sha2(concat_ws(" ", sha2("path", 256), sha2("content", 256)), 256)
    metadata = {"fingerprint": fingerprint, "readable": deliveries.has_exact_header()}
    with Monitor(warehouse).job("bronze_ingestion", output_table=target) as run:
        incoming_files = snapshot(
            csv_files.withColumns(metadata).select(
                "file_id", "path", "arrived_at", *metadata
            )
        )
        new_files = snapshot(filter_new_rows(ledger, incoming_files.rows, ["file_id"]))
        if new_files.row_count or not ledger.exists():
            ledger.append(_build_ledger_entries(new_files, ledger))

        loaded_ids = ledger.read().where(col("outcome") == LOADED).select("file_id")
        accepted_ids = join_lookup(
            loaded_ids, incoming_files.select("file_id"), ["file_id"], "semi"
        )
        pending_ids = snapshot(filter_new_rows(bronze, accepted_ids, ["file_id"]))
        if pending_ids.row_count or not bronze.exists():
            bronze.append(
                deliveries.csv_rows(
                    join_lookup(csv_files, pending_ids, ["file_id"], "semi")
                )
            )
        run.metrics |= {
            "new_files": new_files.row_count,
            "loaded_files": pending_ids.row_count,
        }


def ledger_report(warehouse: Warehouse, target: str = "bronze_history") -> DataFrame:
    """Return each file's outcome, the file it duplicates (if any), and its bronze row count."""
    row_counts = (
        warehouse.read(target).groupBy("file_id").agg(count("*").alias("bronze_rows"))
    )
    entries = warehouse.read(f"{target}_ledger").select(
        "file_id", "path", "outcome", "repeat_of"
    )
    return entries.join(row_counts, "file_id", "left").fillna({"bronze_rows": 0})


def _build_ledger_entries(new_files: Snapshot, ledger: Table) -> DataFrame:
    """Build entries, flagging duplicates by fingerprint. The original is the ledger's file, else the earliest one."""
    stored = (
        ledger.read()
        if ledger.exists()
        else create_empty_df(ledger.spark, LEDGER_SCHEMA)
    )
    known_files = join_lookup(
        stored.where(col("outcome") != DUPLICATE),
        new_files.select("fingerprint"),
        ["fingerprint"],
        "semi",
    )
    sort_key = struct(col("outcome").isNull(), "arrived_at", "file_id")
    candidates = known_files.unionByName(new_files.rows, allowMissingColumns=True)
    originals = snapshot(
        candidates.groupBy("fingerprint").agg(
            F.min(sort_key)["file_id"].alias("first_id")
        )
    )
    duplicate_of = nullif("first_id", "file_id")
    outcome = (
        when(duplicate_of.isNotNull(), DUPLICATE)
        .when(col("readable"), LOADED)
        .otherwise(REJECTED)
    )
    entries = join_lookup(new_files.rows, originals, ["fingerprint"]).withColumns(
        {"outcome": outcome, "repeat_of": duplicate_of}
    )
    return conform_to_schema(entries, LEDGER_SCHEMA)
