"""Log storage: a single table partitioned by UTC date, with a file size limit and a retention policy."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
)
from pyspark.sql.types import DateType

from petalake.functions.sizes import row_bytes
from petalake.functions.times import utc_date
from petalake.schemas import INT, LOG_DOCUMENTS, LONG, STRING, build_schema
from petalake.sources.inputs import conform_to_schema, create_df_from_records
from petalake.sources.tables import LoadId
from petalake.sources.warehouse import Warehouse

GIGABYTE = 1024**3
_MIN_TASK_BYTES = 16 * 1024**2

HOT = "hot"
WARM = "warm"
DELETE = "delete"

_FILE_PLAN_SCHEMA = build_schema(log_date=DateType(), first_file=INT, file_count=INT)
_RETENTION_REPORT_SCHEMA = build_schema(
    log_date=DateType(), age_days=INT, tier=STRING, docs_before=LONG, docs_after=LONG
)


def text_bytes() -> Column:
    """Return the combined size of a document's message and error details in UTF-8 bytes."""
    message_bytes, detail_bytes = (
        coalesce(octet_length(name), lit(0)) for name in ("message", "error_details")
    )
    return message_bytes.cast("long") + detail_bytes


@dataclass(frozen=True)
class RetentionPolicy:
    """Age thresholds for compacting and deleting daily partitions."""

    warm_after_days: int = 2
    delete_after_days: int = 30

    def tier(self, age_days: int) -> str:
        """Return the retention tier for a partition of the given age."""
        if age_days >= self.delete_after_days:
            return DELETE
        return WARM if age_days >= self.warm_after_days else HOT


class LogStore:
    """A table of documents conforming to the log schema. Late arrivals go to the partition for their event date."""

    def __init__(
        self, warehouse: Warehouse, name: str = "logs", max_file_bytes: int = GIGABYTE
    ):
        self.table = warehouse.table(name, partition_by="log_date")
        self.max_file_bytes = max_file_bytes

    def append(self, documents: DataFrame, load_id: LoadId) -> None:
        """Append a batch of documents idempotently, skipping it if ``load_id`` is already stored."""
        if not self.table.has_load(load_id):
            df = conform_to_schema(documents, LOG_DOCUMENTS).withColumn(
                "log_date", utc_date(col("logged_at"))
            )
            self.table.append(self._one_task_per_file(df), load_id)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the stored documents, optionally limited to the partitions for ``days``."""
        return self.table.read(days)

    def daily_stats(self) -> DataFrame:
        """Return each day's document count, time range, text size and count of documents received on a later day."""
        is_late = utc_date(col("received_at")) > col("log_date")
        return (
            self.read()
            .groupBy("log_date")
            .agg(
                count("*").alias("doc_count"),
                F.min("logged_at").alias("first_logged"),
                F.max("logged_at").alias("last_logged"),
                F.sum(text_bytes()).alias("text_bytes"),
                count_if(is_late).alias("late_count"),
            )
        )

    def apply_retention(
        self, as_of: date, policy: RetentionPolicy = RetentionPolicy()
    ) -> DataFrame:
        """Drop expired partitions, compact warm ones fragmented by multiple loads, and return a per-day report.

        Both changes are published in one commit; hot partitions are untouched. Obsolete files written by this run
        are deleted immediately. Older ones are left to ``Table.unpublished_folders``.
        """
        counts_before = self._documents_per_day()
        folders = self.table.folders()
        tiers = {day: policy.tier((as_of - day).days) for day in counts_before}
        expired = [day for day, tier in tiers.items() if tier == DELETE]
        fragmented = [
            day
            for day, tier in tiers.items()
            if tier == WARM and len(folders[str(day)]) > 1
        ]
        if expired or fragmented:
            self.table.replace_partitions(
                self._one_task_per_file(self.read(fragmented)), expired + fragmented
            )
            self.table.reclaim()
        counts_after = self._documents_per_day()
        report = (
            (
                day,
                (as_of - day).days,
                tier,
                counts_before[day],
                counts_after.get(day, 0),
            )
            for day, tier in tiers.items()
        )
        return create_df_from_records(
            self.table.spark, report, _RETENTION_REPORT_SCHEMA
        )

    def _documents_per_day(self) -> dict[date, int]:
        return dict(self.read().groupBy("log_date").count().collect())

    def _one_task_per_file(self, df: DataFrame) -> DataFrame:
        """Repartition each day's rows into one task per output file.

        The target file size is half the limit before compression, to allow for hash skew, and is
        reduced further if cores would otherwise be idle. The file plan has one row per day, so it
        is small enough to collect and broadcast.
        """
        bytes_by_day = dict(
            df.groupBy("log_date").agg(F.sum(row_bytes(LOG_DOCUMENTS))).collect()
        )
        if None in bytes_by_day:
            raise ValueError("Every log document needs a logged_at")
        bytes_per_core = (
            sum(bytes_by_day.values())
            / self.table.spark.sparkContext.defaultParallelism
        )
        target_file_bytes = min(
            self.max_file_bytes / 2, max(bytes_per_core, _MIN_TASK_BYTES)
        )
        file_plan = []
        total_files = 0
        for day, size in bytes_by_day.items():
            file_count = math.ceil(size / target_file_bytes)
            file_plan.append((day, total_files, file_count))
            total_files += file_count
        file_plan_df = broadcast(
            create_df_from_records(self.table.spark, file_plan, _FILE_PLAN_SCHEMA)
        )
        partition_id = col("first_file") + pmod(
            F.hash("log_id", "logged_at"), "file_count"
        )
        repartitioned = df.join(file_plan_df, "log_date").repartitionById(
            max(total_files, 1), partition_id
        )
        return repartitioned.select(*df.columns)
