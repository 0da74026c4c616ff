"""Streaming jobs. Each takes a streaming DataFrame and a warehouse and returns the started query.

Late data is dropped only if ``lateness`` sets a watermark. Rows are deduplicated against their date
partition in the target table, which needs no streaming state however far apart duplicates arrive.
Append-only rows are not shuffled: they arrive roughly in time order, so each task covers few dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, max_by, pmod, struct, window
from pyspark.sql.streaming import StreamingQuery

from petalake.dashboards.panels import metric_readings
from petalake.functions.numbers import integer_divide
from petalake.functions.times import utc_date
from petalake.layers import gold, silver
from petalake.logs import parsing
from petalake.logs.levels import normalize_level
from petalake.models.inference import with_model_details
from petalake.models.store import MODEL_NAME, ModelStore, StoredModel
from petalake.monitoring import events, runs, vector_alarm
from petalake.operators.merge import repartition_for_write, insert_new, upsert
from petalake.schemas import MEASURE_TO_FEATURE
from petalake.settings import Settings
from petalake.sources.tables import LoadId, Table
from petalake.sources.warehouse import Warehouse
from petalake.streaming.runner import start_job

# Rejected lines have no date, so they are partitioned by bucket. Adjacent file IDs share a bucket.
_REJECT_BUCKETS = 1024
_ADJACENT_FILES = 16_384


def _with_date_partition(
    df: DataFrame, table: Table, timestamp_column: str
) -> DataFrame:
    return df.withColumn(table.partition_by, utc_date(col(timestamp_column)))


def keep_layers_current(
    bronze: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append valid rows to ``live_silver`` and aggregate them into ``live_gold``. Invalid rows go to ``live_rejects``."""
    silver_table, rejects_table = (
        warehouse.table(name, "ingestion_date")
        for name in ("live_silver", "live_rejects")
    )
    gold_table = warehouse.table("live_gold")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        df = _with_date_partition(
            batch_df, silver_table, "ingestion_timestamp"
        ).persist()
        try:
            silver_table.append(silver.clean_rows(df), load_id)
            rejects_table.append(silver.get_rejected_rows(df), load_id)
            gold.update_totals(gold_table, silver.clean_rows(df), load_id)
        finally:
            df.unpersist()

    return start_job(
        bronze, [silver_table, rejects_table, gold_table], process_batch, interval
    )


def ingest_log_lines(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate log lines, writing parsed entries to ``live_log_entries`` and the rest to ``live_log_rejects``."""
    entries_table = warehouse.table("live_log_entries", "log_date")
    rejects_table = warehouse.table("live_log_rejects", "bucket")
    bucket = pmod(
        integer_divide(col("log_file_id"), lit(_ADJACENT_FILES)), lit(_REJECT_BUCKETS)
    )
    dedup_key = [*parsing.LINE_KEY, "log_date"]

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # Parse after the shuffle, because raw lines are smaller than parsed entries.
        insert_new(
            entries_table,
            parsing.filter_dated_lines(batch_df),
            dedup_key,
            load_id,
            fold=partial(parsing.entry_documents, key=dedup_key),
        )
        rejected_df = parsing.get_rejected_lines(batch_df).withColumn("bucket", bucket)
        insert_new(rejects_table, rejected_df, [*parsing.LINE_KEY, "bucket"], load_id)

    return start_job(lines, [entries_table, rejects_table], process_batch, interval)


def _upsert_window_aggregates(
    aggregates_df: DataFrame, table: Table, keys: Sequence[str], interval: str | None
) -> StreamingQuery:
    """Upsert daily aggregates into ``table``. Each micro-batch contains the latest totals for the updated groups."""
    window_bounds = (
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    )
    flattened_df = _with_date_partition(
        aggregates_df.select(*window_bounds, "*").drop("window"), table, "window_start"
    )

    def process_batch(batch_df: DataFrame, _: LoadId) -> None:
        # Never skip a replayed batch: consuming it commits the streaming state, and the upsert is idempotent.
        upsert(table, batch_df, [table.partition_by, *keys])

    return start_job(
        flattened_df, [table], process_batch, interval, output_mode="update"
    )


def _apply_watermark(documents: DataFrame, lateness: str | None) -> DataFrame:
    """If ``lateness`` is set, add a watermark to evict closed windows and drop late data. Otherwise state grows daily."""
    return documents.withWatermark("logged_at", lateness) if lateness else documents


def count_documents(
    documents: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain document counts per UTC day, pipeline and log level in ``live_log_counts``."""
    level = normalize_level(col("level")).alias("level")
    daily_groups = _apply_watermark(documents, lateness).groupBy(
        window("logged_at", "1 day"), "pipeline_name", level
    )
    table = warehouse.table("live_log_counts", "log_date")
    return _upsert_window_aggregates(
        daily_groups.agg(count("*").alias("doc_count")),
        table,
        ["pipeline_name", "level"],
        interval,
    )


def average_model_metrics(
    documents: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain the count, mean and latest value of each model metric per UTC day in ``live_model_metrics``."""
    metrics_df = metric_readings(documents).where(
        col("metric_name").startswith("model.")
    )
    daily_stats_df = (
        _apply_watermark(metrics_df, lateness)
        .groupBy(window("logged_at", "1 day"), "metric_name")
        .agg(
            count("*").alias("value_count"),
            avg("metric_value").alias("avg_value"),
            max_by("metric_value", struct("logged_at", "log_id")).alias("last_value"),
        )
    )
    return _upsert_window_aggregates(
        daily_stats_df,
        warehouse.table("live_model_metrics", "log_date"),
        ["metric_name"],
        interval,
    )


def raise_vector_alerts(
    pairs: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    threshold: float | None = None,
) -> StreamingQuery:
    """Append pairs whose dot product exceeds the threshold to ``live_vector_alerts``, skipping duplicates."""
    alert_threshold = (
        Settings.of(warehouse.spark).alert_threshold if threshold is None else threshold
    )
    alerts_table = warehouse.table("live_vector_alerts", "alert_date")
    above_threshold_df = (
        vector_alarm.with_alarm(pairs, alert_threshold)
        .where("alert")
        .drop("v1", "v2", "alert")
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        alerts_df = _with_date_partition(
            batch_df.dropDuplicates(["pair_id"]), alerts_table, "created_at"
        )
        insert_new(alerts_table, alerts_df, ["pair_id", "alert_date"], load_id)

    return start_job(above_threshold_df, [alerts_table], process_batch, interval)


def raise_failure_alerts(
    calls: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append job failures and failed data quality checks to ``live_failure_alerts``, skipping duplicates."""
    alerts_table = warehouse.table("live_failure_alerts", "alert_date")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        insert_new(
            alerts_table,
            _with_date_partition(
                events.failure_alerts(batch_df), alerts_table, "called_at"
            ),
            ["call_id", "alert_date"],
            load_id,
        )

    return start_job(calls, [alerts_table], process_batch, interval)


def track_runs(
    calls: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's partial run states to ``live_run_states``, to be merged by ``combine_run_states``.

    Runs may stay open indefinitely, so they are kept in the table, not in streaming state. Existing rows are never read or rewritten.
    """
    states_table = warehouse.table("live_run_states", "run_date")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        states_table.append(
            repartition_for_write(
                _with_date_partition(
                    runs.run_states(batch_df), states_table, "first_call.called_at"
                ),
                states_table,
            ),
            load_id,
        )

    return start_job(calls, [states_table], process_batch, interval)


def score_samples(
    samples: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    model_name: str = MODEL_NAME,
) -> StreamingQuery:
    """Append predictions to ``live_predictions``. The model is pinned on first start and reused across restarts."""
    predictions_table = warehouse.table("live_predictions", "request_date")
    store = ModelStore(warehouse)
    model = StoredModel(
        **warehouse.decide_once(
            "live_predictions_model", lambda: asdict(store.find(model_name))
        )
    )
    classifier = store.load(model.uri)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        scored_df = with_model_details(
            classifier.score(batch_df, MEASURE_TO_FEATURE), model
        )
        predictions_table.append(
            _with_date_partition(scored_df, predictions_table, "requested_at"), load_id
        )

    return start_job(samples, [predictions_table], process_batch, interval)
