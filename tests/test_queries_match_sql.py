"""Check every named query that has a SQL equivalent against its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from petalake.dashboards import queries as dashboards
from petalake.dashboards import sql as dashboards_sql
from petalake.layers import queries as layers
from petalake.layers import sql as layers_sql
from petalake.logs import queries as logs
from petalake.logs import sql as logs_sql
from petalake.models import queries as models
from petalake.models import sql as models_sql
from petalake.monitoring import queries as monitoring
from petalake.monitoring import sql as monitoring_sql
from petalake.plans import queries as plans
from petalake.plans import sql as plans_sql
from petalake.quality import queries as quality
from petalake.quality import sql as quality_sql
from petalake.registry import queries as registry
from petalake.registry import sql as registry_sql
from petalake.reports import queries as reports
from petalake.reports import sql as reports_sql
from petalake.session import configured
from petalake.streaming import queries as streaming
from petalake.streaming import sql as streaming_sql
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql

SQL_BY_QUERY = {
    layers.bronze_ingest: layers_sql.BRONZE_FROM_CSV,
    layers.bronze_file_checks: layers_sql.CHECKS_BY_FILE,
    layers.landing_incremental_load: layers_sql.FILE_LEDGER,
    layers.json_lines_ingest: layers_sql.BRONZE_FROM_JSON,
    layers.landing_quarantine: layers_sql.REJECTED_FILES_AND_LINES,
    layers.landing_schema_check: layers_sql.FILE_COLUMN_DIFFERENCES,
    layers.silver_transform: layers_sql.SILVER_ROWS,
    layers.silver_rejects: layers_sql.REJECTED_ROWS,
    layers.silver_quality_score: layers_sql.SCORED_ROWS,
    layers.silver_upsert: layers_sql.CURRENT_SPECIMENS,
    layers.gold_aggregate: layers_sql.SPECIES_AVERAGES,
    layers.gold_incremental_refresh: layers_sql.SPECIES_AVERAGES_BY_DAY,
    layers.quality_gate_publish: layers_sql.LAST_PASSING_DELIVERIES,
    layers.table_export_reload: layers_sql.EXPORT_FINGERPRINTS,
    quality.bronze_batch_checks: quality_sql.BRONZE_CHECKS_BY_BATCH,
    quality.silver_batch_checks: quality_sql.DROPPED_ROWS_BY_BATCH,
    quality.gold_batch_checks: quality_sql.GOLD_CHECKS_BY_BATCH,
    quality.null_share_check: quality_sql.MISSING_RATIOS_BY_SOURCE,
    quality.species_value_audit: quality_sql.SPECIES_DISTRIBUTION,
    quality.column_profile: quality_sql.COLUMN_PROFILES,
    quality.bronze_acceptance_checks: quality_sql.BRONZE_ACCEPTANCE,
    quality.training_readiness_checks: quality_sql.TRAINING_READINESS,
    quality.layer_quality_summary: quality_sql.LAYER_CHECKS,
    reports.feature_describe: reports_sql.TRAINING_FEATURE_SUMMARY,
    reports.training_scoring_shift: reports_sql.DAILY_FEATURE_DRIFT,
    reports.scored_feature_describe: reports_sql.SCORED_FEATURE_SUMMARY,
    reports.feature_histogram: reports_sql.FEATURE_BINS,
    reports.feature_correlation: reports_sql.CORRELATION_MATRIX,
    reports.boxplot_by_class: reports_sql.BOX_PLOTS,
    reports.scatter_density: reports_sql.SEPAL_GRID_COUNTS,
    reports.predicted_class_distribution: reports_sql.CLASS_DISTRIBUTION,
    reports.predicted_class_means: reports_sql.CLASS_MEANS,
    reports.inference_run_report: reports_sql.CLASS_PROPORTIONS_BY_RUN,
    reports.inference_run_preview: reports_sql.FIRST_RESULTS_BY_RUN,
    reports.confusion_matrix: reports_sql.CONFUSION_COUNTS,
    reports.daily_model_metrics: reports_sql.METRICS_BY_MODEL_AND_DAY,
    reports.classification_report: reports_sql.SCORES_BY_MODEL_AND_CLASS,
    models.foreign_model_scoring: models_sql.LINEAR_MODEL_PREDICTIONS,
    models.inference_results_store: models_sql.RETAINED_RUNS,
    registry.run_log_store: registry_sql.LOGGED_PARAMETERS_AND_METRICS,
    registry.model_stats_append: registry_sql.MODEL_STATISTICS,
    registry.model_discovery: registry_sql.RECENT_MODEL_BY_EXPERIMENT,
    registry.model_run_comparison: registry_sql.ACCURACY_TREND,
    registry.registry_versions: registry_sql.MODEL_VERSIONS,
    registry.registry_latest_by_stage: registry_sql.LATEST_VERSION_BY_STAGE,
    registry.registry_promote: registry_sql.VERSIONS_AFTER_PROMOTION,
    registry.scoring_model_resolution: registry_sql.MODEL_FOR_SCORING,
    logs.log_parse: logs_sql.LOG_ENTRIES,
    logs.log_error_details: logs_sql.ERRORS_WITH_DETAILS,
    logs.log_message_fields: logs_sql.MESSAGE_FIELDS,
    logs.metric_line_parse: logs_sql.METRIC_VALUES,
    logs.log_route: logs_sql.DOCUMENT_ROUTES,
    logs.log_store_stats: logs_sql.DAILY_LOG_STATISTICS,
    logs.log_retention: logs_sql.RETENTION_TIERS,
    logs.log_index_rollover: logs_sql.ROLLOVER_INDICES,
    logs.log_text_search: logs_sql.SEARCH_HITS,
    logs.log_recent: logs_sql.LATEST_DOCUMENTS,
    logs.logs_of_one_job: logs_sql.JOB_DOCUMENTS,
    dashboards.dash_status_overview: dashboards_sql.EVENTS_BY_STATUS,
    dashboards.dash_quality_timeline: dashboards_sql.MOST_CHECKED_TABLES,
    dashboards.dash_execution_timeline: dashboards_sql.BUSIEST_JOBS,
    dashboards.dash_model_metrics: dashboards_sql.HIGHEST_METRICS,
    dashboards.dash_error_table: dashboards_sql.JOBS_WITH_MOST_ERRORS,
    dashboards.dash_auto_histogram: dashboards_sql.LOG_VOLUME,
    dashboards.job_current_status: dashboards_sql.STATUS_BY_JOB,
    dashboards.log_counts_by_job_tag: dashboards_sql.TOTALS_BY_TAG,
    monitoring.monitor_event_rows: monitoring_sql.EVENT_ROWS,
    monitoring.monitor_metric_lines: monitoring_sql.METRIC_LINES,
    monitoring.run_alert_cards: monitoring_sql.RUN_CARDS,
    monitoring.quality_alert_cards: monitoring_sql.QUALITY_CARDS,
    monitoring.model_metric_cards: monitoring_sql.MODEL_CARDS,
    monitoring.run_durations: monitoring_sql.RUN_OUTCOMES,
    monitoring.run_trigger_chains: monitoring_sql.TRIGGER_CHAINS,
    monitoring.missed_triggers: monitoring_sql.UNTRIGGERED_JOBS,
    monitoring.job_timeout_audit: monitoring_sql.FAILURES_RETRIES_AND_OVERRUNS,
    monitoring.next_job_lookup: monitoring_sql.SILVER_JOB_BY_LISTING,
    monitoring.telemetry_rollup: monitoring_sql.TELEMETRY_TOTALS,
    monitoring.vector_dot_alerts: monitoring_sql.PAIR_ALARMS,
    plans.medallion_run: plans_sql.GOLD_FROM_PASSING_FILES,
    plans.medallion_resume: plans_sql.LAYER_COUNTS,
    plans.catalog_publish: plans_sql.CATALOG_LAYERS,
    plans.live_run_notifications: plans_sql.LAYER_RUN_CARDS,
    plans.log_monitoring_run: plans_sql.DAILY_JOB_ACTIVITY,
    streaming.stream_medallion: streaming_sql.LIVE_GOLD,
    streaming.stream_log_ingest: streaming_sql.LINES_BY_DAY_AND_LEVEL,
    streaming.stream_log_histogram: streaming_sql.DOCUMENTS_BY_DAY_JOB_AND_LEVEL,
    streaming.stream_model_metrics: streaming_sql.DAILY_MODEL_METRIC_STATS,
    streaming.stream_vector_alerts: streaming_sql.PAIRS_ABOVE_THRESHOLD,
    streaming.stream_failure_alerts: streaming_sql.FAILURE_ALERTS,
    streaming.stream_run_tracking: streaming_sql.RUN_STATUS_SUMMARY,
}

# Spark config overrides for each test dataset.
DATASETS = {"sample": {}, "awkward": LARGE_DATA_SETTINGS, "empty": {}}


@pytest.fixture(scope="module", params=DATASETS)
def comparisons(request, spark):
    """Yield a comparison future per selected query on one dataset. They run concurrently, as each leaves cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare_with_sql(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    with configured(spark, DATASETS[request.param]), ThreadPoolExecutor(5) as pool:
        yield {
            query: pool.submit(compare_with_sql, query) for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
