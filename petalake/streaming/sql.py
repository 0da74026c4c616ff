"""DuckDB batch equivalents of the streaming jobs, used by the tests as reference queries."""

from petalake.layers.sql import AVERAGES_AND_COUNT, CLEAN_ROWS
from petalake.logs.sql import PARSED_LINES, NORMALIZED_LEVEL
from petalake.monitoring.sql import ENRICHED_CALLS, PAIR_PRODUCTS, RUN_OUTCOMES

LIVE_GOLD = f"""
SELECT species, {AVERAGES_AND_COUNT}, max(ingestion_timestamp) AS last_ingested FROM ({CLEAN_ROWS}) GROUP BY species
"""

LINES_BY_DAY_AND_LEVEL = f"""
SELECT logged_at::DATE AS log_date, if(logged_at IS NULL, NULL, level) AS level, count(*) AS line_count
FROM ({PARSED_LINES}) GROUP BY ALL
"""

DOCUMENTS_BY_DAY_JOB_AND_LEVEL = f"""
SELECT date_trunc('day', logged_at) AS window_start, date_trunc('day', logged_at) + INTERVAL 1 DAY AS window_end,
       pipeline_name, {NORMALIZED_LEVEL} AS level, count(*) AS doc_count
FROM log_documents GROUP BY ALL
"""

DAILY_MODEL_METRIC_STATS = """
SELECT date_trunc('day', logged_at) AS window_start, metric_name, count(*) AS value_count,
       avg(metric_value) AS avg_value, last(metric_value ORDER BY logged_at, log_id) AS last_value
FROM log_documents WHERE logger = 'app.metrics' AND starts_with(metric_name, 'model.') AND isfinite(metric_value)
GROUP BY ALL
"""

PAIRS_ABOVE_THRESHOLD = (
    f"SELECT * FROM ({PAIR_PRODUCTS}) WHERE dot_product > 10 AND NOT isnan(dot_product)"
)

FAILURE_ALERTS = f"""
SELECT call_id, if(failed_check, 'quality_failed', 'job_failed') AS alert_type, subject, message, called_at, environment
FROM ({ENRICHED_CALLS}) WHERE kind = 'error' OR failed_check
"""

RUN_STATUS_SUMMARY = f"""
SELECT job_name, count(*) FILTER (status = 'Started') AS open_runs,
       count(*) FILTER (status = 'Success') AS succeeded_runs, count(*) FILTER (status = 'Failed') AS failed_runs,
       avg(execution_time_seconds) AS avg_seconds
FROM ({RUN_OUTCOMES}) GROUP BY job_name
"""
