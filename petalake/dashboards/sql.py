"""What the dashboard queries return, stated in DuckDB SQL over the input tables. The tests compare the two."""

from petalake.logs.sql import MESSAGE_WORDS, NORMALIZED_LEVEL
from petalake.monitoring.sql import JOB_DEFINITIONS


def _daily_top_terms_sql(term: str, words: list[str], size: int) -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY bucket_start ORDER BY doc_count DESC, {term}))::INT AS position
    FROM (SELECT date_trunc('day', logged_at) AS bucket_start, {term}, count(*) AS doc_count
          FROM log_documents WHERE {term} IS NOT NULL AND list_has_any({MESSAGE_WORDS}, {words}) GROUP BY ALL)
    QUALIFY position <= {size}
    """


EVENTS_BY_STATUS = """
SELECT *, (row_number() OVER (ORDER BY doc_count DESC, pipeline_status))::INT AS position
FROM (SELECT pipeline_status, count(*) AS doc_count
      FROM log_documents WHERE logger = 'app.monitoring' AND pipeline_status IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
"""

MOST_CHECKED_TABLES = _daily_top_terms_sql(
    "table_name", ["data", "quality", "check"], 5
)

BUSIEST_JOBS = _daily_top_terms_sql("pipeline_name", ["started", "completed"], 10)

HIGHEST_METRICS = """
SELECT *,
       (row_number() OVER (PARTITION BY bucket_start ORDER BY round(avg_value, 9) DESC, metric_name))::INT AS position
FROM (SELECT date_trunc('day', logged_at) AS bucket_start, metric_name, avg(metric_value) AS avg_value,
             count(*) AS value_count
      FROM log_documents WHERE logger = 'app.metrics' AND metric_name IS NOT NULL AND isfinite(metric_value)
      GROUP BY ALL)
QUALIFY position <= 10
"""

JOBS_WITH_MOST_ERRORS = f"""
SELECT *, (dense_rank() OVER (ORDER BY job_total DESC, pipeline_name))::INT AS job_position
FROM (SELECT pipeline_name, {NORMALIZED_LEVEL} AS level, count(*) AS doc_count,
             (sum(count(*)) OVER (PARTITION BY pipeline_name))::BIGINT AS job_total
      FROM log_documents WHERE pipeline_name IS NOT NULL AND {NORMALIZED_LEVEL} IN ('ERROR', 'WARN') GROUP BY 1, 2)
QUALIFY job_position <= 10
"""

LOG_VOLUME = """
WITH candidates AS (
    SELECT epoch_us(logged_at) AS micros,
           unnest([1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000])::BIGINT AS seconds
    FROM log_documents
), buckets AS (
    SELECT seconds, floor(micros / (seconds * 1e6))::BIGINT AS bucket, count(*) AS doc_count
    FROM candidates GROUP BY ALL
), fitting AS (
    SELECT seconds FROM buckets GROUP BY seconds HAVING max(bucket) - min(bucket) + 1 <= 50 OR seconds = 2592000
)
SELECT to_timestamp(bucket * seconds) AS bucket_start, seconds AS interval_seconds, doc_count
FROM buckets WHERE seconds = (SELECT min(seconds) FROM fitting)
"""

STATUS_BY_JOB = """
SELECT environment, pipeline_name, arg_min(pipeline_status, age) AS pipeline_status, max(logged_at) AS status_at,
       max(logged_at) FILTER (pipeline_status = 'Success') AS last_success_at,
       count(*) FILTER (pipeline_status = 'Failed' AND NOT succeeded_later) AS failures_since_success
FROM (SELECT *, row_number() OVER newest_first AS age,
             bool_or(pipeline_status = 'Success') OVER newest_first AS succeeded_later
      FROM log_documents WHERE logger = 'app.monitoring' AND pipeline_name IS NOT NULL AND pipeline_status IS NOT NULL
      WINDOW newest_first AS (PARTITION BY environment, pipeline_name ORDER BY logged_at DESC, log_id DESC))
GROUP BY environment, pipeline_name
"""

TOTALS_BY_TAG = f"""
SELECT d.environment, layer, cost_center, count(*) AS doc_count,
       count(*) FILTER (upper(level) IN ('ERROR', 'FATAL')) AS error_count,
       sum(if(isfinite(execution_time_seconds), execution_time_seconds, 0)) AS execution_seconds
FROM log_documents d LEFT JOIN ({JOB_DEFINITIONS}) j ON j.environment = d.environment AND job_name = pipeline_name
GROUP BY ALL
"""
