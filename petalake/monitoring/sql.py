"""Reference DuckDB SQL for the monitoring queries. Tests compare both implementations on the same input tables."""

from petalake.layers.sql import DECIMAL_NUMBER

ENRICHED_CALLS = """
SELECT DISTINCT *,
       CASE kind WHEN 'start' THEN 'Started' WHEN 'success' THEN 'Success' WHEN 'error' THEN 'Failed' END AS status,
       kind = 'quality' AND passed IS NOT TRUE AS failed_check,
       CASE kind WHEN 'start' THEN 'Pipeline ' || subject || ' started'
                 WHEN 'success' THEN 'Pipeline ' || subject || ' completed successfully'
                 WHEN 'error' THEN 'Pipeline ' || subject || ' failed: ' || coalesce(error_text, 'None')
                 WHEN 'quality' THEN 'Data quality check for ' || subject || if(passed, ': PASSED', ': FAILED')
                 WHEN 'model_metrics' THEN 'Model metrics logged for ' || subject END AS message
FROM monitor_calls
"""

EVENT_ROWS = f"""
SELECT call_id, called_at AS logged_at, if(kind = 'error', 'ERROR', if(failed_check, 'WARN', 'INFO')) AS level,
       'app.monitoring' AS logger, message, if(status IS NULL, NULL, subject) AS pipeline_name,
       status AS pipeline_status, if(kind = 'quality', subject, NULL) AS table_name,
       if(kind = 'error', error_text, NULL) AS error_details, environment
FROM ({ENRICHED_CALLS}) WHERE message IS NOT NULL
"""

METRIC_LINES = """
SELECT call_id,
       CASE kind WHEN 'success' THEN '' WHEN 'quality' THEN 'data_quality.' || subject || '.'
                 ELSE 'model.' || subject || '.' END || fact.name AS metric_name,
       'METRIC ' || strftime(called_at, '%Y-%m-%d %H:%M:%S,%g') || ' INFO metrics - ' || metric_name || '='
           || coalesce(fact.value, 'None') AS line
FROM (SELECT *, unnest(facts) AS fact, generate_subscripts(facts, 1) AS place FROM monitor_calls)
WHERE kind IN ('success', 'quality', 'model_metrics') AND fact.name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id, fact.name ORDER BY place DESC) = 1
"""


def _with_facts(
    predicate: str,
    leading_facts: str,
    name_expr: str = "f.name",
    own_value: str = "f.value",
) -> str:
    """Build SQL that adds ``card_facts`` to the calls matching ``predicate``.

    The list holds ``leading_facts``, the timestamp, then the call's own facts, deduplicated by name.
    """
    return f"""
    SELECT *, list_transform(
        list_filter(names, lambda name, place: list_position(names, name) = place),
        lambda name: {{'name': name, 'value': coalesce(list_filter(listed, lambda f: f[1] = name)[-1][2], 'None')}}
    ) AS card_facts
    FROM (SELECT *, list_transform(listed, lambda f: f[1]) AS names
          FROM (SELECT *, list_concat(
                    {leading_facts}, [['Timestamp', strftime(called_at, '%Y-%m-%dT%H:%M:%S.%f')]],
                    list_transform(list_filter(facts, lambda f: f.name IS NOT NULL),
                                   lambda f: [{name_expr}, {own_value}])) AS listed
                FROM ({ENRICHED_CALLS}) WHERE {predicate}))
    """


_JOB_FACTS = "[['Pipeline', subject], ['Status', status]], if(kind = 'error', [['Error', error_text]], [])"

RUN_CARDS = f"""
SELECT call_id, status,
       CASE kind WHEN 'start' THEN chr(128640) WHEN 'success' THEN chr(9989) ELSE chr(10060) END
           || ' Pipeline ' || status || ': ' || subject AS title,
       message, CASE kind WHEN 'start' THEN '0078d4' WHEN 'success' THEN '36c5f0' ELSE 'e74c3c' END AS theme_color,
       card_facts AS facts
FROM ({_with_facts('status IS NOT NULL', _JOB_FACTS)})
"""

QUALITY_CARDS = f"""
SELECT call_id, chr(9888) || chr(65039) || ' Data Quality Alert: ' || subject AS title, message,
       'e74c3c' AS theme_color, card_facts AS facts
FROM ({_with_facts('failed_check', "[['Table', subject], ['Status', 'FAILED']]", "'Check_' || f.name")})
"""

_FOUR_DECIMALS = f"""
if(regexp_full_match(f.value, {DECIMAL_NUMBER}),
   if(f.value LIKE '-%', '-', '') || if(coalesce(isinf(try_cast(f.value AS DOUBLE)), true), 'inf',
                                        round(abs(try_cast(f.value AS DECIMAL(38, 18))), 4)::VARCHAR),
   f.value)
"""

MODEL_CARDS = f"""
SELECT call_id, chr(128202) || ' Model Metrics: ' || subject AS title, message, '0078d4' AS theme_color,
       card_facts AS facts
FROM ({_with_facts("kind = 'model_metrics'", "[['Model', subject]]", own_value=_FOUR_DECIMALS)})
"""

RUN_OUTCOMES = f"""
SELECT *, if(status = 'Success' AND started_at <= ended_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6, NULL)
          AS execution_time_seconds
FROM (SELECT job_run_id, first(subject ORDER BY called_at, call_id) AS job_name,
             min(called_at) FILTER (kind = 'start') AS started_at, max(called_at) FILTER (kind <> 'start') AS ended_at,
             coalesce(last(status ORDER BY called_at, call_id) FILTER (kind <> 'start'), 'Started') AS status
      FROM ({ENRICHED_CALLS}) WHERE status IS NOT NULL GROUP BY job_run_id)
"""

_RUNS = """
SELECT job_run_id, subject AS job_name, environment, called_at AS started_at, parent_run_id,
       job_run_id IN (SELECT job_run_id FROM monitor_calls WHERE kind = 'error') AS failed
FROM monitor_calls WHERE kind = 'start' QUALIFY row_number() OVER (PARTITION BY job_run_id ORDER BY call_id) = 1
"""

TRIGGER_CHAINS = f"""
WITH RECURSIVE runs AS ({_RUNS}), chains AS (
    SELECT job_run_id, job_run_id AS root_run_id, 0 AS depth, 0 AS failed_ancestors, failed
    FROM runs WHERE parent_run_id IS NULL OR parent_run_id NOT IN (SELECT job_run_id FROM runs)
    UNION ALL
    SELECT child.job_run_id, root_run_id, depth + 1, failed_ancestors + chains.failed::INT, child.failed
    FROM chains JOIN runs child ON child.parent_run_id = chains.job_run_id
)
SELECT job_run_id, job_name, root_run_id, depth, failed_ancestors FROM runs LEFT JOIN chains USING (job_run_id)
"""

LISTED_JOBS = """
SELECT listing_id, environment, place, try_cast(job ->> '$.job_id' AS BIGINT) AS job_id,
       job ->> '$.settings.name' AS job_name, job ->> '$.settings.tags.layer' AS layer,
       job ->> '$.settings.tags.cost_center' AS cost_center,
       try_cast(job ->> '$.settings.tasks[0].timeout_seconds' AS BIGINT) AS timeout_seconds
FROM (SELECT *, unnest(jobs) AS job, generate_subscripts(jobs, 1) AS place
      FROM (SELECT *, json_extract(if(json_valid(body), body, '{}'), '$.jobs[*]') AS jobs FROM job_listings))
"""

JOB_DEFINITIONS = f"""
SELECT * FROM ({LISTED_JOBS})
QUALIFY row_number() OVER (PARTITION BY environment, job_name ORDER BY listing_id, place) = 1
"""

FAILURES_RETRIES_AND_OVERRUNS = f"""
WITH runs AS ({_RUNS}), ends AS (
    SELECT job_run_id, max(called_at) AS ended_at FROM monitor_calls WHERE kind IN ('success', 'error') GROUP BY 1
)
SELECT r.environment, r.job_name, count(*) AS run_count, count(*) FILTER (r.failed) AS failed_runs,
       count(*) FILTER (p.failed AND p.job_name = r.job_name) AS retry_runs, timeout_seconds,
       count(*) FILTER (epoch_us(ended_at) - epoch_us(r.started_at) > timeout_seconds * 1e6) AS overrun_runs
FROM runs r LEFT JOIN ends USING (job_run_id) LEFT JOIN ({JOB_DEFINITIONS}) USING (environment, job_name)
LEFT JOIN runs p ON p.job_run_id = r.parent_run_id
GROUP BY ALL
"""

SILVER_JOB_BY_LISTING = f"""
SELECT listing_id, count(place) AS job_count, count(*) FILTER (matches) AS match_count,
       first(job_id ORDER BY place) FILTER (matches) AS job_id,
       first(job_name ORDER BY place) FILTER (matches) AS job_name
FROM job_listings
LEFT JOIN (SELECT *, contains(job_name, 'silver_transform') AS matches FROM ({LISTED_JOBS})) USING (listing_id)
GROUP BY listing_id
"""

TELEMETRY_TOTALS = """
SELECT service_name, kind, name, count(*) AS record_count,
       if(kind = 'counter', coalesce(sum(amount), 0), NULL)::BIGINT AS total_amount,
       if(kind = 'span', count(*) FILTER (micros >= 0), NULL) AS timed_spans,
       if(kind = 'span', coalesce(sum(micros) FILTER (micros >= 0), 0) / 1e6, NULL) AS total_seconds,
       max(recorded_at) AS last_seen
FROM (SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(recorded_at) AS micros FROM telemetry_records)
GROUP BY service_name, kind, name
"""

PAIR_PRODUCTS = """
SELECT DISTINCT pair_id, feed, created_at,
       if(len(v1) = len(v2) AND len(list_filter(v1 || v2, lambda x: isfinite(x))) = 2 * len(v1),
          coalesce(list_sum(list_transform(list_zip(v1, v2), lambda xy: xy[1] * xy[2])), 0), NULL) AS dot_product
FROM vector_pairs
"""

PAIR_ALARMS = f"""
SELECT pair_id, feed, dot_product, coalesce(dot_product > 10 AND NOT isnan(dot_product), false) AS alert
FROM ({PAIR_PRODUCTS})
"""

UNTRIGGERED_JOBS = """
WITH succeeded AS (
    SELECT DISTINCT ON (job_run_id) job_run_id, subject AS job_name, environment, called_at AS succeeded_at
    FROM monitor_calls WHERE kind = 'success' ORDER BY job_run_id, call_id
),
due AS (
    SELECT succeeded.*, left(job_name, length(job_name) - length(ending)) || successor AS missing_job
    FROM succeeded JOIN (
        VALUES ('bronze_ingestion', 'silver_transform'), ('silver_transform', 'gold_aggregate'),
               ('silver_transform', 'model_training'), ('model_training', 'model_inference')
    ) AS chain(ending, successor) ON ends_with(job_name, ending)
),
starts AS (SELECT * FROM monitor_calls WHERE kind = 'start')
SELECT *, (SELECT min(called_at) FROM starts
           WHERE subject = missing_job AND starts.environment IS NOT DISTINCT FROM due.environment
             AND called_at >= succeeded_at) AS next_start_at
FROM due WHERE NOT EXISTS (FROM starts WHERE subject = missing_job AND parent_run_id = due.job_run_id)
"""
