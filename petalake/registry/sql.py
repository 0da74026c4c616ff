"""What the registry queries return, stated in DuckDB SQL over the input tables. The tests compare the two."""


def _last_metric_sql(name: str) -> str:
    return f"list_filter(metrics, lambda entry: entry.name = '{name}')[-1].value"


LOGGED_PARAMETERS_AND_METRICS = """
WITH entries AS (
    SELECT run_id, 'param' AS kind, unnest(params).name AS name, experiment_id, run_name,
           unnest(params).value AS text_value, NULL::DOUBLE AS number_value, generate_subscripts(params, 1) AS place
    FROM model_runs
    UNION ALL
    SELECT run_id, 'metric', unnest(metrics).name, experiment_id, run_name,
           NULL, unnest(metrics).value, generate_subscripts(metrics, 1)
    FROM model_runs
)
SELECT * EXCLUDE (place), count(*) OVER same_name AS times_logged
FROM entries WHERE name IS NOT NULL
WINDOW same_name AS (PARTITION BY run_id, kind, name) QUALIFY place = max(place) OVER same_name
"""

MODEL_STATISTICS = f"""
SELECT run_id, model_name, end_time AS training_date, {_last_metric_sql('test_accuracy')} AS accuracy,
       {_last_metric_sql('precision')} AS "precision", {_last_metric_sql('recall')} AS recall, {_last_metric_sql('f1_score')} AS f1_score,
       input_table, if(start_time >= TIMESTAMPTZ '2025-03-26 00:00:00+00', {_last_metric_sql('log_loss')}, NULL) AS log_loss
FROM model_runs WHERE status = 'FINISHED' AND model_name IS NOT NULL
"""

RECENT_MODEL_BY_EXPERIMENT = """
WITH recent AS (
    SELECT *, (row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id DESC))::INT AS position
    FROM model_runs QUALIFY position <= 3
), found AS (
    SELECT * FROM recent WHERE list_contains(artifacts, 'model')
    QUALIFY position = min(position) OVER (PARTITION BY experiment_id)
)
SELECT experiment_id, run_id, start_time, position, 'runs:/' || run_id || '/model' AS model_uri,
       row_number() OVER (ORDER BY experiment_id) = 1 AS first_found,
       row_number() OVER (ORDER BY start_time DESC, run_id DESC) = 1 AS newest_found
FROM found
"""

ACCURACY_TREND = f"""
SELECT run_id, model_name, start_time, accuracy, lag(accuracy) OVER in_order AS previous_accuracy,
       accuracy - previous_accuracy AS accuracy_change,
       max(accuracy) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
       coalesce(accuracy > best_before, true) AS new_best
FROM (SELECT *, {_last_metric_sql('test_accuracy')} AS accuracy FROM model_runs)
WHERE status = 'FINISHED' AND model_name IS NOT NULL AND isfinite(accuracy)
WINDOW in_order AS (PARTITION BY model_name ORDER BY start_time, run_id)
"""

MODEL_VERSIONS = """
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY start_time, run_id))::INT AS version,
       run_id, start_time AS created_at, 'runs:/' || run_id || '/model' AS model_uri
FROM model_runs WHERE model_name IS NOT NULL AND list_contains(artifacts, 'model')
"""

_STAGED_VERSIONS = f"""
SELECT model_name, version, run_id, coalesce(stage, 'None') AS stage
FROM ({MODEL_VERSIONS}) LEFT JOIN (
    SELECT * FROM stage_changes
    QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY changed_at DESC, change_id DESC) = 1
) USING (model_name, version)
"""

LATEST_VERSION_BY_STAGE = f"""
SELECT model_name, stage, max(version) AS version, arg_max(run_id, version) AS run_id, count(*) AS version_count
FROM ({_STAGED_VERSIONS}) GROUP BY model_name, stage
"""

VERSIONS_AFTER_PROMOTION = f"""
SELECT model_name, version, run_id, stage AS previous_stage, if(promoted, 'Production', stage) AS stage, promoted
FROM (SELECT *, stage = 'None' AND version = max(version) OVER (PARTITION BY model_name, stage) AS promoted
      FROM ({_STAGED_VERSIONS}))
"""

MODEL_FOR_SCORING = f"""
WITH recent AS (
    SELECT run_id FROM model_runs
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY start_time DESC, run_id DESC) <= 3
), candidates AS (
    SELECT model_name, 'stage' AS resolved_by, version, run_id, 1 AS preference
    FROM ({_STAGED_VERSIONS}) WHERE stage = 'Production'
    UNION ALL
    SELECT model_name, 'recent_run', version, run_id, 2 FROM ({MODEL_VERSIONS}) JOIN recent USING (run_id)
    UNION ALL
    SELECT DISTINCT model_name, 'none', NULL, NULL, 3 FROM model_runs WHERE model_name IS NOT NULL
)
SELECT * EXCLUDE (preference) FROM candidates
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY preference, version DESC) = 1
"""
