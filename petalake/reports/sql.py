"""What the reports return, stated in DuckDB SQL over the input tables. The tests compare the two."""

from collections.abc import Sequence

from petalake.layers.sql import TRAINING_ROWS, per_measure
from petalake.schemas import FEATURES, MEASURES


def _finite_values_sql(
    rows: str, columns: Sequence[str], keep: str = "NULL AS kept"
) -> str:
    cells = f"unnest({list(columns)}) AS feature, unnest([{', '.join(columns)}]) AS v"
    return f"SELECT * FROM (SELECT {keep}, {cells} FROM {rows}) WHERE isfinite(v)"


def _feature_summary_sql(rows: str, columns: Sequence[str]) -> str:
    return f"""
    SELECT feature, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
           max(v) AS max_value
    FROM (SELECT unnest({list(columns)}) AS feature) LEFT JOIN ({_finite_values_sql(rows, columns)}) USING (feature)
    GROUP BY feature
    """


_WITH_CLASS_NAME = """(
SELECT *, CASE predictions WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS predicted_class
FROM scored_history
)"""
_VALID_PREDICTIONS = (
    f"(SELECT * FROM {_WITH_CLASS_NAME} WHERE predicted_class IS NOT NULL)"
)
_LABELED_PREDICTIONS = f"(SELECT *, inference_timestamp::DATE AS inference_date FROM {_VALID_PREDICTIONS} WHERE species IS NOT NULL)"

TRAINING_FEATURE_SUMMARY = _feature_summary_sql(f"({TRAINING_ROWS})", MEASURES)

SCORED_FEATURE_SUMMARY = _feature_summary_sql("scored_history", FEATURES)

DAILY_FEATURE_DRIFT = f"""
WITH scoring AS (
    SELECT request_date, replace(feature, '_cm', '') AS feature, count(*) AS value_count, avg(v) AS scoring_mean
    FROM ({_finite_values_sql('scoring_samples', FEATURES, 'requested_at::DATE AS request_date')}) GROUP BY ALL
), training AS (
    SELECT feature, avg(v) AS training_mean, stddev_samp(v) AS training_std
    FROM ({_finite_values_sql(f'({TRAINING_ROWS})', MEASURES)}) GROUP BY feature
)
SELECT *, (scoring_mean - training_mean) / nullif(training_std, 0) AS shift
FROM scoring LEFT JOIN training USING (feature)
"""

FEATURE_BINS = f"""
WITH cells AS (
    SELECT *, min(v) OVER () AS lo, max(v) OVER () AS hi FROM ({_finite_values_sql('scored_history', FEATURES)})
), binned AS (
    SELECT feature, v, if(lo = hi, 1, least(15, floor(15 * (v - lo) / (hi - lo)) + 1))::INT AS bin FROM cells
), bins AS (
    SELECT *, unnest(range(1, 16))::INT AS bin
    FROM (SELECT *, unnest({list(FEATURES)}) AS feature FROM (SELECT DISTINCT lo, hi FROM cells))
)
SELECT feature, bin, lo + (bin - 1) * (hi - lo) / 15 AS bin_low, lo + bin * (hi - lo) / 15 AS bin_high,
       count(v) AS value_count
FROM bins LEFT JOIN binned USING (feature, bin) GROUP BY ALL
"""

CORRELATION_MATRIX = "UNION ALL".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS pair_count,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM scored_history WHERE isfinite({a}) AND isfinite({b})
    """ for a in FEATURES for b in FEATURES)

BOX_PLOTS = f"""
WITH boxed AS (
    SELECT predicted_class, sepal_length_cm AS v, quantile_cont(v, 0.25) OVER same_class AS q1,
           quantile_cont(v, 0.5) OVER same_class AS median, quantile_cont(v, 0.75) OVER same_class AS q3,
           v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM {_VALID_PREDICTIONS} WHERE isfinite(sepal_length_cm) WINDOW same_class AS (PARTITION BY predicted_class)
)
SELECT predicted_class, count(*) AS value_count, q1, median, q3, min(v) FILTER (inside) AS whisker_low,
       max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM boxed GROUP BY ALL
"""

SEPAL_GRID_COUNTS = f"""
SELECT predicted_class, floor(sepal_length_cm / 0.25) * 0.25 AS length_low,
       floor(sepal_width_cm / 0.25) * 0.25 AS width_low, count(*) AS sample_count
FROM {_VALID_PREDICTIONS} WHERE isfinite(sepal_length_cm) AND isfinite(sepal_width_cm) GROUP BY ALL
"""

CLASS_MEANS = f"""
SELECT model_name, predicted_class, count(*) AS sample_count,
       {per_measure('avg({m}_cm) FILTER (isfinite({m}_cm)) AS avg_{m}_cm')}
FROM {_VALID_PREDICTIONS} GROUP BY ALL
"""

CLASS_PROPORTIONS_BY_RUN = f"""
SELECT model_name, inference_timestamp, predicted_class, count(*) AS sample_count,
       (sum(count(*)) OVER (PARTITION BY model_name, inference_timestamp))::BIGINT AS run_total,
       floor(1000 * sample_count / run_total + 0.5) / 10 AS share_pct
FROM {_WITH_CLASS_NAME} GROUP BY 1, 2, 3
"""

FIRST_RESULTS_BY_RUN = f"""
SELECT prediction_id, model_name, inference_timestamp,
       (row_number() OVER (PARTITION BY model_name, inference_timestamp ORDER BY prediction_id))::INT AS position,
       {', '.join(FEATURES)}, predicted_class
FROM {_WITH_CLASS_NAME} QUALIFY position <= 5
"""

CONFUSION_COUNTS = f"""
SELECT model_name, species, predicted_class, count(*) AS sample_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, species) AS species_share
FROM {_LABELED_PREDICTIONS} GROUP BY 1, 2, 3
"""


def _class_scores_sql(by: str) -> str:
    return f"""
    SELECT {by}, class_name, count(*) FILTER (species = class_name) AS support,
           count(*) FILTER (species = predicted_class) AS hits,
           if(hits = 0, 0, hits / count(*) FILTER (predicted_class = class_name)) AS p,
           if(hits = 0, 0, hits / support) AS r, if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest(list_distinct([species, predicted_class])) AS class_name FROM {_LABELED_PREDICTIONS})
    GROUP BY {by}, class_name
    """


_WEIGHTED_METRICS = """
sum(p * support) / sum(support) AS "precision", sum(r * support) / sum(support) AS recall,
sum(f * support) / sum(support) AS f1_score
"""

METRICS_BY_MODEL_AND_DAY = f"""
SELECT model_name, inference_date, sum(support)::BIGINT AS sample_count, sum(hits) / sum(support) AS accuracy,
       {_WEIGHTED_METRICS}
FROM ({_class_scores_sql('model_name, inference_date')}) GROUP BY ALL
"""

SCORES_BY_MODEL_AND_CLASS = f"""
WITH classes AS ({_class_scores_sql('model_name')})
SELECT model_name, 'class' AS row_type, class_name, p AS "precision", r AS recall, f AS f1_score, support FROM classes
UNION ALL
SELECT model_name, 'macro_avg', NULL, avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted_avg', NULL, {_WEIGHTED_METRICS}, sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
"""

CLASS_DISTRIBUTION = """
SELECT CASE predictions WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS predicted_class,
       count(*) AS sample_count, floor(1000 * count(*) / sum(count(*)) OVER () + 0.5) / 10 AS share_pct
FROM scored_history GROUP BY 1
"""
