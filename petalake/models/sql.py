"""What the model queries with a fixed result return, stated in DuckDB SQL. The tests compare the two."""

LINEAR_MODEL_PREDICTIONS = """
WITH scored AS (
    SELECT sample_id, 4 + 0.5 * a + 1.5 * b - 2.5 * c - d AS s0, 4 + 0.25 * a - 0.5 * b - 0.5 * d AS s1,
           -5.5 - 0.5 * a - 0.5 * b + 2 * c + 2.5 * d AS s2, greatest(s0, s1, s2) AS m
    FROM scoring_samples AS samples(sample_id, a, b, c, d)
    WHERE isfinite(a) AND isfinite(b) AND isfinite(c) AND isfinite(d)
)
SELECT sample_id,
       CASE WHEN m - s0 <= 1e-9 THEN 0 WHEN m - s1 <= 1e-9 THEN 1 WHEN m - s2 <= 1e-9 THEN 2 END AS predictions,
       ['setosa', 'versicolor', 'virginica'][predictions + 1] AS predicted_class,
       1 / (exp(s0 - m) + exp(s1 - m) + exp(s2 - m)) AS confidence
FROM scoring_samples LEFT JOIN scored USING (sample_id)
"""

RETAINED_RUNS = """
SELECT model_name, strftime(inference_timestamp, '%Y%m%d_%H%M%S') AS run_stamp, inference_timestamp,
       count(*) AS row_count, count(*) - count(predictions) AS unscored_count
FROM scored_history GROUP BY model_name, inference_timestamp
QUALIFY inference_timestamp = max(inference_timestamp) OVER (PARTITION BY model_name, run_stamp)
"""
