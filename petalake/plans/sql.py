"""DuckDB reference queries over the input tables, which the tests compare with the end-to-end pipeline results."""

from petalake.layers.sql import (
    AVERAGES_AND_COUNT,
    BRONZE_FROM_CSV,
    CLEAN_ROWS,
    IS_CLEAN,
    IS_VALID_DELIVERY,
    per_measure,
)
from petalake.logs.sql import MONITOR_MESSAGES
from petalake.quality.rules import AVERAGE_COLUMNS
from petalake.schemas import FLOWER_COLUMNS, MEASUREMENTS

GOLD_FROM_PASSING_FILES = f"""
WITH bronze AS ({BRONZE_FROM_CSV})
SELECT species, {AVERAGES_AND_COUNT} FROM bronze
WHERE {IS_CLEAN} AND file_id IN (SELECT file_id FROM bronze GROUP BY file_id HAVING {IS_VALID_DELIVERY})
GROUP BY species
"""

LAYER_COUNTS = f"""
SELECT layer, species, count(*) AS count_records, 1 AS attempt
FROM (SELECT 'bronze' AS layer, species FROM measurements
      UNION ALL SELECT unnest(['silver', 'gold']), species FROM ({CLEAN_ROWS}))
GROUP BY ALL
"""

DAILY_JOB_ACTIVITY = f"""
SELECT logged_at::DATE AS log_date, subject, count(*) FILTER (form = 'Started') AS started,
       count(*) FILTER (form = 'Success') AS succeeded, count(*) FILTER (form = 'Failed') AS failed,
       count(*) FILTER (form = 'PASSED') AS checks_passed, count(*) FILTER (form = 'FAILED') AS checks_failed,
       count(*) FILTER (form <> 'PASSED') AS alerts
FROM ({MONITOR_MESSAGES}) WHERE logger IN ('app.monitoring', 'monitoring') AND form <> 'metrics' GROUP BY ALL
"""


def _describe_layer_sql(layer: str, columns: list[str], prefix: str = "") -> str:
    abs_sum_expr = per_measure(
        f"if(isfinite({prefix}{{m}}), abs({prefix}{{m}}), 0)", " + "
    )
    return f"""
SELECT targets.target, '{layer}' AS layer, 'flowers_' || targets.target || '.{layer}' AS table_name,
       {columns} AS column_names, count({layer}.target) AS row_count, sum({abs_sum_expr}) AS abs_total
FROM targets LEFT JOIN {layer} ON {layer}.target = targets.target GROUP BY targets.target
"""


CATALOG_LAYERS = f"""
WITH targets(target) AS (VALUES ('dev'), ('prod')),
bronze AS (FROM targets JOIN measurements ON target = 'prod' OR ingestion_timestamp < '2025-04-01'),
silver AS (FROM bronze WHERE {IS_CLEAN}),
gold AS (SELECT target, {AVERAGES_AND_COUNT} FROM silver GROUP BY target, species)
{_describe_layer_sql("bronze", MEASUREMENTS.names)}
UNION ALL {_describe_layer_sql("silver", ["specimen_id", *FLOWER_COLUMNS])}
UNION ALL {_describe_layer_sql("gold", ["species", *AVERAGE_COLUMNS, "count_records"], "avg_")}
"""

LAYER_RUN_CARDS = f"""
WITH stages(place, stage, records, passed) AS (
    SELECT 0, 'bronze', count(*), count(*) >= 1 FROM measurements
    UNION ALL SELECT 1, 'silver', count(*), count(*) >= 100 FROM ({CLEAN_ROWS})
    UNION ALL SELECT 2, 'gold', count(DISTINCT species), count(DISTINCT species) = 3 FROM ({CLEAN_ROWS})
),
kinds(step, kind, theme_color, if_passed) AS (
    VALUES (0, 'start', '0078d4', NULL), (1, 'success', '36c5f0', true),
           (1, 'quality', 'e74c3c', false), (2, 'error', 'e74c3c', false)
)
SELECT (row_number() OVER (ORDER BY place, step))::INTEGER AS position, stage, kind, theme_color,
       if(step = 1, records, NULL) AS record_count, place + (kind = 'success')::INTEGER AS tables_published
FROM stages JOIN kinds ON coalesce(if_passed = passed, true)
WHERE place <= (SELECT coalesce(min(place), 2) FROM stages WHERE NOT passed)
"""
