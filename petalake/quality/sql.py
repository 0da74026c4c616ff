"""What the quality reports return, stated in DuckDB SQL over the input tables. The tests compare the two."""

from petalake.layers.sql import CLEAN_ROWS, IS_CLEAN, IS_VALID_DELIVERY, per_measure
from petalake.schemas import MEASUREMENTS

_EXPECTED_SPECIES = "['setosa', 'versicolor', 'virginica']"
_MISSING_CELLS = (
    per_measure("count(*) FILTER ({m} IS NULL OR isnan({m})) + ", "")
    + "count(*) - count(species)"
)
_HAS_MISSING_VALUE = (
    f"(species IS NULL OR {per_measure('{m} IS NULL OR isnan({m})', ' OR ')})"
)

BRONZE_CHECKS_BY_BATCH = f"""
SELECT batch_id, count(*) AS record_count, count(*) BETWEEN 100 AND 200 AS count_valid,
       {_MISSING_CELLS} AS missing_cells, missing_cells = 0 AS null_checks_passed,
       count(DISTINCT species) AS species_count, species_count = 3 AS species_valid,
       {per_measure('coalesce(min({m}) FILTER (NOT isnan({m})) > 0, false)', ' AND ')} AS positive_values,
       {IS_VALID_DELIVERY} AS passed
FROM measurements GROUP BY batch_id
"""

DROPPED_ROWS_BY_BATCH = f"""
SELECT batch_id, count(*) AS rows_in, count(*) FILTER ({_HAS_MISSING_VALUE}) AS dropped_missing,
       count(*) FILTER (NOT {_HAS_MISSING_VALUE} AND ({per_measure('{m} <= 0', ' OR ')})) AS dropped_not_positive,
       count(*) FILTER ({IS_CLEAN}) AS rows_kept, rows_kept / rows_in AS kept_share, rows_kept >= 100 AS passed
FROM measurements GROUP BY batch_id
"""

GOLD_CHECKS_BY_BATCH = f"""
WITH per_batch AS (
    SELECT batch_id, list(species) AS found, list(species ORDER BY species) FILTER (n NOT BETWEEN 40 AND 60) AS odd
    FROM (SELECT batch_id, species, count(*) AS n FROM ({CLEAN_ROWS}) GROUP BY ALL) GROUP BY batch_id
), listed AS (
    SELECT batch_id, coalesce(len(found), 0) AS species_count,
           list_filter({_EXPECTED_SPECIES}, lambda s: NOT list_contains(coalesce(found, []), s)) AS missing_species,
           coalesce(odd, []) AS out_of_range_species
    FROM (SELECT DISTINCT batch_id FROM measurements) LEFT JOIN per_batch USING (batch_id)
)
SELECT *, species_count = 3 AND len(missing_species) = 0 AND len(out_of_range_species) = 0 AS passed FROM listed
"""

MISSING_RATIOS_BY_SOURCE = f"""
SELECT source, column_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
       missing_count / row_count AS missing_share, row_count >= 100 AND 20 * missing_count <= row_count AS passed
FROM (SELECT source, unnest([{per_measure("'{m}'")}, 'species']) AS column_name,
             unnest([{per_measure('{m} IS NULL OR isnan({m})')}, species IS NULL]) AS missing
      FROM measurements)
GROUP BY source, column_name
"""

SPECIES_DISTRIBUTION = f"""
SELECT species, count(batch_id) AS row_count,
       100 * row_count / greatest((SELECT count(*) FROM measurements), 1) AS share_pct,
       count(DISTINCT batch_id) AS batch_count, coalesce(species IN {_EXPECTED_SPECIES}, false) AS expected
FROM (SELECT species, batch_id FROM measurements UNION ALL SELECT unnest({_EXPECTED_SPECIES}), NULL) GROUP BY species
"""

_MEASURE_PROFILE = """
SELECT '{name}' AS column_name, {position} AS position, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count({name}) - count(v) AS nan_count, count(DISTINCT v) AS distinct_count,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT *, if(isnan({name}), NULL, {name}) AS v FROM measurements)
"""
_OTHER_PROFILE = """
SELECT '{name}', {position}, count(*), count(*) - count({name}), 0, count(DISTINCT {name}), NULL, NULL FROM measurements
"""

COLUMN_PROFILES = "UNION ALL".join(
    template.format(name=name, position=position)
    for template, positions in (
        (
            _MEASURE_PROFILE,
            {"sepal_length": 2, "sepal_width": 3, "petal_length": 4, "petal_width": 5},
        ),
        (
            _OTHER_PROFILE,
            {
                "specimen_id": 1,
                "species": 6,
                "ingestion_timestamp": 7,
                "source": 8,
                "batch_id": 9,
            },
        ),
    )
    for name, position in positions.items()
)

_READINESS_METRICS = (
    f"[count(*), 0, {_MISSING_CELLS}, count(DISTINCT species)] AS figures"
)

TRAINING_READINESS = f"""
WITH observed AS (
    SELECT layer, unnest(['not_empty', 'required_columns', 'no_missing', 'enough_classes']) AS check_name,
           unnest(figures) AS observed
    FROM (SELECT 'bronze' AS layer, {_READINESS_METRICS} FROM measurements
          UNION ALL SELECT 'silver', {_READINESS_METRICS} FROM ({CLEAN_ROWS}))
)
SELECT *, CASE check_name WHEN 'not_empty' THEN observed > 0 WHEN 'enough_classes' THEN observed >= 2
                          ELSE observed = 0 END AS passed,
       bool_and(passed) OVER (PARTITION BY layer) AS ready
FROM observed
"""

_LAYER_METRICS = f"""
[count(*), {_MISSING_CELLS}, count(DISTINCT species), count(DISTINCT species) FILTER (species IN {_EXPECTED_SPECIES}),
 least({per_measure('min({m}) FILTER (NOT isnan({m}))')})] AS figures
"""

LAYER_CHECKS = f"""
WITH observed AS (
    SELECT layer, unnest(figures) AS observed,
           unnest(['row_count', 'missing_cells', 'species_count', 'required_species', 'min_measure']) AS check_name
    FROM (SELECT 'bronze' AS layer, {_LAYER_METRICS} FROM measurements
          UNION ALL SELECT 'silver', {_LAYER_METRICS} FROM ({CLEAN_ROWS})
          UNION ALL SELECT 'gold', {_LAYER_METRICS}
                    FROM (SELECT species, {per_measure('avg({m}) AS {m}')} FROM ({CLEAN_ROWS}) GROUP BY species))
)
SELECT layer, check_name,
       if((layer = 'bronze' AND check_name = 'missing_cells') OR (layer = 'silver' AND check_name LIKE '%species%'),
          'warn', 'error') AS severity,
       observed,
       CASE check_name WHEN 'row_count' THEN if(layer = 'gold', observed = 3, observed >= 100)
                       WHEN 'missing_cells' THEN observed = 0
                       WHEN 'min_measure' THEN coalesce(observed > 0, false)
                       ELSE observed = 3 END AS passed,
       bool_and(passed OR severity = 'warn') OVER (PARTITION BY layer) AS layer_passed
FROM observed
"""

_MISSING_RATIO = "SELECT '{m}_missing_share', avg(if({m} IS NULL OR isnan({m}), 1, 0)) FROM measurements"

BRONZE_ACCEPTANCE = f"""
WITH stored AS (SELECT column_name, column_type FROM (DESCRIBE measurements)), gaps(check_name, share) AS (
    {per_measure(_MISSING_RATIO, ' UNION ALL ')}
    UNION ALL SELECT 'species_missing_share', avg(if(species IS NULL, 1, 0)) FROM measurements
), figures(check_name, severity, figure, low, high) AS (
    SELECT check_name, 'error', coalesce(share, 0), 0, 0.05::DOUBLE FROM gaps
    UNION ALL SELECT 'row_count', 'error', count(*), 100, 'infinity'::DOUBLE FROM measurements
    UNION ALL SELECT 'required_columns', 'error', 5 - count(*), 0, 0
              FROM stored WHERE column_name IN ({per_measure("'{m}'")}, 'species')
    UNION ALL SELECT 'numeric_columns', 'error', 4 - count(*), 0, 0
              FROM stored WHERE column_name IN ({per_measure("'{m}'")}) AND column_type = 'DOUBLE'
    UNION ALL SELECT 'exact_columns', 'warn', if(list(column_name) = {MEASUREMENTS.names}, 1, 0), 1, 1 FROM stored
    UNION ALL SELECT 'unexpected_species', 'warn', count(*), 0, 0
              FROM measurements WHERE species NOT IN ('setosa', 'versicolor', 'virginica')
)
SELECT check_name, severity, figure::DOUBLE AS observed, figure BETWEEN low AND high AS passed,
       bool_and(passed OR severity = 'warn') OVER () AS verdict
FROM figures
"""
