"""What the layer queries return, stated in DuckDB SQL over the input tables. The tests compare the two."""

from petalake.schemas import FLOWER_COLUMNS, MEASURES

DECIMAL_NUMBER = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"

_FLOWER_COLUMNS_SQL = ", ".join(FLOWER_COLUMNS)
_HEADER = "'sepal_length,sepal_width,petal_length,petal_width,species'"


def per_measure(template: str, separator: str = ", ") -> str:
    """``template`` once for each measure, which stands in for ``{m}``."""
    return separator.join(template.format(m=measure) for measure in MEASURES)


IS_CLEAN = f"coalesce(species IS NOT NULL AND {per_measure('{m} > 0 AND NOT isnan({m})', ' AND ')}, false)"

CLEAN_ROWS = f"SELECT * FROM measurements WHERE {IS_CLEAN}"

TRAINING_ROWS = f"{CLEAN_ROWS} AND {per_measure('isfinite({m})', ' AND ')}"

AVERAGES_AND_COUNT = f"{per_measure('avg({m}) AS avg_{m}')}, count(*) AS count_records"

_FILES = (
    r"SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM landing_files"
)

_CSV_LINES = f"""
SELECT *, len(fields) = 5 AS five_fields,
       len(list_filter(fields[1:4], lambda f: f <> '' AND NOT regexp_full_match(f, {DECIMAL_NUMBER}))) = 0 AS numeric
FROM (SELECT *, string_split(line, ',') AS fields
      FROM (SELECT * EXCLUDE (content, lines), unnest(lines[2:]) AS line
            FROM ({_FILES}) WHERE file_format = 'csv' AND lines[1] = {_HEADER}))
"""

BRONZE_FROM_CSV = f"""
SELECT file_id,
       try_cast(fields[1] AS DOUBLE) AS sepal_length, try_cast(fields[2] AS DOUBLE) AS sepal_width,
       try_cast(fields[3] AS DOUBLE) AS petal_length, try_cast(fields[4] AS DOUBLE) AS petal_width,
       nullif(fields[5], '') AS species, arrived_at AS ingestion_timestamp, source, batch_id
FROM ({_CSV_LINES}) WHERE five_fields AND numeric
"""

REJECTED_FILES_AND_LINES = f"""
SELECT file_id, path, 'empty_file' AS reason, NULL::VARCHAR AS line, 1::BIGINT AS occurrences
FROM landing_files WHERE file_format = 'csv' AND coalesce(content, '') = ''
UNION ALL
SELECT file_id, path, 'bad_header', lines[1], 1
FROM ({_FILES}) WHERE file_format = 'csv' AND content <> '' AND lines[1] <> {_HEADER}
UNION ALL
SELECT file_id, path, if(five_fields, 'not_a_number', 'field_count'), line, count(*)
FROM ({_CSV_LINES}) WHERE line <> '' AND NOT (five_fields AND numeric) GROUP BY ALL
"""

CHECKS_BY_FILE = f"""
WITH loaded AS (
    SELECT file_id, count(*) AS row_count, count(DISTINCT species) AS species_count,
           5 * count(*) - count(species) - {per_measure('count({m})', ' - ')} AS missing_cells,
           {per_measure('if(min({m}) > 0, 1, 0)', ' + ')} AS positive_minimums
    FROM ({BRONZE_FROM_CSV}) GROUP BY file_id
), figures AS (
    SELECT file_id, loaded.* EXCLUDE (file_id), if(lines[1] = {_HEADER}, 0, 1) AS exact_columns
    FROM ({_FILES}) LEFT JOIN loaded USING (file_id) WHERE file_format = 'csv'
), rules(check_name, severity, low, high) AS (
    VALUES ('row_count', 'error', 100, 200), ('species_count', 'error', 3, 3), ('missing_cells', 'warn', 0, 0),
           ('positive_minimums', 'error', 4, 4), ('exact_columns', 'error', 0, 0)
)
SELECT file_id, check_name, severity, coalesce(figure, 0)::DOUBLE AS observed, observed BETWEEN low AND high AS passed,
       bool_and(passed OR severity = 'warn') OVER (PARTITION BY file_id) AS verdict
FROM figures UNPIVOT INCLUDE NULLS (figure FOR check_name IN (COLUMNS(* EXCLUDE (file_id))))
JOIN rules USING (check_name)
"""

FILE_COLUMN_DIFFERENCES = f"""
WITH files AS (
    SELECT file_id, lines, if(coalesce(lines[1], '') = '', [], string_split(lines[1], ',')) AS header,
           string_split({_HEADER}, ',') AS expected
    FROM ({_FILES}) WHERE file_format = 'csv'
), cells AS (
    SELECT file_id, header, fields, unnest(expected[1:4]) AS measure
    FROM (SELECT file_id, header, expected, string_split(unnest(lines[2:]), ',') AS fields FROM files)
    WHERE len(fields) = len(header)
), texts AS (
    SELECT file_id, list(DISTINCT measure) AS found
    FROM (SELECT *, fields[list_position(header, measure)] AS cell FROM cells)
    WHERE cell <> '' AND NOT regexp_full_match(cell, {DECIMAL_NUMBER}) GROUP BY file_id
)
SELECT file_id, header = expected AS exact_columns, list_has_all(header, expected) AS has_required,
       list_filter(expected, lambda c: NOT list_contains(header, c)) AS missing_columns,
       list_filter(header, lambda c: NOT list_contains(expected, c)) AS extra_columns,
       list_filter(expected, lambda c: list_contains(found, c)) AS non_numeric_columns
FROM files LEFT JOIN texts USING (file_id)
"""

_JSON_MEASURE = "coalesce(max(number) FILTER (key = '{m}'), max(number) FILTER (key = '{m}_cm')) AS {m}"

# DuckDB also accepts NaN, Infinity and trailing commas, which are ruled out on the text outside strings.
BRONZE_FROM_JSON = rf"""
WITH objects AS MATERIALIZED (
    SELECT *, row_number() OVER () AS object_no
    FROM (SELECT * EXCLUDE (content, lines), unnest(lines) AS line FROM ({_FILES}) WHERE file_format = 'json')
    WHERE json_valid(line) AND regexp_matches(line, '^\s*\{{')
      AND NOT regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
), last_values AS (
    SELECT object_no, key,
           if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value::VARCHAR AS DOUBLE), NULL) AS number,
           if(type = 'VARCHAR', value ->> '$', NULL) AS text
    FROM objects, json_each(line) QUALIFY id = max(id) OVER (PARTITION BY object_no, key)
)
SELECT file_id, {per_measure(_JSON_MEASURE)}, max(text) FILTER (key = 'species') AS species,
       arrived_at AS ingestion_timestamp, source, batch_id
FROM objects LEFT JOIN last_values USING (object_no) GROUP BY object_no, file_id, arrived_at, source, batch_id
"""

SILVER_ROWS = f"SELECT specimen_id, {_FLOWER_COLUMNS_SQL} FROM ({CLEAN_ROWS})"

_REJECT_REASON_TEMPLATE = "CASE WHEN {m} IS NULL OR isnan({m}) THEN '{m}_missing' WHEN {m} <= 0 THEN '{m}_not_positive' END"

REJECTED_ROWS = f"""
SELECT specimen_id, batch_id, {_FLOWER_COLUMNS_SQL},
       list_filter([{per_measure(_REJECT_REASON_TEMPLATE)}, if(species IS NULL, 'species_missing', NULL)],
                   lambda reason: reason IS NOT NULL) AS reasons
FROM measurements WHERE NOT {IS_CLEAN}
"""

SCORED_ROWS = f"""
SELECT specimen_id, {_FLOWER_COLUMNS_SQL}, TIMESTAMPTZ '2025-04-15 00:00:00+00' AS processed_timestamp,
       ({per_measure('if({m} > 0 AND NOT isnan({m}), 1, 0)', ' + ')} + if(species IS NULL, 0, 1)) / 5 AS quality_score
FROM measurements
"""

CURRENT_SPECIMENS = f"""
SELECT specimen_id, {_FLOWER_COLUMNS_SQL}, ingestion_timestamp, batch_id FROM ({CLEAN_ROWS})
QUALIFY row_number() OVER (
    PARTITION BY specimen_id ORDER BY ingestion_timestamp DESC, batch_id DESC, {per_measure('{m} DESC')}, species DESC
) = 1
"""

SPECIES_AVERAGES = (
    f"SELECT species, {AVERAGES_AND_COUNT} FROM ({CLEAN_ROWS}) GROUP BY species"
)

SPECIES_AVERAGES_BY_DAY = f"""
SELECT ingestion_timestamp::DATE AS ingestion_date, species, count(*) AS new_records,
       {per_measure('sum(sum({m})) OVER so_far / sum(count(*)) OVER so_far AS avg_{m}')},
       (sum(count(*)) OVER so_far)::BIGINT AS count_records
FROM ({CLEAN_ROWS}) GROUP BY 1, 2
WINDOW so_far AS (PARTITION BY species ORDER BY ingestion_timestamp::DATE)
"""

IS_VALID_DELIVERY = f"""
count(*) BETWEEN 100 AND 200 AND count(DISTINCT species) = 3
AND {per_measure('coalesce(min({m}) FILTER (NOT isnan({m})) > 0, false)', ' AND ')}
"""

LAST_PASSING_DELIVERIES = f"""
WITH passing AS (
    SELECT source, batch_id, max(ingestion_timestamp) AS delivered_at
    FROM measurements GROUP BY ALL HAVING {IS_VALID_DELIVERY}
), chosen AS (
    SELECT * FROM passing QUALIFY row_number() OVER (PARTITION BY source ORDER BY delivered_at DESC, batch_id DESC) = 1
)
SELECT m.source, m.batch_id, specimen_id, {_FLOWER_COLUMNS_SQL}
FROM measurements m JOIN chosen c ON m.source IS NOT DISTINCT FROM c.source AND m.batch_id = c.batch_id
"""

EXPORT_FINGERPRINTS = f"""
SELECT unnest(['parquet', 'csv', 'json', 'sql']) AS route, * FROM (
    SELECT species, count(*) AS row_count,
           {per_measure('count(*) FILTER ({m} IS NULL)', ' + ')} AS null_cells,
           {per_measure('count(*) FILTER (isnan({m}))', ' + ')} AS nan_cells,
           count(DISTINCT source) AS source_count,
           {per_measure('sum(if(isfinite({m}), abs({m}), 0))', ' + ')} AS abs_total,
           max(ingestion_timestamp) AS last_ingested
    FROM measurements GROUP BY species
)
"""

FILE_LEDGER = f"""
SELECT file_id, path,
       if(original <> file_id, 'repeat', if(lines[1] = {_HEADER}, 'loaded', 'refused')) AS outcome,
       nullif(original, file_id) AS repeat_of, if(original = file_id, coalesce(line_count, 0), 0) AS bronze_rows
FROM (SELECT *, first(file_id) OVER (PARTITION BY path, content ORDER BY arrived_at, file_id) AS original
      FROM ({_FILES}) WHERE file_format = 'csv')
LEFT JOIN (SELECT file_id, count(*) AS line_count FROM ({BRONZE_FROM_CSV}) GROUP BY file_id) USING (file_id)
"""
