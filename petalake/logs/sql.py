"""DuckDB reference SQL for the log queries. Tests run it on the input tables and compare it with the Spark results."""

from petalake.layers.sql import DECIMAL_NUMBER

NORMALIZED_LEVEL = "if(upper(level) = 'WARNING', 'WARN', upper(level))"

MESSAGE_WORDS = r"list_transform(regexp_extract_all(message, '[\p{L}\p{N}_]+'), lambda word: lower(word))"

# DuckDB's \S would match a vertical tab.
_NON_WHITESPACE = r"[^\s\v]"
_ENTRY_PATTERN = (
    r"'(?s)^(METRIC )?(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) (?:\[([^\]]*)\] )?"
    rf"({_NON_WHITESPACE}+) +({_NON_WHITESPACE}+) (?:({_NON_WHITESPACE}*) )?- (.*)$'"
)
_TEXT_BYTES = "coalesce(strlen(message), 0) + coalesce(strlen(error_details), 0)"

PARSED_LINES = f"""
SELECT log_file_id, line_no, prefix <> '' AS is_metric,
       if(time LIKE '0000%', NULL, try_strptime(time, '%Y-%m-%d %H:%M:%S,%g'))::TIMESTAMPTZ AS logged_at,
       nullif(thread, '') AS thread, {NORMALIZED_LEVEL} AS level, logger, nullif(context, '') AS context, message, line
FROM (SELECT *, unnest(regexp_extract(line, {_ENTRY_PATTERN},
                                      ['prefix', 'time', 'thread', 'level', 'logger', 'context', 'message']))
      FROM (SELECT DISTINCT * FROM log_lines))
"""

LOG_ENTRIES = (
    f"SELECT * EXCLUDE (line) FROM ({PARSED_LINES}) WHERE logged_at IS NOT NULL"
)

ERRORS_WITH_DETAILS = f"""
WITH owned AS (
    SELECT *, max(if(logged_at IS NULL, NULL, line_no)) OVER (PARTITION BY log_file_id ORDER BY line_no) AS entry_no
    FROM ({PARSED_LINES}) WHERE line IS NOT NULL
)
SELECT e.log_file_id, e.line_no, e.logged_at, e.message, count(d.line) AS detail_lines,
       string_agg(d.line, chr(10) ORDER BY d.line_no) AS error_details
FROM owned e LEFT JOIN owned d ON d.log_file_id = e.log_file_id AND d.entry_no = e.line_no AND d.logged_at IS NULL
WHERE e.logged_at IS NOT NULL AND e.level IN ('ERROR', 'FATAL') GROUP BY ALL
"""

MONITOR_MESSAGES = f"""
SELECT * FROM (
    SELECT *, CASE
        WHEN regexp_full_match(message, 'Pipeline {_NON_WHITESPACE}+ started') THEN 'Started'
        WHEN regexp_full_match(message, 'Pipeline {_NON_WHITESPACE}+ completed successfully') THEN 'Success'
        WHEN regexp_full_match(message, '(?s)Pipeline {_NON_WHITESPACE}+ failed: .*') THEN 'Failed'
        WHEN regexp_full_match(message, 'Data quality check for {_NON_WHITESPACE}+: (PASSED|FAILED)') THEN right(message, 6)
        WHEN regexp_full_match(message, 'Model metrics logged for {_NON_WHITESPACE}+') THEN 'metrics' END AS form,
        CASE WHEN message LIKE 'Pipeline%' THEN split_part(message, ' ', 2)
             WHEN message LIKE 'Data%' THEN left(split_part(message, ' ', 5), -1)
             ELSE split_part(message, ' ', 5) END AS subject
    FROM ({LOG_ENTRIES})
) WHERE form IS NOT NULL
"""

MESSAGE_FIELDS = f"""
SELECT log_file_id, line_no, logged_at, if(message LIKE 'Pipeline%', subject, NULL) AS pipeline_name,
       if(message LIKE 'Pipeline%', form, NULL) AS pipeline_status,
       if(form = 'Failed', substr(message, length('Pipeline ' || subject || ' failed: ') + 1), NULL) AS error_details,
       if(message LIKE 'Data%', subject, NULL) AS table_name,
       if(message LIKE 'Data%', form = 'PASSED', NULL) AS check_passed,
       if(form = 'metrics', subject, NULL) AS model_name
FROM ({MONITOR_MESSAGES})
"""

METRIC_VALUES = f"""
SELECT log_file_id, line_no, logged_at, if(scoped, segments[1], 'job') AS scope,
       if(scoped, array_to_string(segments[2:-2], '.'), NULL) AS entity, if(scoped, segments[-1], path) AS metric_name,
       substr(message, length(path) + 2) AS raw_value,
       if(regexp_full_match(raw_value, {DECIMAL_NUMBER}), try_cast(raw_value AS DOUBLE), NULL) AS metric_value
FROM (SELECT *, split_part(message, '=', 1) AS path, string_split(path, '.') AS segments,
             len(segments) >= 3 AND segments[1] IN ('data_quality', 'model') AS scoped
      FROM ({LOG_ENTRIES}) WHERE logger IN ('app.metrics', 'metrics') AND contains(message, '='))
"""

DOCUMENT_ROUTES = rf"""
SELECT log_id,
       if(regexp_matches(logger,
                         '^org\.apache\.(spark\.storage|spark\.scheduler\.TaskSetManager|hadoop|parquet)(\.|$)'),
          'WARN', 'INFO') AS min_level,
       CASE WHEN NOT coalesce({NORMALIZED_LEVEL} IN (min_level, 'WARN', 'ERROR', 'FATAL'), false) THEN 'dropped'
            WHEN regexp_matches(logger, '^app\.metrics(\.|$)') THEN 'metrics' ELSE 'main' END AS route
FROM log_documents
"""

DAILY_LOG_STATISTICS = f"""
SELECT logged_at::DATE AS log_date, count(*) AS doc_count, min(logged_at) AS first_logged,
       max(logged_at) AS last_logged, sum({_TEXT_BYTES})::BIGINT AS text_bytes,
       count(*) FILTER (received_at::DATE > logged_at::DATE) AS late_count
FROM log_documents GROUP BY 1
"""

RETENTION_TIERS = """
SELECT log_date, (DATE '2025-04-15' - log_date)::INT AS age_days,
       CASE WHEN age_days >= 30 THEN 'delete' WHEN age_days >= 2 THEN 'warm' ELSE 'hot' END AS tier,
       docs_before, if(tier = 'delete', 0, docs_before) AS docs_after
FROM (SELECT logged_at::DATE AS log_date, count(*) AS docs_before FROM log_documents GROUP BY 1)
"""

ROLLOVER_INDICES = f"""
WITH RECURSIVE arrivals AS (
    SELECT received_at, {_TEXT_BYTES} AS size, row_number() OVER in_order AS place,
           sum(size) OVER in_order - size AS bytes_before
    FROM log_documents WINDOW in_order AS (ORDER BY received_at, log_id)
), openers AS (
    SELECT 1 AS index_number, place FROM arrivals WHERE place = 1
    UNION ALL
    SELECT index_number + 1, min(later.place)
    FROM openers JOIN arrivals opener USING (place) JOIN arrivals later
      ON later.received_at >= opener.received_at + INTERVAL 24 HOUR
      OR later.bytes_before >= opener.bytes_before + 1073741824
    GROUP BY index_number
)
SELECT index_number, min(received_at) AS opened_at, max(received_at) AS last_received, count(*) AS doc_count,
       sum(size)::BIGINT AS text_bytes, index_number = max(index_number) OVER () AS is_write_index
FROM arrivals ASOF JOIN openers USING (place) GROUP BY index_number
"""

SEARCH_HITS = f"""
SELECT log_id, logged_at, message,
       len(list_intersect({MESSAGE_WORDS}, ['data', 'quality', 'check']))::INT AS matched_words
FROM log_documents WHERE matched_words > 0
"""

LATEST_DOCUMENTS = """
SELECT log_id, (row_number() OVER (ORDER BY logged_at DESC, log_id DESC))::INT AS position,
       logged_at, level, logger, pipeline_name, message
FROM log_documents QUALIFY position <= 10
"""

JOB_DOCUMENTS = """
SELECT log_id, row_number() OVER (ORDER BY logged_at, log_id) AS position,
       logged_at, level, logger, message, pipeline_status, environment
FROM log_documents WHERE pipeline_name = 'bronze_ingestion'
"""
