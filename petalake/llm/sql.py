"""DuckDB reference SQL for the corpus query columns that have an exact specification."""

_ASCII_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NUMBERED_DOCUMENTS = "numbered AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, text FROM documents)"

BENCHMARK_HITS = rf"""
WITH {_NUMBERED_DOCUMENTS},
docs AS (
    SELECT row, doc_id, regexp_extract_all({_ASCII_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM numbered
),
items AS (
    SELECT item_id, regexp_extract_all({_ASCII_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS size
    FROM benchmark WHERE size > 0
),
windows AS (
    SELECT item_id::VARCHAR AS item, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items
),
stretches AS (
    SELECT row, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)
),
hits AS (
    SELECT row, count(DISTINCT place) AS hit_words, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT row, item, unnest(range(start, start + size)) AS place FROM stretches JOIN windows USING (passage))
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(hits.items), 0) AS n_items,
       sha256(coalesce(array_to_string(hits.items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (row)
"""

WORD_AND_LINE_METRICS = rf"""
WITH {_NUMBERED_DOCUMENTS},
docs AS (
    SELECT row, doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM numbered
),
repeated AS (
    SELECT row, start
    FROM (
        SELECT row, unnest(range(1, len(words) - 6)) AS start,
               unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS passage
        FROM docs
    )
    QUALIFY count(*) OVER (PARTITION BY row, passage) > 1
),
covered AS (
    SELECT row, count(DISTINCT place) AS places
    FROM (SELECT row, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row)
"""

UNIGRAM_SCORES = rf"""
WITH {_NUMBERED_DOCUMENTS},
tokens AS (
    SELECT row, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
           unnest(list_append(regexp_extract_all({_ASCII_LOWER_TEXT}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM numbered
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row, doc_id, held_out
"""
