"""Tests for the corpus queries on sample tables, edge-case rows and empty tables."""

import pytest

from petalake.llm import queries, sql
from tests.llm.support import assert_leading_columns_match_sql
from tests.support import rows_of, collect_values

SQL_BY_QUERY = {
    queries.benchmark_contamination: sql.BENCHMARK_HITS,
    queries.language_model_scores: sql.UNIGRAM_SCORES,
    queries.quality_verdicts: sql.WORD_AND_LINE_METRICS,
}
QUERIES_WITHOUT_SQL = (
    queries.document_languages,
    queries.license_findings,
    queries.quality_scores,
    queries.token_digests,
    queries.near_duplicate_classes,
    queries.personal_data_spans,
)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_leading_columns_match_sql(
        query(spark, data_dir), SQL_BY_QUERY[query], data_dir
    )


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_query_returns_one_complete_row_per_document(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    rows = rows_of(query(spark, data_dir))
    assert [row[0] for row in rows] == collect_values(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    assert all(value is not None for row in rows for value in row[2:])
    assert all(
        0 <= value <= 1 for row in rows for value in row if isinstance(value, float)
    )
