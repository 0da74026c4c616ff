"""Search log documents by text, recency or job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from petalake.functions.text import count_matched_words, has_any_word
from petalake.operators.ordered import position, scan_in_order
from petalake.operators.ranking import get_top_n_rows
from petalake.sources.scratch import snapshot


def search_by_text(documents: DataFrame, search_text: str) -> DataFrame:
    """Return the documents whose message contains any word in ``search_text``, with a ``matched_words`` count."""
    message = col("message")
    hits = documents.where(has_any_word(message, search_text))
    return hits.withColumn("matched_words", count_matched_words(message, search_text))


def newest(documents: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` documents by event time (not arrival time), with their ``position``."""
    return get_top_n_rows(documents, [desc("logged_at"), desc("log_id")], count)


def search_by_job(documents: DataFrame, job_name: str) -> DataFrame:
    """Return all documents for a job, with their ``position`` in chronological order."""
    hits = documents.where(col("pipeline_name") == job_name)
    return scan_in_order(
        snapshot(hits), [], ["logged_at", "log_id"], position=position()
    )
