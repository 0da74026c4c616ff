"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows, frame

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS,
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}
SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vo",
    "nel",
    "dri",
    "pa",
    "gos",
    "fi",
)


def words(
    num_words: int, seed: int, syllables: tuple[str, ...] = SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    num_words: int, seed: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate ``num_words`` synthetic words, with ten words per sentence and three sentences per line."""
    word_list = words(num_words, seed, syllables)
    sentences = [
        " ".join(word_list[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return frame(spark, "doc_id long, text string", enumerate(texts)).coalesce(2)


def in_order(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key])
    )


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``data_dir``. Omitted tables are empty and omitted values are null."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, record)) for record in tables.get(name, ())]
        pyarrow.parquet.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def assert_leading_columns_match_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the leading columns of ``df`` match the result of the DuckDB reference query."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = conn.sql(sql)
        assert df.columns[: len(expected.columns)] == expected.columns
        assert_rows(df.select(*expected.columns), expected.fetchall())
