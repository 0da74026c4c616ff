"""Tests for behavior shared by all operators: word arrays, column pass-through and task serialization."""

import re
import subprocess
import sys

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import concat, lit

from petalake.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    lm_scoring,
    near_duplicates,
    pii,
    unigrams,
)
from petalake.llm.arrays import iter_slices
from petalake.llm.quality_classifier import (
    ClassifierParams,
    fit_quality_model,
    score_quality,
)
from petalake.llm.quality_rules import assess_quality, filter_by_quality
from petalake.llm.texts import NOT_SPACE, Texts
from tests.llm.support import documents, generate_text
from tests.support import frame

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = "_result _RESULT_ _row _part _digest _class block bucket count label node row rows size token words".split()

LOAD_WITHOUT_THE_LIBRARY = """
import pickle, sys, pyspark.core.broadcast
pyspark.core.broadcast._from_id = int
sys.modules["petalake"] = None
for sent in pickle.load(sys.stdin.buffer):
    pickle.loads(sent)
"""


def make_unmatched_benchmark(docs_df):
    return frame(
        docs_df.sparkSession, "item_id long, text string", [(1, "not in any document")]
    )


def fit_test_quality_model(docs_df):
    return fit_quality_model(
        docs_df, docs_df.withColumn("label", lit(1)), ClassifierParams(steps=2)
    )


SCORING_OPERATORS = {
    "contamination": lambda df: decontamination.find_contamination(
        df, make_unmatched_benchmark(df)
    ),
    "language": lambda df: language.identify_languages(
        df, language.fit_language_model(df)
    ),
    "licenses": licenses.scan_licenses,
    "classifier": lambda df: score_quality(df, fit_test_quality_model(df)),
    "mixing": lambda df: lm_scoring.score_texts(df, lm_scoring.fit_mixing_model(df)),
    "unigrams": lambda df: unigrams.score_unigrams(df, unigrams.fit_unigrams(df)),
    "tokens": lambda df: bpe.encode(df, bpe.load_tokenizer(df.sparkSession)),
    "classes": near_duplicates.find_near_duplicates,
    "personal_data": pii.find_personal_data,
    "rules": assess_quality,
}
CLEANING_OPERATORS = {
    "decontaminate": lambda df: decontamination.decontaminate(
        df, make_unmatched_benchmark(df)
    ),
    "mask": pii.mask_personal_data,
    "filter": filter_by_quality,
}


@given(
    st.lists(st.none() | st.text("ab\0é😀 \n\t", max_size=40), min_size=1, max_size=6)
)
def test_word_offsets_match_regex_and_hashes_match_only_for_equal_words(texts):
    batch = Texts.of(pa.array(["cut off", *texts], pa.string())[1:])
    words = batch.words(NOT_SPACE)
    matches = [list(re.finditer(r"[^ \n\t]+", text or "")) for text in texts]
    assert list(words.counts()) == list(map(len, matches))
    spans = zip(
        batch.code_point_offsets(words.starts), batch.code_point_offsets(words.ends)
    )
    assert list(spans) == [
        match.span() for doc_matches in matches for match in doc_matches
    ]
    expected_words = [match[0] for doc_matches in matches for match in doc_matches]
    assert (
        len(set(zip(expected_words, words.hashes())))
        == len(set(expected_words))
        == len(set(words.hashes()))
    )


def test_slices_cover_all_texts_and_exceed_size_limit_by_at_most_one_text():
    texts = pa.array(["a" * size for size in (0, 3, 3, 50, 1, 1, 9)])
    assert [(chunk.start, chunk.stop) for chunk in iter_slices(texts, 10)] == [
        (0, 4),
        (4, 7),
    ]
    assert not list(iter_slices(texts[:0], 10))


@pytest.mark.parametrize("name", [*SCORING_OPERATORS, *CLEANING_OPERATORS])
def test_extra_columns_pass_through_and_tasks_unpickle_without_petalake(
    spark, monkeypatch, name
):
    payloads, dumps = [], cloudpickle.dumps
    monkeypatch.setattr(
        cloudpickle,
        "dumps",
        lambda *args: payloads.append(dumps(*args)) or payloads[-1],
    )
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "lang",
        "with.dot",
        *(["kept", "spans", "n_words"] if name in CLEANING_OPERATORS else []),
    ]
    invalid_utf8 = concat("text", lit(b" \xff\xc3.").cast("string"))
    docs_df = documents(
        spark, [generate_text(40, seed) for seed in range(2)]
    ).withColumn("text", invalid_utf8)
    docs_df = docs_df.select(
        "*", *(lit(column).alias(column) for column in extra_columns)
    )

    result_df = (SCORING_OPERATORS | CLEANING_OPERATORS)[name](docs_df)
    rows = (
        result_df.toArrow()
        .select(["doc_id", *extra_columns])
        .sort_by("doc_id")
        .to_pylist()
    )
    assert [list(row.values()) for row in rows] == [
        [0, *extra_columns],
        [1, *extra_columns],
    ]
    assert name in SCORING_OPERATORS or result_df.columns == docs_df.columns

    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_THE_LIBRARY],
        input=dumps(payloads),
        check=True,
    )
