"""Tests for BPE parity with the tokenizers library and for encode/decode round trips."""

import json
import os
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from petalake.llm import bpe
from petalake.llm.token_automaton import TokenAutomaton
from tests.llm.support import documents, in_order

TEXT_FRAGMENTS = [
    *"'stdm ",
    "re",
    "ve",
    "ll",
    "  ",
    "\n",
    "\r\n",
    " ",
    "　",
    "\x85",
    "\x1c",
    "é",
    "世",
    "٣",
    "1",
    "!",
    "😀",
]


@pytest.fixture(scope="module")
def definition():
    return json.loads(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE).read_bytes())


@pytest.fixture(scope="module")
def tokenizer(definition):
    return bpe.compile_tokenizer(definition)


@pytest.fixture(scope="module")
def library(definition):
    return tokenizers.Tokenizer.from_str(json.dumps(definition))


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def assert_encoding_matches(reference_tokenizer, tokenizer, texts):
    packed = tokenizer.encode_batch(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [unpack_token_ids(tokens) for tokens in packed.to_pylist()] == expected
    assert tokenizer.decode_batch(packed).to_pylist() == texts


def apply_merges_in_order(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [merged]
            pos += 1
    return tokens


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=10),
    st.text("ab", max_size=20),
)
def test_automaton_accepts_only_canonical_tokenizations(merge_indices, text):
    vocab = [bytes([byte]) for byte in range(256)]
    tokens = list(b"ab")
    merges = []
    for left_index, right_index in merge_indices:
        left = tokens[left_index % len(tokens)]
        right = tokens[right_index % len(tokens)]
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            tokens.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton.compile(vocab, merges)
    assert automaton.encode(text.encode()) == apply_merges_in_order(
        text.encode(), merges
    )
    for path in map(list, product(tokens, repeat=3)):
        assert automaton.accepts(path) == (
            apply_merges_in_order(b"".join(vocab[token] for token in path), merges)
            == path
        )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
        ).map("".join),
        max_size=5,
    )
)
def test_encoding_matches_reference_on_edge_cases(library, tokenizer, texts):
    assert_encoding_matches(library, tokenizer, texts)


def test_encoding_matches_reference_on_sample_documents_and_long_words(
    library, tokenizer, sample_dir
):
    texts = pyarrow.parquet.read_table(f"{sample_dir}/documents.parquet")[
        "text"
    ].to_pylist()[:300]
    assert_encoding_matches(
        library,
        tokenizer,
        [*texts, "a" * 20_001, "=" * 5_003, " " * 3_000, "0123456789" * 500],
    )


def test_decoding_matches_reference_on_arbitrary_ids(library, tokenizer):
    ids = (
        np.random.default_rng(0)
        .choice([*range(300), 50_256, 60_000], (200, 6))
        .astype("<u4")
    )
    decoded = tokenizer.decode_batch(pa.array([row.tobytes() for row in ids]))
    assert decoded.to_pylist() == [
        library.decode(row.tolist(), skip_special_tokens=False) for row in ids
    ]


def test_documents_round_trip_through_encode_and_decode(spark, library, tokenizer):
    texts = ["It's 42 degrees…\n\n  Really?", "", None, "a<|endoftext|> b"]
    rows = in_order(
        bpe.decode(bpe.encode(documents(spark, texts), tokenizer), tokenizer)
    )
    for row, text in zip(rows, texts, strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert (
            unpack_token_ids(row["tokens"]),
            row["n_tokens"],
            row["decoded_text"],
        ) == (expected, len(expected), text or "")


def test_rejects_unsupported_tokenizers_and_oversized_files(spark, definition):
    with pytest.raises(ValueError, match="normalizer"):
        bpe.compile_tokenizer({**definition, "normalizer": {"type": "NFC"}})
    with pytest.raises(ValueError, match="max_file_bytes"):
        bpe.load_tokenizer(spark, max_file_bytes=1000)
