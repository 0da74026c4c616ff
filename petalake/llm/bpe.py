"""Byte-level BPE encoding and decoding using a tokenization automaton.

Token ids are stored as a binary column of little-endian unsigned 32-bit integers, which training data loaders
can read without conversion.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from petalake.llm.arrays import to_binary_array, flatten_bytes, records
from petalake.llm.documents import annotate, sanitized_text
from petalake.llm.tasks import BATCH_BYTES, make_batch_udf
from petalake.llm.token_automaton import TokenAutomaton
from petalake.llm.word_splitting import build_char_class_table, word_start_mask
from petalake.sources.storage import Storage

DEFAULT_FILE = "byte_bpe_50k.json"

_ID_BYTES = 4
# Maximum number of short words whose token ids each worker caches.
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_BYTES = 32


class Tokenizer:
    """A byte-level BPE vocabulary with its compiled automaton."""

    def __init__(
        self,
        automaton: TokenAutomaton,
        labels: list[bytes],
        added: dict[bytes, int],
        char_table: np.ndarray,
    ):
        self.automaton = automaton
        self._labels = pa.array(labels, pa.large_binary())
        self._added = added
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(added, key=len, reverse=True))) or b"(?!)"
        )
        self._kinds = char_table
        self._remembered: dict[bytes, bytes] = {}

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Each distinct word in the batch is encoded only once."""
        content, offsets = flatten_bytes(texts)
        added_spans = np.array(
            [match.span() for match in self._added_pattern.finditer(content)],
            dtype=np.int64,
        )
        is_start = word_start_mask(
            content, np.concatenate((offsets, added_spans.ravel())), self._kinds
        )
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        words = to_binary_array(content, starts).dictionary_encode()
        lookup = self._remembered.get
        encoded = [
            lookup(word) or self._encode_word(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed, word_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return to_binary_array(packed, word_offsets[np.searchsorted(starts, offsets)])

    def decode_batch(self, tokens: pa.Array) -> pa.Array:
        """Decode each row's packed token ids to text by concatenating their byte labels."""
        packed, offsets = flatten_bytes(tokens)
        if (offsets % _ID_BYTES).any():
            raise ValueError(f"Packed token ids must take {_ID_BYTES} bytes each")
        ids = np.frombuffer(packed, "<u4")
        labels = self._labels.take(pa.array(ids, mask=ids >= len(self._labels)))
        content, label_offsets = flatten_bytes(labels.fill_null(b""))
        bounds = label_offsets[offsets // _ID_BYTES].tolist()
        return pa.array(
            [content[a:b].decode(errors="replace") for a, b in zip(bounds, bounds[1:])],
            pa.string(),
        )

    def _encode_word(self, word: bytes) -> bytes:
        packed = array(
            "I",
            [self._added[word]] if word in self._added else self.automaton.encode(word),
        ).tobytes()
        if (
            len(word) <= _MAX_CACHED_WORD_BYTES
            and len(self._remembered) < _WORD_CACHE_SIZE
        ):
            self._remembered[word] = packed
        return packed


def load_tokenizer(
    spark: SparkSession, path: str | None = None, max_file_bytes: int = 32 << 20
) -> Tokenizer:
    """Load and compile the tokenizer at ``path``, defaulting to ``DEFAULT_FILE`` in the local ``$TOKENIZER_DIR``.

    Every worker holds the whole automaton in memory, so files larger than ``max_file_bytes`` are rejected.
    """
    path = path or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_FILE}"
    storage = Storage(spark, path)
    if storage.size_of(path) > max_file_bytes:
        raise ValueError(f"{path} is larger than max_file_bytes={max_file_bytes}")
    return compile_tokenizer(json.loads(storage.read_bytes(path)))


def compile_tokenizer(config: Mapping[str, Any]) -> Tokenizer:
    """Compile a tokenizer from a parsed JSON config in the ``tokenizers`` library format."""
    _check_supported(config)
    ids = config["model"]["vocab"]
    added_tokens = {
        token["content"].encode(): token["id"]
        for token in config.get("added_tokens") or ()
    }
    labels = [b""] * (max([*ids.values(), *added_tokens.values()]) + 1)
    byte_decoder = _build_byte_decoder()
    for symbols, token_id in ids.items():
        if symbols.encode() not in added_tokens:
            labels[token_id] = symbols.translate(byte_decoder).encode("latin-1")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    automaton = TokenAutomaton.compile(
        labels, [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    )
    for content, token_id in added_tokens.items():
        labels[token_id] = content
    return Tokenizer(automaton, labels, added_tokens, build_char_class_table())


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each full text, adding the ``tokens`` (packed token ids) and ``n_tokens`` columns.

    The ids match the ``tokenizers`` library with no special token insertion, truncation or padding. A special token
    that appears literally in a text maps to its own id. Null or empty texts have no tokens. Rows are independent.
    """

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        tokens = tokenizer.encode_batch(texts)
        return records(
            tokens=tokens, n_tokens=pc.binary_length(tokens).to_numpy() // _ID_BYTES
        )

    encode_udf = make_batch_udf(
        docs_df.sparkSession,
        tokenize_batch,
        "tokens binary, n_tokens long",
        BATCH_BYTES // 2,
    )
    return annotate(docs_df, encode_udf(sanitized_text()))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the packed ids in ``tokens``, including special tokens, into a ``decoded_text`` column.

    Nulls decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = make_batch_udf(df.sparkSession, tokenizer.decode_batch, "string")
    return df.withColumn("decoded_text", decode_udf(coalesce("tokens", lit(b""))))


def make_token_counter(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[Column], Column]:
    """Return a UDF that counts the tokens in each row of a non-null text column."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pc.divide(pc.binary_length(tokenizer.encode_batch(texts)), _ID_BYTES)

    return make_batch_udf(spark, count_tokens, "long", BATCH_BYTES // 2)


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points from 256 upward to non-printable bytes. Printable bytes represent themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(enumerate((byte for byte in range(256) if byte not in printable), 256))


def _check_supported(config: Mapping[str, Any]) -> None:
    model = config["model"]
    splitter = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config.get("added_tokens") or ()
    unsupported = {
        "model": model.get("type") != "BPE"
        or any(model.get(option) for option in model_options),
        "normalizer": config.get("normalizer") is not None,
        "pre_tokenizer": (
            splitter.get("type"),
            splitter.get("add_prefix_space"),
            splitter.get("use_regex", True),
        )
        != ("ByteLevel", False, True),
        "added_tokens": any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    }
    if components := [
        component for component, is_unsupported in unsupported.items() if is_unsupported
    ]:
        raise ValueError(
            f"Only plain byte-level BPE is supported; this tokenizer differs in {', '.join(components)}"
        )
