"""Detect and remove benchmark contamination in training documents.

Benchmark items are tokenized into words and indexed in a generalized suffix automaton, and each document's words
are streamed through it. A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Words are compared by 64-bit hash. A window is an n-gram of ``window`` consecutive words from an item, or the whole
item if it is shorter.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    flatten,
    floor,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from petalake.functions.binding import evaluate_once, let
from petalake.llm.arrays import parent_indices, records, run_offsets
from petalake.llm.documents import (
    annotate,
    filter_and_rewrite,
    unique_column_name,
    sanitized_text,
)
from petalake.llm.suffix_automaton import ROOT, SuffixAutomaton
from petalake.llm.tasks import make_batch_udf
from petalake.llm.texts import ALPHANUMERIC, Texts, Words
from petalake.operators.lookup import join_lookup
from petalake.operators.ordered import scan_in_order, sum_before
from petalake.sources.scratch import snapshot

# Placeholder for a removed span. It is tokenized as a word, so the surrounding words cannot form a new window.
GAP_MARKER = "[…]"

_MATCH_SCHEMA = (
    "n_words long, longest_match long, items array<string>,"
    " spans array<struct<first_word long, end_word long, first_byte int, end_byte int>>"
)


@dataclass(frozen=True)
class ContaminationLimits:
    """Thresholds for contamination detection.

    Attributes:
        window: Match length threshold. A match of this many words is a hit, as is one that covers a whole item.
        max_hit_percent: Coverage threshold. A document is contaminated if hits cover at least this percentage
            of its words.
        shard_bytes: Benchmark bytes per automaton, which the shard's last item may exceed. Each worker needs about
            ten times this much memory. A larger benchmark costs one scan of the documents per shard.
    """

    window: int = 13
    max_hit_percent: int = 5
    shard_bytes: int = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Annotate each document with its overlap with the items (``item_id``, ``text``) in ``benchmark``.

    Adds the following columns:

    - ``n_words``: the number of words in the document.
    - ``n_hit``: the number of words covered by any matching window.
    - ``contaminated``: whether the document has hits that reach the coverage threshold.
    - ``items``: the distinct ids of the items with a matching window, as sorted strings.
    - ``longest_match``: the most consecutive words shared with a single item, or 0 if there are no hits.
    - ``spans``: the ranges of hit words as word indices and UTF-8 byte offsets, zero-based and end-exclusive.

    Null or empty text has no words and is never contaminated. An item with no words has no windows, and an item
    with a null id produces hits but is not listed. Duplicate items count once, and duplicate documents get the
    same result.
    """
    docs_with_helpers, matches = _search_shards(docs, benchmark, limits)
    return annotate(docs_with_helpers, matches).drop(
        *set(docs_with_helpers.columns) - set(docs.columns)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Drop contaminated documents and replace the hit spans in the remaining ones with ``GAP_MARKER``."""
    docs_with_helpers, matches = _search_shards(docs, benchmark, limits)
    cleaned = filter_and_rewrite(
        docs_with_helpers,
        matches,
        text=_remove_spans,
        keep=lambda found: ~found["contaminated"],
    )
    return cleaned.drop(*set(docs_with_helpers.columns) - set(docs.columns))


def _search_shards(
    docs: DataFrame, benchmark: DataFrame, limits: ContaminationLimits
) -> tuple[DataFrame, Column]:
    """Return the documents, possibly with helper columns, and an expression for their matches across all shards."""
    shards = _shard_benchmark(benchmark, limits.shard_bytes)

    def match_shard(shard: DataFrame) -> Column:
        return make_batch_udf(
            docs.sparkSession, _Matcher(shard.toArrow(), limits.window), _MATCH_SCHEMA
        )(sanitized_text())

    first_shard_matches = match_shard(shards[0])
    if len(shards) == 1:
        return docs, let(
            first_shard_matches, lambda found: _flag_contamination(found, limits)
        )

    # Materialize only the hits of the other shards, one row per distinct text, so a worker never holds two automata.
    join_key = unique_column_name(docs, "_digest")
    matches_col = unique_column_name(docs, "_earlier")
    keyed_docs = docs.withColumn(join_key, sha2(sanitized_text(), 256))
    hits = None
    for shard in shards[1:]:
        shard_matches = keyed_docs.select(
            join_key, evaluate_once(match_shard(shard)).alias(matches_col)
        )
        shard_hits = snapshot(
            shard_matches.where(col(matches_col)["longest_match"] > 0).distinct()
        ).rows
        hits = shard_hits if hits is None else hits.union(shard_hits)
    hits_by_text = snapshot(
        hits.groupBy(join_key).agg(collect_list(matches_col).alias(matches_col))
    )
    all_matches = array_append(coalesce(matches_col, F.array()), first_shard_matches)
    return join_lookup(keyed_docs, hits_by_text, [join_key], "left"), let(
        let(all_matches, _merge_shard_matches),
        lambda found: _flag_contamination(found, limits),
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and split them into shards of about ``shard_bytes`` bytes."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= shard_bytes:
        return [items]
    with snapshot(
        items.withColumn("draw", xxhash64("item_id", "text"))
    ) as hashed_items:
        with_offsets = scan_in_order(
            hashed_items, [], ["draw"], bytes_before=sum_before(item_bytes)
        )
        sharded = with_offsets.select(
            "item_id", "text", floor(col("bytes_before") / shard_bytes).alias("shard")
        )
        materialized = snapshot(sharded, shards=collect_set("shard"))
    return [
        materialized.rows.where(col("shard") == shard)
        for shard in sorted(materialized.figures["shards"])
    ]


def _merge_shard_matches(parts: Column) -> Column:
    """Combine an array of per-shard match results into one, merging overlapping and adjacent spans."""

    def merge_span(merged: Column, span: Column) -> Column:
        all_but_last = F.slice(merged, 1, F.size(merged) - 1)
        last = try_element_at(merged, lit(-1))
        extended = last.withField("end_word", span["end_word"]).withField(
            "end_byte", span["end_byte"]
        )
        return (
            when(span["end_word"] <= last["end_word"], merged)
            .when(
                span["first_word"] <= last["end_word"],
                array_append(all_but_last, extended),
            )
            .otherwise(array_append(merged, span))
        )

    spans = sort_array(flatten(parts["spans"]))
    return struct(
        parts[0]["n_words"].alias("n_words"),
        array_max(parts["longest_match"]).alias("longest_match"),
        sort_array(array_distinct(flatten(parts["items"]))).alias("items"),
        aggregate(spans, F.slice(spans, 1, 0), merge_span).alias("spans"),
    )


def _flag_contamination(found: Column, limits: ContaminationLimits) -> Column:
    n_hit = aggregate(
        found["spans"],
        lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    contaminated = (n_hit > 0) & (
        100 * n_hit >= limits.max_hit_percent * found["n_words"]
    )
    return found.withField("n_hit", n_hit).withField("contaminated", contaminated)


def _remove_spans(found: Column) -> Column:
    spans = found["spans"]

    def join_unmatched_segments(content: Column) -> Column:
        starts = array_prepend(spans["end_byte"], 0)
        ends = array_append(spans["first_byte"], octet_length(content))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(segments, GAP_MARKER)

    return when(
        F.size(spans) > 0, let(sanitized_text().cast("binary"), join_unmatched_segments)
    ).otherwise(col("text"))


def _tokenize_words(texts: pa.Array) -> Words:
    return Texts.of(texts).lowered().words(ALPHANUMERIC)


class _Matcher:
    """Matches texts against one shard, using a suffix automaton whose window states are marked."""

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize_words(items["text"])
        tokens, vocabulary = pd.factorize(words.hashes())
        sequences = [
            tokens[start:end].tolist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self._vocabulary = pd.Index(vocabulary)
        self._item_ids = items["item_id"].to_pylist()
        self._window = window
        self._shortest_window = min([window, *filter(None, map(len, sequences))])
        self._automaton = SuffixAutomaton.of(sequences)

        # For a match of at least `window` words, the last window belongs to the nearest state on the suffix link
        # path whose own link is shorter than `window`. A shorter item is the longest substring of its final state.
        lengths = np.array(self._automaton.lengths)
        links = np.array(self._automaton.links)
        is_window = (lengths >= window) & (lengths[links] < window)
        is_window[
            [
                self._window_ends(tokens)[0]
                for tokens in sequences
                if 0 < len(tokens) < window
            ]
        ] = True
        self._nearest_window = array("i", bytes(4 * len(lengths)))
        for state in np.argsort(lengths)[1:].tolist():
            self._nearest_window[state] = (
                state if is_window[state] else self._nearest_window[links[state]]
            )

        windows_by_item = [
            {self._nearest_window[state] for state in self._window_ends(tokens)}
            for tokens in sequences
        ]
        states = np.array(
            [state for item_windows in windows_by_item for state in item_windows],
            dtype=np.int32,
        )
        sort_indices = np.argsort(states)
        self._owned_windows = states[sort_indices]
        self._owners = np.repeat(
            np.arange(len(windows_by_item), dtype=np.int32),
            [len(item_windows) for item_windows in windows_by_item],
        )[sort_indices]

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_words(texts)
        longest_match = np.zeros(len(texts), dtype=np.int64)
        window_states: dict[int, set[int]] = defaultdict(set)
        spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for text_idx, offset, tokens in self._known_runs(words):
            for start, end, window_state, match_length in self._hits(tokens, offset):
                longest_match[text_idx] = max(longest_match[text_idx], match_length)
                window_states[text_idx].add(window_state)
                while spans[text_idx] and spans[text_idx][-1][1] >= start:
                    start = min(start, spans[text_idx].pop()[0])
                spans[text_idx].append((start, end))

        def to_relative_span(
            text_idx: int, start: int, end: int
        ) -> tuple[int, int, int, int]:
            word_offset = words.bounds[text_idx]
            byte_offset = words.texts.bounds[text_idx]
            return (
                start - word_offset,
                end - word_offset,
                words.starts[start] - byte_offset,
                words.ends[end - 1] - byte_offset,
            )

        span_type = pa.struct(
            dict.fromkeys(
                ("first_word", "end_word", "first_byte", "end_byte"), pa.int64()
            )
        )
        text_indices = range(len(texts))
        return records(
            n_words=words.counts(),
            longest_match=longest_match,
            items=pa.array(
                [
                    self._items_with(window_states[text_idx])
                    for text_idx in text_indices
                ],
                pa.list_(pa.string()),
            ),
            spans=pa.array(
                [
                    [to_relative_span(text_idx, *span) for span in spans[text_idx]]
                    for text_idx in text_indices
                ],
                pa.list_(span_type),
            ),
        )

    def _window_ends(self, tokens: list[int]) -> list[int]:
        """Return the automaton state reached at the last word of each of an item's windows."""
        return [state for state, _ in self._automaton.walk(tokens)][
            min(len(tokens), self._window) - 1 :
        ]

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, tokens) for each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word resets the automaton to the root, so only the runs between such words are scanned.
        """
        tokens = self._vocabulary.get_indexer(words.hashes())
        text_indices = parent_indices(words.bounds)
        offsets = run_offsets(tokens >= 0, text_indices)
        for run in np.flatnonzero(
            (np.diff(offsets) >= self._shortest_window) & (tokens[offsets[:-1]] >= 0)
        ):
            start, end = offsets[run : run + 2].tolist()
            yield int(text_indices[start]), start, tokens[start:end].tolist()

    def _hits(
        self, tokens: Iterable[int], offset: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, state, match length) for each matching window, ordered by end position.

        The match length is that of the full match ending at that position, which may be longer than the window.
        """
        lengths = self._automaton.lengths
        links = self._automaton.links
        for end, (state, match_length) in enumerate(
            self._automaton.walk(tokens), offset + 1
        ):
            window_state = self._nearest_window[state]
            while window_state != ROOT:
                size = min(lengths[window_state], self._window)
                if size <= match_length:
                    yield end - size, end, window_state, match_length
                window_state = self._nearest_window[links[window_state]]

    def _items_with(self, window_states: set[int]) -> list[str]:
        if not window_states:
            return []
        states = np.array(list(window_states), dtype=np.int32)
        bounds = zip(
            np.searchsorted(self._owned_windows, states),
            np.searchsorted(self._owned_windows, states + 1),
        )
        return sorted(
            {
                self._item_ids[item_idx]
                for start, end in bounds
                for item_idx in self._owners[start:end]
            }
            - {None}
        )
