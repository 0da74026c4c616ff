"""Tests that context mixing yields valid probabilities and learns from both the corpus and the preceding text."""

import math
import pickle
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from petalake.llm import context_counts
from petalake.llm.byte_contexts import ByteCode, byte_pairs, byte_stream, context_hashes
from petalake.llm.context_counts import count_contexts
from petalake.llm.lm_scoring import MixingParams, fit_mixing_model, score_texts
from petalake.llm.mixer import LOGIT_UNIT, ContextIndex, code_lengths
from petalake.llm.texts import Texts
from petalake.llm.unigrams import fit_unigrams, score_unigrams
from tests.llm.support import documents, in_order, generate_text
from tests.support import assert_rows, frame

PARAMS = MixingParams()
TRAINING_TEXTS = [generate_text(300, seed) for seed in range(40)] + ["", None]


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(documents(spark, TRAINING_TEXTS), PARAMS)


def compute_code_lengths(model, *contents):
    return code_lengths(
        Texts(b"".join(contents), np.cumsum([0, *map(len, contents)])), model.predictors
    )


def test_byte_stream_normalizes_text_and_appends_terminator():
    texts = pa.array(["  One\t\nTWÖ ", "", " ", "x"])
    stream = byte_stream(texts, normalize=True)
    assert (stream.content, list(stream.bounds)) == (
        "one twÖ ".encode() + b"\xff\xff\xffx \xff",
        [0, 10, 11, 12, 15],
    )
    assert byte_stream(texts[1:], normalize=False).content == b"\xff \xffx\xff"


def test_byte_code_favors_frequent_bytes_and_covers_unseen_bytes():
    lengths = ByteCode.of(
        np.pad([4000, 2000, 1000], (0, 256 * 256 - 3))
    ).lengths.reshape(256, 256)
    assert list(lengths[0, :3]) == [1, 2, 3] and ((0.5**lengths).sum(axis=1) == 1).all()


@pytest.mark.parametrize("length", [0, 127, 128, 700])
def test_next_byte_probabilities_sum_to_one(model, length):
    prefix = generate_text(200, seed=99).lower().encode()[:length]
    prefix_bits = compute_code_lengths(model, prefix)[0] if prefix else 0
    extended_bits = compute_code_lengths(
        model, *(prefix + bytes([byte]) for byte in range(256))
    )
    assert np.exp2(prefix_bits - extended_bits).sum() == pytest.approx(1, abs=1e-3)


def test_mixer_adapts_to_out_of_distribution_text(model):
    passage = b"quixotic zebras jump by the wharf " * 8
    bits_1x, bits_9x, bits_10x = compute_code_lengths(
        model, passage, passage * 9, passage * 10
    )
    assert bits_10x - bits_9x < 0.85 * bits_1x


def test_unseen_prose_has_fewer_bits_per_byte_than_shuffled_text(spark, model):
    text = generate_text(300, seed=100)
    shuffled = "".join(np.random.default_rng(0).permutation(list(text)))
    prose, noise, empty, null, repeat = in_order(
        score_texts(documents(spark, [text, shuffled, "", None, text]), model)
    )
    assert prose["bits_per_byte"] < 1.7 < 4 < noise["bits_per_byte"]
    assert prose["log10_probability"] == pytest.approx(
        -prose["bits_per_byte"] * (len(text) + 2) * math.log10(2)
    )
    assert repeat["log10_probability"] == pytest.approx(
        prose["log10_probability"], rel=1e-6
    )
    assert (
        empty["n_bytes"] == 1
        and empty["log10_probability"] == null["log10_probability"] < 0
    )


def test_counts_are_independent_of_partitioning(spark, model):
    repartitioned_model = fit_mixing_model(
        documents(spark, TRAINING_TEXTS).repartition(5), PARAMS
    )
    assert np.array_equal(
        repartitioned_model.predictors.frequent.logits, model.predictors.frequent.logits
    )


def test_logits_match_per_context_counts(model):
    stream = byte_stream(pa.array(TRAINING_TEXTS), normalize=True)
    table = model.predictors.frequent
    texts = [b"\xff" + text for text in stream.content.split(b"\xff")[:-1]]
    histories = [text[: end + 1][-20:] for text in texts for end in range(len(text))]
    raw_contexts = [
        [history[-order:] for history in histories] for order in PARAMS.orders
    ]
    raw_contexts.append(
        [re.search(rb"[a-z]+$|.$", history)[0] for history in histories]
    )
    steps, positions = model.predictors.code.spell(byte_pairs(stream))
    for contexts, hashes in zip(raw_contexts, context_hashes(stream, PARAMS.orders)):
        events = [
            (contexts[position], step)
            for position, step in zip(positions.tolist(), steps.tolist())
        ]
        counts = Counter(events)
        zeros, ones = np.array(
            [
                (counts[context, step & ~1], counts[context, step | 1])
                for context, step in events
            ]
        ).T
        expected = np.rint(np.log((ones + 0.4) / (zeros + 0.4)) / LOGIT_UNIT).clip(
            -127, 127
        ) * (zeros + ones > 1)
        assert np.array_equal(
            table.logits_at(table.index.rows_of(hashes), positions, steps >> 1),
            expected,
        )


@pytest.mark.parametrize("max_frequent", [0, 300])
def test_scores_are_unchanged_when_most_contexts_are_not_broadcast(
    spark, model, max_frequent
):
    capped_model = fit_mixing_model(
        documents(spark, TRAINING_TEXTS), MixingParams(max_frequent=max_frequent)
    )
    n_frequent = capped_model.predictors.frequent.index.absent
    assert (
        n_frequent <= max_frequent
        and n_frequent + capped_model.rare.count()
        == model.predictors.frequent.index.absent
    )
    records = [
        (1, generate_text(200, seed=101)),
        *[(1, generate_text(90, seed=102))] * 2,
        (None, None),
        (None, "unheard of"),
    ]
    docs_df = frame(spark, "doc_id long, text string", records)
    assert_rows(
        score_texts(docs_df, capped_model),
        [tuple(row) for row in score_texts(docs_df, model).collect()],
    )


def test_cached_text_needs_about_one_lookup_per_byte(model, monkeypatch):
    text = byte_stream(pa.array(TRAINING_TEXTS[:1]), normalize=True).content
    expected_bits = compute_code_lengths(model, text)
    lookup_counts = []
    original_rows_of = ContextIndex.rows_of

    def spy_rows_of(index, contexts):
        lookup_counts.append(len(contexts))
        return original_rows_of(index, contexts)

    monkeypatch.setattr(ContextIndex, "rows_of", spy_rows_of)
    assert compute_code_lengths(model, text) == expected_bits
    assert len(text) <= sum(lookup_counts) < 1.5 * len(text)


@pytest.mark.parametrize("cached_contexts", [0, 50])
def test_code_lengths_are_independent_of_worker_cache(
    model, monkeypatch, cached_contexts
):
    texts = pa.array(
        [generate_text(400, seed=103), "qüixotic 漢字 42! " * 40, "", TRAINING_TEXTS[0]]
    )
    stream = byte_stream(texts, normalize=True)
    pickled_size = len(pickle.dumps(model.predictors))
    expected = code_lengths(stream, model.predictors)
    assert len(pickle.dumps(model.predictors)) == pickled_size
    monkeypatch.setattr("petalake.llm.mixer._CACHED_CONTEXTS", cached_contexts)
    unpickled_predictors = pickle.loads(pickle.dumps(model.predictors))
    assert all(
        np.array_equal(code_lengths(stream, unpickled_predictors), expected)
        for _ in range(2)
    )


@pytest.mark.parametrize("orders", [(1,), (2, 7, 9)])
def test_context_counts_respect_document_boundaries(spark, model, orders):
    # Synthetic test data.
    texts = [
        "ab",
        "",
        "a",
        "\0\0a\0",
        "ab ab,ab",
        "Überlanges überlanges",
        "漢字" * 9,
        generate_text(40, seed=104),
    ] * 2
    histories = [
        b"\xff" + text.encode()[:end]
        for text in texts
        for end in range(len(text.encode()) + 1)
    ]
    raw_contexts = [
        (order, history[-order:]) for order in orders for history in histories
    ]
    raw_contexts += [
        re.search(rb"[0-9A-Za-z\x80-\xfe]+\Z|.\Z", history, re.DOTALL)[0]
        for history in histories
    ]
    hashes = (
        context_hashes(byte_stream(pa.array(texts), normalize=False), orders)
        .view(np.int64)
        .ravel()
        .tolist()
    )
    expected_counts = Counter(raw_contexts)
    texts_df = frame(spark, "text string", zip(texts)).coalesce(1)
    counts_df = count_contexts(
        texts_df, 0, model.predictors.code, orders, normalize=False
    ).select("context", "count")
    assert_rows(
        counts_df,
        [
            (hashed, expected_counts[context])
            for hashed, context in set(zip(hashes, raw_contexts))
        ],
    )


def count_events(batches, orders=PARAMS.orders):
    events, batches = Counter(), [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    for batch in context_counts._count_partition_events(orders, False, 3, batches):
        for _, *packed in zip(*batch.to_pydict().values()):
            for context, pair, count in zip(
                *map(np.frombuffer, packed, context_counts._EVENT_DTYPES)
            ):
                events[int(context), int(pair)] += int(count)
    return events


def test_short_contexts_are_hashed_once_per_task_across_batches(monkeypatch):
    hash_counts = []
    original_unpack_grams = context_counts.unpack_grams

    def spy_unpack_grams(grams, *args):
        hash_counts.append(len(grams))
        return original_unpack_grams(grams, *args)

    monkeypatch.setattr(context_counts, "unpack_grams", spy_unpack_grams)
    events = count_events([TRAINING_TEXTS])
    single_batch_hash_count = sum(hash_counts)
    hash_counts.clear()
    assert count_events([text] for text in TRAINING_TEXTS) == events
    assert sum(hash_counts) < 1.1 * single_batch_hash_count


@pytest.mark.parametrize("orders", [(1,), (2, 3, 5), (2, 7, 9), (8,)])
@pytest.mark.parametrize("events_per_tally", [1, 2000, 1 << 20])
def test_event_counts_are_exact_for_any_flush_threshold(
    monkeypatch, orders, events_per_tally
):
    # Synthetic test data.
    texts = [
        "",
        None,
        "\0\0a\0b",
        "漢字" * 9,
        " ".join("abcdefghijkl"[:size] for size in range(13)),
        *TRAINING_TEXTS[:3],
    ]
    texts += [
        "abcdefghijkl"[:size] + suffix
        for size in range(6, 11)
        for suffix in ("", "\0", ",,")
    ]
    stream = byte_stream(pa.array(texts * 2), normalize=False)
    pairs = byte_pairs(stream).tolist()
    expected = Counter(
        event
        for row in context_hashes(stream, orders).tolist()
        for event in zip(row, pairs)
    )
    monkeypatch.setattr(context_counts, "_EVENTS_PER_TALLY", events_per_tally)
    assert count_events([*([text] for text in texts), [], texts], orders) == expected


def test_frequent_context_lookups_skip_large_table_probe(monkeypatch):
    contexts, unknown = np.random.default_rng(0).integers(
        1 << 64, size=(2, 200_000), dtype=np.uint64
    )
    index = ContextIndex(np.append(contexts, contexts[:9]))
    probe_counts = []
    original_probe = ContextIndex._probe
    assert np.array_equal(index.rows_of(contexts), np.arange(len(contexts)))
    assert (index.rows_of(np.append(unknown, np.uint64(0))) == index.absent).all()

    def spy_probe(index, contexts, *args):
        probe_counts.append(len(contexts))
        return original_probe(index, contexts, *args)

    monkeypatch.setattr(ContextIndex, "_probe", spy_probe)
    assert np.array_equal(index.rows_of(contexts[:10_000]), np.arange(10_000))
    assert sum(probe_counts) < 500


def test_unigram_scores_are_exact_when_most_words_are_not_broadcast(spark):
    def tokenize(text):
        return [*(text or "").lower().split(), None]

    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    records = [
        (1, generate_text(200, seed=101)),
        (1, generate_text(90, seed=102)),
        (None, None),
        (None, None),
        (4, "unheard of"),
    ]
    expected = [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 1) / total) for t in tokens),
        )
        for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in records)
    ]
    docs_df = frame(spark, "doc_id long, text string", records)
    assert_rows(
        score_unigrams(
            docs_df, fit_unigrams(documents(spark, TRAINING_TEXTS)), max_frequent=100
        ),
        expected,
    )
