"""Tests for PII patterns, the semi-Markov CRF and masking. All personal data here is synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from petalake.llm import pii, queries, semi_crf
from petalake.llm.pii_examples import generate_examples
from petalake.llm.pii_patterns import pattern_spans
from tests.llm.support import documents, in_order, generate_text, write_corpus
from tests.support import frame

TEXT_FRAGMENTS = [
    *"a.@-+ (0é",
    "1.2.",
    "255",
    "256.",
    "0007.",
    "x@y.z",
    "+1 202 555",
    "4111 1111-",
    "11111111",
    "00000000000",
]


def find_reference_spans(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(get_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(get_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
@example("@a.b@c.d_e@f.g@h.i +4111111111119 1.2.3.4.5.6.7.8")
def test_linear_time_search_matches_reference_regexes(text):
    assert pattern_spans(text) == find_reference_spans(text)


def test_long_character_runs_do_not_hang_or_overflow():
    assert pattern_spans("a" * 300_000 + "@ " + "7" * 300_000 + ".1.1.1") == []


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (0, 0, 1),
        (0, 0, 2),
        (0, 1, 2),
        (0, 1, 4),
        (0, 2, 3),
        (0, 3, 4),
        (2, 0, 1),
    ]
    segments = semi_crf.Segments(*np.array(spans).T, lengths=np.array([4, 0, 2]))
    scores = rng.normal(size=(len(spans), 2))
    transitions = rng.normal(size=(2, 2))
    stats_by_path = {}
    for kinds in product((None, 0, 1), repeat=len(spans)):
        path = tuple(
            (candidate, kind)
            for candidate, kind in enumerate(kinds)
            if kind is not None
        )
        neighbours = zip(path, path[1:])
        gaps = [
            (spans[b][1] - spans[a][2], x, y)
            for (a, x), (b, y) in neighbours
            if spans[a][0] == spans[b][0]
        ]
        if all(gap >= 0 for gap, _, _ in gaps):
            span_counts = np.zeros(scores.shape)
            pair_counts = np.zeros(transitions.shape)
            for entity in path:
                span_counts[entity] = 1
            for gap, x, y in gaps:
                pair_counts[x, y] += gap == 0
            stats_by_path[path] = (
                np.exp(
                    (span_counts * scores).sum() + (pair_counts * transitions).sum()
                ),
                span_counts,
                pair_counts,
            )

    best_path = max(stats_by_path, key=lambda path: stats_by_path[path][0])
    assert (
        tuple(zip(*semi_crf.viterbi_decode(segments, scores, transitions))) == best_path
    )
    weights, *counts = zip(*stats_by_path.values())
    for actual, path_counts in zip(
        semi_crf.marginals(segments, scores, transitions), counts
    ):
        assert actual == pytest.approx(np.average(path_counts, axis=0, weights=weights))


def test_detects_unseen_synthetic_entities_with_exact_offsets(spark):
    texts, gold_spans = zip(*generate_examples(600, seed=1))
    rows = in_order(pii.find_personal_data(documents(spark, texts)))
    spans, rule_spans = (
        {(row["doc_id"], *span.values()) for row in rows for span in row[column]}
        for column in ("spans", "pattern_spans")
    )
    expected = {
        (doc_id, *span)
        for doc_id, doc_spans in enumerate(gold_spans)
        for span in doc_spans
    }
    assert rule_spans <= spans
    assert len(spans & expected) > 0.95 * len(expected) and len(
        spans - rule_spans - expected
    ) < 0.02 * len(spans)


def test_masks_only_spans_detected_by_patterns_or_model(spark):
    expected_by_text = {
        "Écrivez à made.up@example.org, or use 192.0.2.17.": "Écrivez à [EMAIL], or use [IP].",
        "Ask Dr. Quillon Farthing about card 4111 1111 1111 1111.": "Ask Dr. [PERSON] about card [CARD].",
        "She lives at 221 Invented Street, born on 03/14/1962.": "She lives at [ADDRESS], born on [BIRTH_DATE].",
        "Ring (202) 555-0143 or write to nobody [at] example [dot] org now.": "Ring [PHONE] or write to [EMAIL] now.",
        "use +1 (202) 555-0143 4111111111111111, not 4111111111111112": "use [PHONE] [CARD], not 4111111111111112",
        'set token = "00ff00ff00ff00ff00ff00ff00ff00ff" first': 'set token = "[SECRET]" first',
    }
    clean_texts = [
        "Version 2.0 of the Open Widget Toolkit cost $19.99 in 1998.",
        generate_text(3000, seed=1),
        "",
        None,
    ]
    masked_rows = in_order(
        pii.mask_personal_data(documents(spark, [*expected_by_text, *clean_texts]))
    )
    assert [row["text"] for row in masked_rows] == [
        *expected_by_text.values(),
        *clean_texts,
    ]


def test_masks_names_and_addresses_across_letter_cases_and_scripts(spark):
    expected_by_text = {
        "my name is john smith": "my name is [PERSON]",
        "Ask Mr. JOHN SMITH about it.": "Ask Mr. [PERSON] about it.",
        "It went to 12 MAIN STREET by post.": "It went to [ADDRESS] by post.",
        "She lives at 12 main street, in town.": "She lives at [ADDRESS], in town.",
        "Ask Dr. Иван Петров about it.": "Ask Dr. [PERSON] about it.",
        "Ask Dr. Νίκος Παππάς about it.": "Ask Dr. [PERSON] about it.",
    }
    clean_texts = [
        "THE SOFTWARE IS PROVIDED WITHOUT WARRANTY OF ANY KIND",
        "Сегодня идёт дождь.",
        "call me when you can",
    ]
    masked_rows = in_order(
        pii.mask_personal_data(documents(spark, [*expected_by_text, *clean_texts]))
    )
    assert [row["text"] for row in masked_rows] == [
        *expected_by_text.values(),
        *clean_texts,
    ]


def test_model_learns_context_cues_for_entities_resembling_ordinary_words(spark):
    names = ["".join(letters) for letters in product("bdklm", "aeiou", "nrst", "aeiou")]
    model = pii.fit_span_model(
        [(f"the user alias {name} left", [("alias", 15, 19)]) for name in names]
    )
    masked_df = pii.mask_personal_data(
        documents(spark, ["the user alias zuvo left"]), model
    )
    assert masked_df.first()["text"] == "the user alias [ALIAS] left"


def test_detects_entities_before_and_after_long_numeric_table(spark):
    table = "3 14 " * 5000
    (row,) = in_order(
        pii.mask_personal_data(
            documents(spark, [f"SSN 000-12-3456 and {table}and SSN 000-65-4321"])
        )
    )
    assert row["text"] == f"SSN [NATIONAL_ID] and {table}and SSN [NATIONAL_ID]"


def test_fits_span_model_from_labelled_dataframe(spark):
    records = [
        (f"shows badge Q-{n} at gate {n % 9}", [("badge", 12, 17)])
        for n in range(100, 400)
    ]
    records += [("gate 7", None)]
    labelled_df = frame(
        spark,
        "text string, spans array<struct<kind string, start long, end long>>",
        records,
    )
    examples = pii.sample_examples(labelled_df, max_examples=200)
    masked_df = pii.mask_personal_data(
        documents(spark, ["gate 3 lost badge Q-777"]), pii.fit_span_model(examples)
    )
    assert (
        len(examples) == 200
        and masked_df.first()["text"] == "gate 3 lost badge [BADGE]"
    )


def test_query_counts_and_lists_spans(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[(1, "😀 +4111111111119 or a@b.c, SSN 000-12-3456"), (2, None)],
    )
    rule_spans = "phone:2:16,card:3:16,email:20:25"
    assert [
        tuple(row.values())
        for row in in_order(queries.personal_data_spans(spark, data_dir))
    ] == [
        (
            1,
            1,
            0,
            1,
            1,
            hashlib.sha256(rule_spans.encode()).hexdigest(),
            f"{rule_spans},national_id:31:42",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
