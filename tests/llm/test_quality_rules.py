"""Tests for quality rules, which filter lines first and then assess documents by how much text was removed."""

import random
from collections import Counter

from petalake.llm.quality_rules import QualityRules, assess_quality, filter_by_quality
from tests.llm.support import documents, in_order, generate_text, words
from tests.support import frame, get_physical_plan, rows_of

# Synthetic lines, including boilerplate and spam, mapped to the first rule they violate (None if valid).
EXPECTED_RULE_BY_LINE = {
    "A plain sentence.": None,
    'She asked, "Is it late?"': None,
    "It costs $5 & rose 3%! Really?": None,
    "One sentence ends here. Another does not": None,
    "これは文です。": None,
    "ประโยคภาษาไทย": None,
    "  \t": None,
    f"The terms of use were disputed. {generate_text(30, seed=1)}": None,
    "Home | News | Sport | About us.": "navigation",
    "« Previous page": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "BUY!! NOW!! CHEAP!!": "excess_punctuation",
    "best### deal$$$ ever.": "excess_punctuation",
    "a heading without an end": "no_sentence_end",
    "see example.com for more": "no_sentence_end",
}


def test_removed_lines_report_first_violated_rule(spark):
    (row,) = in_order(
        assess_quality(documents(spark, ["\n".join(EXPECTED_RULE_BY_LINE)]))
    )
    violations = [
        {"line": line_no, "rule": rule}
        for line_no, rule in enumerate(EXPECTED_RULE_BY_LINE.values(), 1)
        if rule
    ]
    assert row["removed_lines"] == violations
    assert row["clean_text"] == "\n".join(
        line for line, rule in EXPECTED_RULE_BY_LINE.items() if not rule
    )


def test_repeated_word_and_line_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choice(["a", "é"]) + rng.choice([" ", "\n", "\t ", "\n \n"])
            for _ in range(size)
        )
        for size in range(60)
    ]
    for row in in_order(assess_quality(documents(spark, texts))):
        tokens = row["text"].split()
        ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
        counts = Counter(ngrams)
        covered = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
        lines = [line for line in row["text"].split("\n") if line.strip()]
        assert (row["n_repeat_words"], row["n_dup_lines"]) == (
            len(covered),
            len(lines) - len(set(lines)),
        )


def test_rejects_documents_just_past_each_threshold(spark):
    def make_sentence(tokens):
        return " ".join(tokens) + " end."

    unique_words = [f"w{i}" for i in range(80)]
    line = "x" * 69 + "."
    texts = [
        make_sentence(unique_words[:19]),
        make_sentence(unique_words[:18]),
        make_sentence(unique_words[:9] * 2 + unique_words[9:50]),
        make_sentence(unique_words[:9] * 2 + unique_words[9:49]),
        None,
    ]
    kept_flags = [
        row["kept"] for row in in_order(assess_quality(documents(spark, texts)))
    ]
    assert kept_flags == [True, False, True, False, False]
    assessed_df = assess_quality(
        documents(spark, [f"{line}\n{'y' * 30}", f"{line}\n{'y' * 31}"]),
        QualityRules(min_words=1),
    )
    assert [(row["base_failed"], row["kept"]) for row in in_order(assessed_df)] == [
        (False, True),
        (False, False),
    ]


def test_filter_cleans_text_in_jvm_without_shuffle(spark):
    text = generate_text(60, seed=2)
    menu = " | ".join(words(60, seed=3))
    records = [
        (1, f"Home | News | Sport\n{text}", 0, "x"),
        (2, menu, 0, "y"),
        (3, text, 7, "z"),
    ]
    filtered_df = filter_by_quality(
        frame(spark, "doc_id long, text string, n_chars long, kept string", records)
    )
    assert rows_of(filtered_df) == [(1, text, len(text), "x"), (3, text, 7, "z")]
    assert not any(
        node in get_physical_plan(filtered_df)
        for node in ("Exchange", "Python", "Arrow")
    )
