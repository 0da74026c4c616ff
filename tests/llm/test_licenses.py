"""Tests that license template matching tolerates edits and reports only the best of any overlapping matches."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from petalake.llm import queries
from petalake.llm.alignment import EDIT, MATCH, align_in_band, winnow
from petalake.llm.license_templates import LICENSE_TEXTS, Template, default_templates
from petalake.llm.licenses import scan_licenses
from tests.llm.support import documents, in_order, generate_text

sequences = st.lists(st.integers(0, 3), min_size=1, max_size=10).map(np.array)


def find_license_matches(spark, texts, **options):
    return [
        [
            (
                match["license"],
                row["text"][match["start"] : match["end"]],
                match["coverage"],
            )
            for match in row["license_matches"]
        ]
        for row in in_order(scan_licenses(documents(spark, texts), **options))
    ]


@given(sequences, sequences)
def test_wide_band_matches_full_local_alignment(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1))
    for i, j in np.ndindex(len(template), len(text)):
        diagonal_score = scores[i, j] + (MATCH if template[i] == text[j] else -EDIT)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - EDIT, scores[i + 1, j] - EDIT
        )
    assert align_in_band(template, text, 0, 10).score == scores.max()


@given(sequences, st.integers(1, 5))
def test_winnow_selects_minimum_hash_in_each_window(hashes, window_size):
    indices = winnow(hashes, window_size)
    for start in range(max(len(hashes) - window_size, 0) + 1):
        assert (
            hashes[start : start + window_size].min()
            in hashes[indices[(indices >= start) & (indices < start + window_size)]]
        )


def test_each_template_matches_only_its_own_license(spark):
    templates = default_templates()
    matches = find_license_matches(
        spark,
        [
            f"é {generate_text(20, 1)}\n{template.text.upper()}\n{generate_text(20, 2)}"
            for template in templates
        ],
    )
    assert matches == [
        [(template.license, template.text.upper().rstrip("./"), 1.0)]
        for template in templates
    ]


def test_coverage_is_fraction_of_template_matched(spark):
    words = [f"w{i}" for i in range(100)]
    edited = " ".join(
        [
            *words[:20],
            "two",
            "more",
            *words[20:50],
            "changed",
            *words[51:70],
            *words[74:],
        ]
    )
    texts = [
        f"{edited} and again: {' '.join(words[10:])}",
        " ".join(words[:79]),
        " ".join(words[50:] + words[:50]),
    ]
    matches = find_license_matches(
        spark, texts, templates=[Template("Own", "text", " ".join(words))]
    )
    assert matches == [
        [("Own", edited, 0.95), ("Own", " ".join(words[10:]), 0.9)],
        [("Own", " ".join(words[:79]), 0.79)],
        [("Own", " ".join(words[50:]), 0.5), ("Own", " ".join(words[:50]), 0.5)],
    ]


def test_grant_without_warranty_disclaimer_has_partial_coverage(spark):
    full_text = LICENSE_TEXTS["MIT"].rstrip(".")
    grant = full_text.partition(".\nTHE SOFTWARE IS PROVIDED")[0]
    matches = find_license_matches(
        spark,
        [
            f"MIT License\n{grant}.\n{generate_text(50, 1)}",
            f"{grant}. {generate_text(200, 2)} {full_text}",
        ],
    )
    assert matches == [
        [("MIT", grant, 87 / 163)],
        [("MIT", grant, 87 / 163), ("MIT", full_text, 1.0)],
    ]


def test_detects_every_thirty_word_excerpt(spark):
    words = [f"w{i}" for i in range(300)]
    excerpts = [" ".join(words[start : start + 30]) for start in range(271)]
    matches = find_license_matches(
        spark,
        [*excerpts, " ".join(words[:29])],
        templates=[Template("Own", "text", " ".join(words))],
    )
    assert matches == [*([("Own", excerpt, 0.1)] for excerpt in excerpts), []]


def test_license_names_require_full_match_within_one_document(spark):
    texts = [
        None,
        "",
        "under the XYZ License",
        "All rights",
        "reserved",
        "CC BY-NC 9.0",
        LICENSE_TEXTS["MIT"][:200],
    ]
    *negative_results, repeated_matches = find_license_matches(
        spark, [*texts, "All rights reserved. " * 500]
    )
    assert negative_results == [[]] * len(texts)
    assert (
        repeated_matches == [("All-Rights-Reserved", "All rights reserved", 1.0)] * 500
    )


def test_rejects_invalid_templates(spark):
    for templates in ([], [Template("Own", "name", "too short")]):
        with pytest.raises(ValueError):
            scan_licenses(documents(spark, []), templates)


def test_flags_exactly_the_sample_documents_with_a_license_line(spark, sample_dir):
    expected_df = spark.read.parquet(f"{sample_dir}/documents.parquet").where(
        "text RLIKE '(?i)licen[sc]e|rights reserved'"
    )
    result_df = queries.license_findings(spark, sample_dir).where("n_matches > 0")
    assert (
        in_order(result_df.select("doc_id"))
        == in_order(expected_df.select("doc_id"))
        != []
    )
