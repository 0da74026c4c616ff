"""Fixtures for edge-case and empty corpora."""

import pytest

from tests.llm.support import generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with nulls in every column, empty and long texts, duplicate rows and IDs, and synthetic PII."""
    benchmark_text = generate_text(20, seed=1)
    texts = [
        None,
        "",
        " \n\t\r\x0b\x0c",
        "1234 ... !!!",
        "Ünïcode   İstanbul 𝔘𝔫𝔦 \x00 世界 <|endoftext|> \x85 end.",
        "x" * 30_000,
        "spam " * 300,
        generate_text(3000, seed=2),
        f"{generate_text(40, seed=3)}\n{benchmark_text.upper()}",
        f"{generate_text(60, seed=4)} Write to made.up@example.com or call +1 (202) 555-0143.",
        *(generate_text(50, seed) for seed in range(10, 22)),
    ]
    rows = [
        (doc_id, text, "xx" if doc_id % 5 else None, None, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[12],
        rows[12],
        (12, generate_text(50, seed=30), "yy", "web"),
        (None, generate_text(50, seed=31), "yy"),
        (None,),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=rows,
        benchmark=[
            (10, benchmark_text),
            (10, benchmark_text),
            (9, benchmark_text),
            (None, "spam spam"),
            (3, None),
            (4, "..."),
            (5, "1234"),
        ],
        labels=[
            (0, 0),
            (3, 0),
            (6, 0),
            (6, 0),
            (7, None),
            (None, 1),
            (99, 1),
            *((doc_id, 1) for doc_id in range(8, 20)),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
