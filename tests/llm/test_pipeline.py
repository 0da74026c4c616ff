"""End-to-end tests that the pipeline output reflects every stage. All personal data here is synthetic."""

import corpus_pipeline
from petalake.llm import bpe
from petalake.llm.decontamination import GAP_MARKER
from tests.llm.support import DOCUMENTS, in_order, generate_text, words, write_corpus
from tests.support import collect_values


def test_each_stage_filters_or_transforms_matching_documents(spark, tmp_path):
    clean_text, page_body, long_text, pii_prefix = (
        generate_text(count, seed) for seed, count in enumerate((200, 100, 400, 50))
    )
    benchmark_text = " ".join(f"item{i}" for i in range(13))
    texts = [
        clean_text,
        "Too short.",
        " | ".join(words(80, seed=9)),
        f"Home | News | Sport\n{page_body}",
        page_body,
        f"{clean_text} One more.",
        f"{generate_text(40, seed=8)} {benchmark_text}.",
        f"{long_text} {benchmark_text}.",
        f"{pii_prefix} Write to made.up@example.com now.",
        None,
    ]
    records = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    result_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, documents=records, benchmark=[(1, benchmark_text)]),
    )
    assert result_df.columns == [*DOCUMENTS.names, "tokens", "n_tokens"]
    rows = in_order(bpe.decode(result_df, bpe.load_tokenizer(spark)))
    expected = {
        0: clean_text,
        3: page_body,
        7: f"{long_text} {GAP_MARKER}.",
        8: f"{pii_prefix} Write to [EMAIL] now.",
    }
    assert {row["doc_id"]: row["decoded_text"] for row in rows} == expected
    assert all(
        row["text"] == row["decoded_text"] and row["n_chars"] == len(row["text"])
        for row in rows
    )


def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, odd_corpus, empty_corpus
):
    assert collect_values(corpus_pipeline.run(spark, odd_corpus), "doc_id") == [
        None,
        7,
        *sorted([12, *range(9, 22)]),
    ]
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
