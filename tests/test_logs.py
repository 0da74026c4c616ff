"""Tests for log parsing, stack traces, routing, the log store and index rollover."""

import re
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, lit, sha2

from petalake.logs import parsing, queries, sql
from petalake.logs.files import read_log_files
from petalake.logs.levels import RoutingRules
from petalake.logs.rollover import (
    aggregate_non_boundary_blocks,
    compute_rollover_indices,
)
from petalake.logs.store import LogStore
from petalake.logs.traces import extract_errors_with_details
from petalake.schemas import LOG_DOCUMENTS
from petalake.session import configured
from petalake.sources.inputs import read_input
from petalake.sources.tables import LoadId
from petalake.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    at,
    frame,
    rows_of,
    collect_sql_rows,
    collect_values,
    write_inputs,
)

LOG_LINE_PATTERN = r"(METRIC )?(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) (?:\[([^\]]*)\] )?(\S+) +(\S+) (?:(\S*) )?- (.*)"


def parse_log_entry(line):
    """Parse a log line into its fields, or return None if it is not a valid entry."""
    match = re.fullmatch(LOG_LINE_PATTERN, line, re.ASCII | re.DOTALL)
    if not match:
        return None
    prefix, timestamp, thread, level, logger, context, message = match.groups()
    try:
        logged_at = datetime.strptime(timestamp, "%Y-%m-%d %H:%M:%S,%f").replace(
            tzinfo=timezone.utc
        )
    except ValueError:
        return None
    level = "WARN" if level.upper() == "WARNING" else level.upper()
    return (
        bool(prefix),
        logged_at,
        thread or None,
        level,
        logger,
        context or None,
        message,
    )


def test_parser_matches_reference_regex_on_fuzzed_lines(spark):
    # Generate synthetic lines from tokens that are significant in the log format.
    rng = Random(12)
    tokens = (
        "",
        "-",
        "-",
        "- ",
        "[",
        "]",
        "[main]",
        "[a]]",
        "warning",
        "app",
        "\t",
        "\n",
        "\xa0",
        "$1",
        "\U0001f33c",
    )

    def generate_line():
        timestamp_chars = list("2024-02-29 23:59:59,999")
        timestamp_chars[rng.randrange(len(timestamp_chars))] = rng.choice("0123469")
        return rng.choice(("", "METRIC ")) + " ".join(
            ["".join(timestamp_chars), *rng.choices(tokens, k=7)]
        )

    lines = list(enumerate(generate_line() for _ in range(6000)))
    expected = [
        (line_no, *parse_log_entry(text))
        for line_no, text in lines
        if parse_log_entry(text)
    ]
    lines_df = frame(spark, "line_no int, line string", lines).withColumn(
        "log_file_id", lit(1)
    )
    assert len(expected) > 500
    assert (
        rows_of(parsing.parse_entries(lines_df), "line_no", *parsing.ENTRY_COLUMNS)
        == expected
    )
    assert parsing.get_rejected_lines(lines_df).count() == len(lines) - len(expected)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 600)]
    (tmp_path / "sorting" / "host-1").mkdir(parents=True)
    (tmp_path / "sorting" / "host-1" / "job.log").write_text("\r\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = rows_of(
            read_log_files(spark, str(tmp_path)),
            "line_no",
            "line",
            "application",
            "host",
        )
    assert actual == [
        (line_no, line, "sorting", "host-1")
        for line_no, line in enumerate(lines, start=1)
    ]


def test_unparseable_lines_are_written_to_rejects_table(spark, warehouse, awkward_dir):
    entries = rows_of(
        queries.log_parse(spark, awkward_dir, warehouse.root), "log_file_id", "line_no"
    )
    rejects = rows_of(warehouse.read("log_rejects"), "log_file_id", "line_no")
    assert sorted(entries + rejects) == collect_sql_rows(
        "SELECT DISTINCT log_file_id, line_no FROM log_lines", awkward_dir
    )


@pytest.mark.parametrize("lines_per_chunk", [1, 9])
def test_stack_traces_continue_across_chunks(spark, awkward_dir, lines_per_chunk):
    errors = extract_errors_with_details(
        read_input(spark, awkward_dir, "log_lines"), lines_per_chunk
    )
    assert_matches_sql(errors, sql.ERRORS_WITH_DETAILS, awkward_dir)


def test_routing_partitions_by_route_and_uses_longest_prefix_match(
    spark, warehouse, tmp_path
):
    loggers = ["app", "app.chatty", "app.chatty.useful", "app.metrics.model"]
    documents = [
        {"log_id": log_id, "level": "info", "logger": logger}
        for log_id, logger in enumerate(loggers)
    ]
    rules = RoutingRules(
        min_levels={"app.chatty": "ERROR", "app.chatty.useful": "DEBUG"}
    )
    queries.log_route(
        spark, write_inputs(tmp_path, log_documents=documents), warehouse.root, rules
    )
    routed_table = warehouse.table("routed_logs")
    log_ids_by_route = {
        route: collect_values(routed_table.read([route]), "log_id")
        for route in routed_table.folders()
    }
    assert log_ids_by_route == {"main": [0, 2], "metrics": [3]}


def test_log_store_respects_max_file_size(spark, warehouse):
    message_col = sha2(col("id").cast("string"), 512)
    documents = spark.range(4000).withColumns(
        {"log_id": col("id"), "logged_at": lit(at(0)), "message": message_col}
    )
    store = LogStore(warehouse, max_file_bytes=200_000)
    store.append(documents, LoadId("first"))
    sizes = [
        file.stat().st_size for file in Path(store.table.location).rglob("*.parquet")
    ]
    assert max(sizes) <= 200_000 < sum(sizes)


def test_retention_deletes_compacts_or_skips_partitions_by_age(spark, warehouse):
    ages = (30, 29, 2, 1)
    expired, oldest_warm, newest_warm, hot = (str(at(30 - age).date()) for age in ages)
    documents = frame(
        spark,
        LOG_DOCUMENTS,
        [{"log_id": age, "logged_at": at(30 - age)} for age in ages],
    )
    store = LogStore(warehouse)
    for load_name in ("first", "second", "second"):
        store.append(documents, LoadId(load_name))
    before = store.table.folders()

    store = LogStore(Warehouse(spark, warehouse.root))
    report = rows_of(
        store.apply_retention(at(30).date()),
        "age_days",
        "tier",
        "docs_before",
        "docs_after",
    )
    after = store.table.folders()
    assert report == [
        (1, "hot", 2, 2),
        (2, "warm", 2, 2),
        (29, "warm", 2, 2),
        (30, "delete", 2, 0),
    ]
    assert not any(Path(folder).exists() for folder in before[expired])
    assert (len(after[oldest_warm]), len(after[newest_warm]), after[hot]) == (
        1,
        1,
        before[hot],
    )

    store.apply_retention(at(30).date())
    assert store.table.folders() == after


def test_rollover_by_age_and_size_matches_sequential_reference(spark):
    rng = Random(7)
    arrivals = sorted(
        (at(hours=rng.randrange(60)), i, rng.choice((0, 2, 10, 40))) for i in range(120)
    )
    max_age = timedelta(hours=6)
    indices = []
    for received_at, _, size in arrivals:
        if (
            not indices
            or received_at - indices[-1][0][0] >= max_age
            or sum(doc_bytes for _, doc_bytes in indices[-1]) >= 150
        ):
            indices.append([])
        indices[-1].append((received_at, size))
    expected = [
        (
            index_no,
            index[0][0],
            index[-1][0],
            len(index),
            sum(size for _, size in index),
            index_no == len(indices),
        )
        for index_no, index in enumerate(indices, start=1)
    ]
    assert {row[4] >= 150 for row in expected[:-1]} == {True, False}

    documents = [
        {"received_at": timestamp, "log_id": i, "message": "é" * (size // 2)}
        for timestamp, i, size in arrivals
    ]
    assert (
        rows_of(
            compute_rollover_indices(
                frame(spark, LOG_DOCUMENTS, reversed(documents)), max_age, 150
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("hours", "max_bytes"), [(20, 10**9), (999, 9_000), (20, 10_000)]
)
def test_block_aggregation_reduces_rows_and_preserves_rollover_boundaries(
    spark, hours, max_bytes
):
    rng = Random(8)
    arrivals = sorted(
        (at(minutes=rng.randrange(6000)), i, rng.choice((0, 2, 10, 40)))
        for i in range(4000)
    )
    index_starts, index_bytes = [], 0
    for arrival in arrivals:
        if (
            not index_starts
            or arrival[0] - index_starts[-1][0] >= timedelta(hours=hours)
            or index_bytes >= max_bytes
        ):
            index_starts.append(arrival)
            index_bytes = 0
        index_bytes += arrival[2]
    documents = [
        {"received_at": timestamp, "log_id": i, "message": "x" * size}
        for timestamp, i, size in arrivals
    ]
    aggregated_df = aggregate_non_boundary_blocks(
        frame(spark, LOG_DOCUMENTS, documents),
        timedelta(hours=hours),
        max_bytes,
        blocks=500,
    )
    log_ids, counts = zip(*rows_of(aggregated_df, "log_id", "docs"))
    assert {log_id for _, log_id, _ in index_starts} <= set(log_ids)
    assert len(set(log_ids)) < 400 and sum(counts) == 4000
