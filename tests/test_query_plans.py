"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from petalake.functions.times import DAY
from petalake.layers.deliveries import csv_rows, json_rows
from petalake.layers.gold import species_summary
from petalake.layers.silver import clean_rows
from petalake.logs.rollover import aggregate_non_boundary_blocks
from petalake.logs.store import GIGABYTE
from petalake.models.training import HoldOut, prepare_training_input
from petalake.monitoring.vector_alarm import score_pairs
from petalake.named_queries import QUERIES
from petalake.operators.checks import missing_share
from petalake.quality.derived_layers import prepare_layer_checks
from petalake.quality.rules import LAYER_RULES
from petalake.session import configured
from petalake.sources.inputs import read_input
from tests.support import get_physical_plan

# Maximum number of shuffles allowed for each single-scan report.
SHUFFLES_BY_QUERY = {
    "landing_schema_check": 0,
    "log_text_search": 0,
    "log_recent": 0,
    "silver_batch_checks": 1,
    "null_share_check": 1,
    "feature_correlation": 1,
    "feature_quartiles_approx": 1,
    "inference_run_preview": 1,
    "metric_line_parse": 1,
    "dash_error_table": 1,
    "run_durations": 1,
    "bronze_batch_checks": 2,
    "dash_model_metrics": 2,
    "log_distinct_counts_approx": 2,
}


@pytest.mark.parametrize("name", SHUFFLES_BY_QUERY)
def test_reports_scan_once_limit_shuffles_and_avoid_expensive_operators(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") <= SHUFFLES_BY_QUERY[name]
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            species_summary(clean_rows(read_input(spark, sample_dir, "measurements")))
        )
    pushed_filters, read_schema = re.search(
        "PushedFilters: (.*) ReadSchema: (.*)", plan
    ).groups()
    assert "GreaterThan(petal_width,0.0)" in pushed_filters
    assert "IsNotNull(species)" in pushed_filters
    assert "batch_id" not in read_schema


@pytest.mark.parametrize("parse", [csv_rows, json_rows])
def test_landing_files_are_parsed_without_shuffle(spark, sample_dir, parse):
    assert "Exchange" not in get_physical_plan(
        parse(read_input(spark, sample_dir, "landing_files"))
    )


def test_preview_limits_rows_per_run_before_shuffle(spark, sample_dir):
    _, before_shuffle = get_physical_plan(
        QUERIES["inference_run_preview"](spark, sample_dir)
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_vectors_are_never_shuffled(spark, sample_dir):
    after_shuffle, _ = get_physical_plan(
        score_pairs(read_input(spark, sample_dir, "vector_pairs"), 10.0)
    ).split("Exchange")
    assert "v1" not in after_shuffle


def test_error_details_scan_log_lines_once(spark, sample_dir):
    errors_df = QUERIES["log_error_details"](spark, sample_dir)
    errors_df.collect()
    assert (
        get_physical_plan(errors_df).partition("Initial Plan")[0].count("FileScan") == 1
    )


def test_holdout_does_not_rescan_source(spark, sample_dir):
    source_df = prepare_training_input(read_input(spark, sample_dir, "measurements"))
    df = HoldOut(source_df).rows
    assert get_physical_plan(df).count("FileScan") == 1 and set(
        df.inputFiles()
    ).isdisjoint(source_df.inputFiles())


def test_rollover_preaggregates_most_documents_in_one_scan_without_shuffle(
    spark, sample_dir
):
    documents_df = read_input(spark, sample_dir, "log_documents")
    aggregated_df = aggregate_non_boundary_blocks(documents_df, DAY, GIGABYTE)
    plan = get_physical_plan(aggregated_df)
    assert (
        plan.count("ReadSchema: struct<log_id") == 1 and "hashpartitioning" not in plan
    )
    assert aggregated_df.where("log_id IS NOT NULL").count() < documents_df.count() / 20


def test_layer_checks_share_one_scan_unless_rule_needs_row_level_data(
    spark, sample_dir
):
    bronze_df = read_input(spark, sample_dir, "measurements")
    for rules, extra_scans in (
        (LAYER_RULES, 0),
        ({"silver": [missing_share("source", 0.1)]}, 3),
    ):
        layers, _ = prepare_layer_checks(bronze_df, rules)
        assert (
            sum(df.inputFiles() == bronze_df.inputFiles() for df in layers.values())
            == extra_scans
        )
