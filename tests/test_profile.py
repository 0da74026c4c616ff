"""Tests comparing exact and approximate profiling statistics with NumPy and exact counts."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from petalake.dashboards import queries as dashboards
from petalake.dashboards.jobs import approx_distinct_counts
from petalake.layers.sql import TRAINING_ROWS
from petalake.operators import profile
from petalake.operators.quantiles import QUARTILES, approximate_quantiles
from petalake.reports import queries as reports
from petalake.schemas import MEASURES
from tests.support import INF, NAN, assert_rows, at, frame, rows_of, collect_sql_rows


def assert_within_rank(estimates, probabilities, sorted_values, rank_error):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in sorted_values
        assert (
            bisect_right(sorted_values, estimate)
            >= (probability - rank_error) * len(sorted_values) - 1
        )
        assert (
            bisect_left(sorted_values, estimate)
            <= (probability + rank_error) * len(sorted_values) + 1
        )


@pytest.mark.usefixtures("either_size")
def test_describe_matches_numpy(spark):
    values = [*np.random.default_rng(4).normal(1e6, 3, 901).tolist(), *[1e6] * 301]
    records = [{"x": value} for value in (*values, NAN, INF, None)] + [{"single": 2.0}]
    df = frame(spark, "x double, single double, absent double", records)
    quantiles = np.percentile(values, [0, 25, 50, 75, 100])
    assert_rows(
        profile.describe(df, df.columns),
        [
            ("x", len(values), np.mean(values), np.std(values, ddof=1), *quantiles),
            ("single", 1, 2.0, None, *[2.0] * 5),
            ("absent", 0, *[None] * 7),
        ],
    )


def test_histogram_matches_numpy_over_shared_range(spark):
    samples = np.random.default_rng(5).normal((0, 4), 1, (300, 2))
    actual = rows_of(
        profile.histogram(
            frame(spark, "a double, b double", samples.tolist()), ["a", "b"], bins=7
        )
    )
    expected = [
        np.histogram(column, 7, (samples.min(), samples.max()))[0]
        for column in samples.T
    ]
    assert [row[-1] for row in actual] == np.concatenate(expected).tolist()


def test_constant_column_falls_in_first_bin_and_has_null_correlation(spark):
    df = frame(
        spark, "flat double, rising double", [(0.1, float(i)) for i in range(30)]
    )
    assert rows_of(profile.histogram(df, ["flat"], bins=2), "bin", "value_count") == [
        (1, 30),
        (2, 0),
    ]
    assert [row[-1] for row in rows_of(profile.correlation_matrix(df, df.columns))] == [
        None,
        None,
        None,
        1.0,
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = frame(
        spark,
        "kind string, x double",
        [(None, x) for x in (-9.0, -9.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0, 7.5)],
    )
    assert_rows(
        profile.box_plot(df, "x", ["kind"]), [(None, 9, 2.0, 3.0, 4.0, 2.0, 7.0, 3)]
    )


def test_merged_sketches_stay_within_rank_error(spark):
    quantiles_df = spark.range(0, 200_000, 1, 16).agg(
        *approximate_quantiles(col("id"), QUARTILES, 0.001)
    )
    assert_within_rank(quantiles_df.first(), QUARTILES.values(), range(200_000), 0.001)


def test_approx_quartiles_per_species_are_within_rank_error(spark, awkward_dir):
    unpivot_sql = f"UNPIVOT ({TRAINING_ROWS}) ON {', '.join(MEASURES)}"
    exact = collect_sql_rows(
        f"SELECT species, name, list(value ORDER BY value) FROM ({unpivot_sql}) GROUP BY ALL",
        awkward_dir,
    )
    estimated = rows_of(reports.feature_quartiles_approx(spark, awkward_dir))
    for actual, (species, feature, sorted_values) in zip(estimated, exact, strict=True):
        assert actual[:3] == (species, feature, len(sorted_values))
        assert_within_rank(actual[3:], QUARTILES.values(), sorted_values, 0.001)


def test_approx_execution_time_percentiles_per_job_are_within_rank_error(
    spark, awkward_dir
):
    exact_sql = """
    SELECT pipeline_name, list_sort(list(execution_time_seconds)) FROM log_documents
    WHERE pipeline_status = 'Success' AND pipeline_name IS NOT NULL AND isfinite(execution_time_seconds) GROUP BY 1
    """
    estimated = rows_of(
        dashboards.execution_time_percentiles_approx(spark, awkward_dir)
    )
    for (name, count, *estimates, max_duration), (job, durations) in zip(
        estimated, collect_sql_rows(exact_sql, awkward_dir), strict=True
    ):
        assert (name, count, max_duration) == (job, len(durations), durations[-1])
        assert_within_rank(estimates, (0.5, 0.95, 0.99), durations, 0.005)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_low_cardinality_distinct_counts_are_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
    SELECT logged_at::DATE AS day, count(*),
           count(DISTINCT host), count(DISTINCT pipeline_name), count(DISTINCT message)
    FROM log_documents GROUP BY ROLLUP (day)
    """
    assert_rows(
        dashboards.log_distinct_counts_approx(spark, data_dir),
        collect_sql_rows(exact_sql, data_dir),
    )


def test_high_cardinality_distinct_counts_are_within_five_percent(spark):
    documents_df = spark.range(200_000).select(
        when(col("id") < 100_000, at(0)).otherwise(at(1)).alias("logged_at"),
        lit(None).cast("string").alias("host"),
        lit("job").alias("pipeline_name"),
        (col("id") % 150_000).cast("string").alias("message"),
    )
    total_row, *daily_rows = rows_of(approx_distinct_counts(documents_df))
    assert total_row[1:] == (200_000, 0, 1, pytest.approx(150_000, rel=0.05))
    assert [row[-1] for row in daily_rows] == pytest.approx([100_000] * 2, rel=0.05)
