"""Tests for the distributions and reproducibility of synthetic flower samples and random vectors."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from petalake.models.queries import synthetic_samples
from petalake.models.synthetic import synthetic_flowers
from petalake.monitoring.queries import random_vector_dots
from petalake.monitoring.vector_alarm import random_pairs
from petalake.session import configured
from tests.support import rows_of, collect_sql_rows

FLOWER_DISTRIBUTIONS = [
    NormalDist(5.84, 0.83),
    NormalDist(3.06, 0.44),
    NormalDist(3.76, 1.77),
    NormalDist(1.20, 0.76),
]


def compute_ks_statistic(values, expected_cdf):
    """Return the maximum absolute difference between the empirical and expected CDFs at the sample points."""
    sorted_values = np.sort(values)
    empirical_cdf = np.searchsorted(sorted_values, sorted_values, side="right") / len(
        sorted_values
    )
    return np.abs(
        empirical_cdf - [expected_cdf(value) for value in sorted_values]
    ).max()


def test_synthetic_features_are_independent_and_normal_above_lower_bound(
    spark, sample_dir
):
    ((count,),) = collect_sql_rows("SELECT count(*) FROM scoring_samples", sample_dir)
    sample_ids, *features = np.array(rows_of(synthetic_samples(spark, sample_dir))).T
    assert sample_ids.tolist() == list(range(count))
    assert np.min(features) == 0.1
    for values, distribution in zip(features, FLOWER_DISTRIBUTIONS, strict=True):
        assert compute_ks_statistic(values, distribution.cdf) < 2.5 / math.sqrt(count)
    assert np.abs(np.corrcoef(features) - np.eye(4)).max() < 5 / math.sqrt(count)


def test_random_vectors_are_uniform_and_trigger_no_alerts(spark, sample_dir):
    ((count,),) = collect_sql_rows(
        "SELECT count(DISTINCT pair_id) FROM vector_pairs", sample_dir
    )
    iterations, left, right, dot_products, alerts = zip(
        *rows_of(random_vector_dots(spark, sample_dir))
    )
    assert iterations == tuple(range(1, count + 1))
    assert np.shape([left, right]) == (2, count, 10)
    assert compute_ks_statistic(np.ravel([left, right]), float) < 2.5 / math.sqrt(
        20 * count
    )
    assert dot_products == pytest.approx(np.multiply(left, right).sum(axis=1))
    assert np.mean(dot_products) == pytest.approx(2.5, abs=3.5 / math.sqrt(count))
    assert not any(alerts)


@pytest.mark.parametrize("draw", [synthetic_flowers, random_pairs])
def test_samples_depend_on_seed_but_not_row_count_or_parallelism(spark, draw):
    baseline = rows_of(draw(spark, 50))
    with configured(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert rows_of(draw(spark, 80))[:50] == baseline
    assert rows_of(draw(spark, 50, seed=7)) != baseline


@pytest.mark.parametrize("query", [synthetic_samples, random_vector_dots])
def test_empty_input_generates_no_samples(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
