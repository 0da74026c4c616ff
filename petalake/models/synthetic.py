"""Generate synthetic scoring input with realistic feature values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from petalake.functions.draws import normal
from petalake.schemas import DOUBLE, FEATURES, LONG, build_schema
from petalake.sources.inputs import conform_to_schema

# Per-feature (mean, standard deviation) and the lower bound for all features, in centimetres.
FEATURE_DISTRIBUTIONS = {
    "sepal_length_cm": (5.84, 0.83),
    "sepal_width_cm": (3.06, 0.44),
    "petal_length_cm": (3.76, 1.77),
    "petal_width_cm": (1.20, 0.76),
}
MIN_FEATURE_VALUE = 0.1

SYNTHETIC_SAMPLE_SCHEMA = build_schema(
    sample_id=LONG, **dict.fromkeys(FEATURES, DOUBLE)
)


def synthetic_flowers(spark: SparkSession, count: int, seed: int = 42) -> DataFrame:
    """Generate ``count`` samples with independent normal features, determined only by ``seed`` and ``sample_id``."""
    sample_id = col("id")
    features = (
        greatest(
            lit(MIN_FEATURE_VALUE), normal(seed, sample_id, name, mean, stddev)
        ).alias(name)
        for name, (mean, stddev) in FEATURE_DISTRIBUTIONS.items()
    )
    return conform_to_schema(
        spark.range(count).select(sample_id.alias("sample_id"), *features),
        SYNTHETIC_SAMPLE_SCHEMA,
    )
