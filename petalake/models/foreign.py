"""Batch scoring with an externally trained model loaded from a file."""

from collections.abc import Sequence
from pathlib import Path
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from petalake.models import model_files
from petalake.operators.checks import require_columns
from petalake.reports.predictions import with_class_name
from petalake.schemas import DOUBLE, FEATURES, INT, SPECIES, build_schema
from petalake.sources.storage import Storage

# Serialize the module with each task so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(model_files)

# Linear species classifier bundled with the library.
BUNDLED_MODEL = (
    f"file:{Path(__file__).resolve().with_name('linear_species_model.json')}"
)

MAX_MODEL_BYTES = 512 * 1024 * 1024


def score_with_model_file(
    samples: DataFrame,
    model_uri: str,
    features: Sequence[str] = FEATURES,
    classes: Sequence[str] = SPECIES,
    opener: model_files.Opener | None = None,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> DataFrame:
    """Add ``predictions``, ``confidence`` and ``predicted_class`` using the model stored at ``model_uri``.

    The loader is chosen by file extension unless ``opener`` is given. Each task loads the model once
    and scores Arrow batches containing only the features. Every Python worker holds a full copy of the model, so
    files larger than ``max_model_bytes`` are rejected; raise the limit if worker memory allows.
    """
    require_columns(samples, features)
    opener = opener or model_files.OPENERS.get(model_uri.rpartition(".")[2])
    if opener is None:
        raise ValueError(
            f"Give an opener for {model_uri}; the known suffixes are {sorted(model_files.OPENERS)}"
        )
    storage = Storage(samples.sparkSession, model_uri)
    if storage.size_of(model_uri) > max_model_bytes:
        raise ValueError(
            f"{model_uri} is larger than max_model_bytes={max_model_bytes}"
        )
    model_broadcast = samples.sparkSession.sparkContext.broadcast(
        storage.read_bytes(model_uri)
    )

    @pandas_udf(build_schema(predictions=INT, confidence=DOUBLE))
    def predict_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = opener(model_broadcast.value)
        for batch in batches:
            yield model_files.classify(model, batch)

    scored = samples.withColumn("_result", predict_udf(struct(*features))).select(
        *samples.columns, "_result.*"
    )
    return with_class_name(scored, classes)
