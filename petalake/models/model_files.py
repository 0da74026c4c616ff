"""Load and run externally trained models. Runs on executors and imports nothing else from the library."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pandas as pd

# A model is any callable that maps a feature matrix (one row per sample) to a matrix of class scores.
Model = Callable[[np.ndarray], np.ndarray]
Opener = Callable[[bytes], Model]

_TIE_TOLERANCE = 1e-9


def open_linear(content: bytes) -> Model:
    """Load a linear model from JSON with one ``intercepts`` entry and one ``weights`` row per class."""
    params = json.loads(content)
    intercepts = np.array(params["intercepts"], float)
    weights = np.array(params["weights"], float)
    # Avoid matrix multiplication: its floating-point rounding can depend on the other rows in the batch.
    return lambda features: intercepts + (features[:, np.newaxis, :] * weights).sum(
        axis=2
    )


def open_onnx(content: bytes) -> Model:
    """Load an ONNX model with features as its first input and scores as its first output. Requires onnxruntime."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    model_input = session.get_inputs()[0]
    dtype = np.float64 if model_input.type == "tensor(double)" else np.float32
    return lambda features: session.run(
        None, {model_input.name: features.astype(dtype)}
    )[0]


OPENERS: dict[str, Opener] = {"json": open_linear, "onnx": open_onnx}


def classify(model: Model, samples: pd.DataFrame) -> pd.DataFrame:
    """Return the argmax class index (lowest on ties) and its softmax probability; null if any feature is not finite."""
    features = samples.to_numpy(dtype=float, na_value=np.nan)
    is_valid = np.isfinite(features).all(axis=1)
    class_indices = np.zeros(len(features), np.int32)
    confidence = np.full(len(features), np.nan)
    if is_valid.any():
        scores = np.asarray(model(features[is_valid]), dtype=float)
        shifted_scores = scores - scores.max(axis=1, keepdims=True)
        class_indices[is_valid] = (shifted_scores >= -_TIE_TOLERANCE).argmax(axis=1)
        confidence[is_valid] = 1 / np.exp(shifted_scores).sum(axis=1)
    predictions = pd.arrays.IntegerArray(class_indices, np.isnan(confidence))
    return pd.DataFrame({"predictions": predictions, "confidence": confidence})
