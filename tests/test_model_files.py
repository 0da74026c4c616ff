"""Tests for scoring with external model files."""

import math
import struct

import pytest

from petalake.models.foreign import score_with_model_file
from tests.support import INF, NAN, assert_rows, frame

SAMPLES = [(1.0, 0.0), (0.0, 2.0), (3.0, 3.0), (None, 1.0), (NAN, 1.0), (1.0, -INF)]

# (class index, confidence, label) for an identity model, whose logits equal its features. Ties go to the first class.
EXPECTED_PREDICTIONS = [
    (0, 1 / (1 + math.exp(-1)), "first"),
    (1, 1 / (1 + math.exp(-2)), "second"),
    (0, 0.5, "first"),
]


def assert_identity_model_scores(spark, model_file, **options):
    samples_df = frame(spark, "a double, b double", SAMPLES).coalesce(1)
    scored_df = score_with_model_file(
        samples_df, str(model_file), ["a", "b"], ["first", "second"], **options
    )
    assert_rows(
        scored_df,
        [
            (*sample, *prediction)
            for sample, prediction in zip(
                SAMPLES, EXPECTED_PREDICTIONS + [(None,) * 3] * 3
            )
        ],
    )


def build_identity_onnx_graph():
    """Encode a 2x2 identity MatMul as ONNX protobuf. Every integer and length must fit in a one-byte varint."""

    def encode_message(*fields):
        return b"".join(
            (
                bytes([tag << 3, value])
                if isinstance(value, int)
                else bytes([tag << 3 | 2, len(value)]) + value
            )
            for tag, value in fields
        )

    def encode_float_tensor_info(name):
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, 1)))))
        )

    matmul_node = encode_message((1, b"x"), (1, b"w"), (2, b"y"), (4, b"MatMul"))
    weights = encode_message(
        (1, 2), (1, 2), (2, 1), (8, b"w"), (9, struct.pack("<4f", 1, 0, 0, 1))
    )
    graph = encode_message(
        (1, matmul_node),
        (2, b"g"),
        (5, weights),
        (11, encode_float_tensor_info(b"x")),
        (12, encode_float_tensor_info(b"y")),
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


def test_scores_with_linear_model(spark, tmp_path):
    (tmp_path / "model.json").write_text(
        '{"intercepts": [0, 0], "weights": [[1, 0], [0, 1]]}'
    )
    assert_identity_model_scores(spark, tmp_path / "model.json")


def test_scores_with_onnx_model(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(build_identity_onnx_graph())
    assert_identity_model_scores(spark, tmp_path / "model.onnx")


def test_unknown_format_requires_custom_loader(spark, tmp_path):
    model_file = tmp_path / "model.factor"
    model_file.write_text("1")
    with pytest.raises(ValueError, match="opener"):
        assert_identity_model_scores(spark, model_file)
    assert_identity_model_scores(
        spark,
        model_file,
        opener=lambda content: lambda features: features * int(content),
    )
