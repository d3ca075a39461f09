"""Tests for scoring with tree models and externally trained models. All models are synthetic."""

import math
import struct

import numpy as np
import pytest
from pyspark import cloudpickle

from candlewatch import Locations
from candlewatch.config import FEATURE_COLUMNS
from candlewatch.models import trees, xgboost_json
from candlewatch.models.trees import ModelError, Node, TreeModel
from candlewatch.plans import alerting, detection, scoring
from tests.support import column, make_tables, rows, make_series, make_xgboost_json

MAX_HIGH_INDEX = FEATURE_COLUMNS.index("max_high")
SPIKE_RETURN = 4.0 / 1.1 - 1


@pytest.fixture(scope="module")
def two_series(tmp_path_factory):
    return make_tables(
        tmp_path_factory.mktemp("two"),
        stored_candles=make_series("CALM") + make_series("PUMP", spike_at=9),
    )


def logistic(margin: float):
    return pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-5)


def test_features_are_compared_in_single_precision(spark):
    model = TreeModel(
        "edge",
        [
            [
                Node("max_high", float(np.float32(0.1)), 1, 2, 0.0),
                Node.leaf(-1.0),
                Node.leaf(1.0),
            ]
        ],
    )
    # 0.1 is below the threshold as a double, but equal to it when cast to float.
    values = [-1e300, 0.0999, 0.1, 1e300]
    features_df = spark.createDataFrame(
        [[value] * len(FEATURE_COLUMNS) for value in values], FEATURE_COLUMNS
    )
    assert rows(trees.score(features_df, model), "max_high", "pumped") == list(
        zip(values, [0, 0, 1, 1])
    )


def test_cyclic_tree_is_rejected():
    with pytest.raises(ModelError, match="later nodes"):
        TreeModel("loop", [[Node("max_high", 1.0, 0, 1, 0.0), Node.leaf(1.0)]])


def test_pickled_classifier_receives_features_in_order(spark, two_series, tmp_path):
    feature_index = MAX_HIGH_INDEX

    class LabelsOnly:
        def predict(self, features):
            return features[:, feature_index] > 1

    class WithProbabilities(LabelsOnly):
        def predict_proba(self, features):
            return 1 / (1 + np.exp(np.outer(features[:, feature_index] - 1, [1, -1])))

    for model, probabilities in [
        (LabelsOnly(), [None, None]),
        (WithProbabilities(), map(logistic, [-1, SPIKE_RETURN - 1])),
    ]:
        path = tmp_path / f"{type(model).__name__}.pkl"
        path.write_bytes(cloudpickle.dumps(model))
        scored_df = scoring.score_with_external_model(
            spark, two_series, model_path=str(path)
        )
        assert rows(scored_df, "symbol", "probability", "pumped") == list(
            zip(["CALM", "PUMP"], probabilities, [0, 1])
        )
        locations = Locations(two_series.data, str(path.with_suffix("")))
        detection.detect_with_external_model(spark, locations, model_path=str(path))
        assert column(alerting.alert_feed(spark, locations), "pair") == ["PUMP"]


def make_onnx_logistic_model(weights: list[float], intercept: float) -> bytes:
    """Build an ONNX model with one LinearClassifier node, encoded by hand to avoid depending on the onnx package."""

    def encode_message(*fields: tuple) -> bytes:
        encoded = b""
        for field_number, value in fields:
            content = value.encode() if isinstance(value, str) else value
            if isinstance(content, int):
                encoded += encode_varint(field_number << 3) + encode_varint(content)
            else:
                encoded += (
                    encode_varint(field_number << 3 | 2)
                    + encode_varint(len(content))
                    + content
                )
        return encoded

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_tensor_info(name: str, element_type: int) -> bytes:
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, element_type)))))
        )

    def make_floats_attribute(name: str, values: list[float]) -> tuple:
        return 5, encode_message(
            (1, name), (7, struct.pack(f"<{len(values)}f", *values)), (20, 6)
        )

    node = encode_message(
        *(
            (1, "features"),
            (2, "label"),
            (2, "scores"),
            (4, "LinearClassifier"),
            (7, "ai.onnx.ml"),
        ),
        make_floats_attribute(
            "coefficients", [-weight for weight in weights] + weights
        ),
        make_floats_attribute("intercepts", [-intercept, intercept]),
        (5, encode_message((1, "classlabels_ints"), (8, 0), (8, 1), (20, 7))),
        (5, encode_message((1, "post_transform"), (4, "LOGISTIC"), (20, 3))),
    )
    io_fields = (
        (11, encode_tensor_info("features", 1)),
        (12, encode_tensor_info("label", 7)),
        (12, encode_tensor_info("scores", 1)),
    )
    return encode_message(
        (1, 8),
        (7, encode_message((1, node), (2, "pumps"), *io_fields)),
        (8, encode_message((1, "ai.onnx.ml"), (2, 1))),
    )


def test_onnx_classifier_scores_series(spark, two_series, tmp_path):
    pytest.importorskip("onnxruntime")
    path = tmp_path / "model.onnx"
    path.write_bytes(
        make_onnx_logistic_model(
            [float(name == "max_high") for name in FEATURE_COLUMNS], -1.0
        )
    )
    scored_df = scoring.score_with_external_model(
        spark, two_series, model_path=str(path)
    )
    assert rows(scored_df.drop("exchange")) == [
        ("CALM", logistic(-1), 0),
        ("PUMP", logistic(SPIKE_RETURN - 1), 1),
    ]


def test_unknown_model_file_type_is_rejected(spark, two_series, tmp_path):
    (tmp_path / "model.txt").write_text("not a model")
    with pytest.raises(ModelError, match="known types"):
        scoring.score_with_external_model(
            spark, two_series, model_path=str(tmp_path / "model.txt")
        )


def test_imported_xgboost_model_scores_series(spark, two_series, tmp_path):
    (tmp_path / "model.json").write_text(make_xgboost_json())
    scoring.import_xgboost_model(
        spark, two_series, model_path=str(tmp_path / "model.json")
    )
    locations = Locations(
        two_series.data, tables={"model_trees": f"{two_series.output}/imported_model"}
    )
    base_margin = math.log(0.2 / 0.8)
    assert column(scoring.score_series(spark, locations), "margin") == pytest.approx(
        [base_margin - 2, base_margin + 3]
    )


def test_unnamed_xgboost_features_are_matched_by_position():
    assert xgboost_json.read_model(
        make_xgboost_json(feature_names=[]), "m"
    ) == xgboost_json.read_model(make_xgboost_json(), "m")
    with pytest.raises(ModelError, match="binary:logistic"):
        xgboost_json.read_model(
            make_xgboost_json(objective={"name": "reg:squarederror"}), "m"
        )
