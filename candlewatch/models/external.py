"""Score features with an externally trained classifier loaded from a file.

XGBoost trees are scored inside the JVM. Any other model file is broadcast to the executors, where tasks load it
and score Arrow batches of the twenty features.
"""

import io
import pickle
import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from candlewatch.config import FEATURE_COLUMNS
from candlewatch.models import trees, xgboost_json
from candlewatch.models.trees import ModelError

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_MODEL_BYTES = 256 << 20

# Maps a feature matrix to predicted labels and, if the model provides them, the probabilities of label 1.
Predictor = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray | None]]


def load_classifier(file_name: str, content: bytes) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``probability`` and ``pumped``. An unreadable file raises ``ModelError`` eagerly.

    The extension of ``file_name`` selects the format: ``json`` for an XGBoost model, ``onnx`` for a graph that outputs
    labels and then probabilities, or ``pkl``, ``pickle`` or ``joblib`` for an object with ``predict``
    and optionally ``predict_proba``. Unpickling can execute arbitrary code, so only pass trusted files.
    """
    file_type = file_name.rpartition(".")[2]
    if file_type == "json":
        return partial(trees.score, model=xgboost_json.read_model(content, file_name))
    if file_type not in _LOADERS:
        raise ModelError(
            f"cannot load a .{file_type} file; known types are json, {', '.join(_LOADERS)}"
        )
    if len(content) > MAX_MODEL_BYTES:
        raise ModelError(
            f"a model of {len(content)} bytes is too large to send to every executor"
        )
    try:
        _LOADERS[file_type](content)(np.zeros((1, len(FEATURE_COLUMNS))))
    except Exception as error:
        raise ModelError(
            f"{file_name} cannot score {len(FEATURE_COLUMNS)} features: {error!r}"
        ) from error
    return partial(_score_in_python, content=content, load=_LOADERS[file_type])


def _score_in_python(
    features: DataFrame, content: bytes, load: Callable[[bytes], Predictor]
) -> DataFrame:
    broadcast_model = features.sparkSession.sparkContext.broadcast(content)

    @pandas_udf("probability double, pumped int")
    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = load(broadcast_model.value)
        for batch in batches:
            labels, probabilities = predict(batch.to_numpy(np.float64))
            yield pd.DataFrame(
                {
                    "probability": probabilities,
                    "pumped": (np.ravel(labels) == 1).astype(np.int32),
                }
            )

    return features.withColumn("verdict", classify(struct(*FEATURE_COLUMNS))).select(
        *features.columns, "verdict.*"
    )


def _load_pickle(content: bytes) -> Predictor:
    try:
        from joblib import load
    except ImportError:
        load = pickle.load
    model = load(io.BytesIO(content))

    def predict(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        return model.predict(matrix), (
            model.predict_proba(matrix)[:, 1]
            if hasattr(model, "predict_proba")
            else None
        )

    return predict


def _load_onnx(content: bytes) -> Predictor:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    (model_input,) = session.get_inputs()
    dtype = np.float64 if model_input.type == "tensor(double)" else np.float32

    def predict(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        labels, *rest = session.run(None, {model_input.name: matrix.astype(dtype)})
        return labels, (
            np.array([class_probs[1] for class_probs in rest[0]], np.float64)
            if rest
            else None
        )

    return predict


_LOADERS = {
    "onnx": _load_onnx,
    "pkl": _load_pickle,
    "pickle": _load_pickle,
    "joblib": _load_pickle,
}
