"""Save and load fitted models, so one model can score many corpora and redactions are reproducible.

Each model is stored as a single Parquet row with its parameters as JSON. Loading never executes stored code.
"""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from footfall.llm.boosting import BoostedTrees
from footfall.llm.calibration import Calibration
from footfall.llm.pii import Detector
from footfall.llm.quality_model import FourierMap, QualityModel
from footfall.llm.toxicity import BUCKET_BITS, ToxicityModel
from footfall.operators.bounded import create_local_dataframe

Model = ToxicityModel | QualityModel | Detector

# Saved parameters are only valid for the features they were trained on. Bump this whenever the features change.
FORMAT_VERSION = 1

_SCHEMA = "kind string, version int, numbers string"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a directory on any file system Spark supports. The path must not already exist."""
    if isinstance(model, ToxicityModel):
        buckets = np.flatnonzero(model.weights.value)
        sparse_weights = {"buckets": buckets, "weights": model.weights.value[buckets]}
        params = {"orders": model.orders, "intercept": model.intercept} | sparse_weights
    else:
        params = asdict(model)
    row = (
        type(model).__name__,
        FORMAT_VERSION,
        json.dumps(params, default=np.ndarray.tolist),
    )
    create_local_dataframe(spark, [row], _SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. Its scores are identical to the original's."""
    model_type, version, params_json = spark.read.schema(_SCHEMA).parquet(
        path
    ).first() or (None, None, None)
    if version != FORMAT_VERSION:
        raise ValueError(f"{path} holds no model of format {FORMAT_VERSION}")
    params = json.loads(params_json)

    def load_arrays(component: str) -> dict[str, np.ndarray]:
        return {name: np.array(values) for name, values in params[component].items()}

    match model_type:
        case "ToxicityModel":
            weights = np.zeros(2**BUCKET_BITS, np.float32)
            weights[params["buckets"]] = params["weights"]
            return ToxicityModel(
                tuple(params["orders"]),
                spark.sparkContext.broadcast(weights),
                params["intercept"],
            )
        case "QualityModel":
            feature_map = FourierMap(**load_arrays("features"))
            weights = np.array(params["weights"])
            return QualityModel(
                feature_map, weights, Calibration(**load_arrays("calibration"))
            )
        case "Detector":
            trees = BoostedTrees(**load_arrays("trees"))
            return Detector(
                trees, Calibration(**load_arrays("calibration")), params["thresholds"]
            )
    raise ValueError(f"{path} holds a model of the unknown kind {model_type}")
