"""Vectorised batch inference for fitted neural networks, which MLlib would score one row at a time."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tablelearn.execution import ship_library

Layer = tuple[np.ndarray, np.ndarray]


def make_permutation_udf(
    spark: SparkSession, model: MultilayerPerceptronClassificationModel
) -> Callable[[Column, Column], Column]:
    """Build an Arrow UDF that maps a row's original and permuted feature arrays to an array of predictions.

    The first prediction is the baseline. Each of the others replaces one feature, in order, with its permuted value.
    """
    ship_library(spark)
    layers = _extract_layers(model)
    n_features = model.getLayers()[0]

    def predict(original: pa.Array, permuted: pa.Array) -> pa.Array:
        x_original, x_permuted = (
            features.flatten().to_numpy().reshape(-1, n_features)
            for features in (original, permuted)
        )
        x_perturbed = x_original.copy()
        predictions = [_classify(layers, x_original)]
        for i in range(n_features):
            x_perturbed[:, i] = x_permuted[:, i]
            predictions.append(_classify(layers, x_perturbed))
            x_perturbed[:, i] = x_original[:, i]
        offsets = np.arange(len(x_original) + 1, dtype=np.int32) * len(predictions)
        return pa.ListArray.from_arrays(offsets, np.column_stack(predictions).ravel())

    return arrow_udf(predict, "array<double>")


def _extract_layers(model: MultilayerPerceptronClassificationModel) -> list[Layer]:
    """Unpack each layer's weights and biases. MLlib flattens them into one vector, with each layer's biases last."""
    layers, remaining = [], model.weights.toArray()
    for n_in, n_out in pairwise(model.getLayers()):
        layer_params, remaining = np.split(remaining, [(n_in + 1) * n_out])
        layers.append(
            (layer_params[:-n_out].reshape(n_in, n_out), layer_params[-n_out:])
        )
    return layers


def _classify(layers: Sequence[Layer], activations: np.ndarray) -> np.ndarray:
    """Predict the 0/1 class of each row. A NaN output maps to 1, as Spark orders NaN above any threshold."""
    with np.errstate(over="ignore", invalid="ignore"):
        for weights, biases in layers[:-1]:
            activations = 1 / (1 + np.exp(-(activations @ weights + biases)))
        weights, biases = layers[-1]
        logits = activations @ weights + biases
    return np.where(logits[:, 1] <= logits[:, 0], 0.0, 1.0)
