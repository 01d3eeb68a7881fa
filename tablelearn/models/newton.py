"""Damped Newton solver for Gamma regressions that have too many features for MLlib or on which it diverges."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.execution import ship_library
from tablelearn.models.training_set import LABEL_COL, TrainingError

# Maximum number of features in the dense Hessian block. Only the diagonal is computed for the others.
DENSE_INPUTS = 256

_MAX_HALVINGS = 60
_MAX_REFINEMENTS = 200


class _SparseRows(NamedTuple):
    """A batch of equal-length sparse rows: feature indices (``slots``), their ``values`` and labels (``amounts``)."""

    slots: np.ndarray
    values: np.ndarray
    amounts: np.ndarray

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return (vector[self.slots] * self.values).sum(axis=1)

    def ratios(self, coefficients: np.ndarray) -> np.ndarray:
        """Return label / prediction for each row, clipped so that sums stay finite when a step overshoots."""
        return np.exp(np.minimum(np.log(self.amounts) - self.dot(coefficients), 300))

    def total(self, weights: np.ndarray, n_features: int, power: int = 1) -> np.ndarray:
        return np.bincount(
            self.slots.ravel(),
            (self.values**power * weights[:, None]).ravel(),
            n_features,
        )


class _Point(NamedTuple):
    coefficients: np.ndarray
    loss: float
    gradient: np.ndarray
    diagonal: np.ndarray
    block: np.ndarray


class GammaNewtonSolver:
    """Minimises the mean of ``y / mu + ln(mu)`` plus ``sum(penalties * coefficients ** 2) / 2``.

    ``df`` holds the label and the ``slots`` and ``values`` arrays. Each Newton direction is found by conjugate
    gradients, with one pass per Hessian-vector product, so nothing is quadratic in the feature count. The exact
    Hessian block for ``dense_indices`` is the preconditioner. If it covers every feature, no products are needed.
    """

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        penalties: np.ndarray,
        dense_indices: np.ndarray,
    ) -> None:
        ship_library(df.sparkSession)
        self._examples = df
        self._n_rows = n_rows
        self._penalties = penalties
        self._dense = dense_indices

    def minimise(
        self, initial_coefficients: np.ndarray, max_iterations: int, tolerance: float
    ) -> np.ndarray:
        point = self._evaluate(initial_coefficients)
        for _ in range(max_iterations):
            step = self._direction(point)
            if np.abs(step).max() < tolerance:
                return point.coefficients - step
            trials = (
                self._evaluate(point.coefficients - step / 2**n)
                for n in range(_MAX_HALVINGS)
            )
            # Allow a tiny loss increase, because rounding error masks the improvement near the minimum.
            max_loss = point.loss + 1e-12 * (1 + abs(point.loss))
            point = next((trial for trial in trials if trial.loss <= max_loss), None)
            if point is None:
                break
        raise TrainingError(
            f"The Gamma fit did not converge in {max_iterations} steps; look for extreme values"
        )

    def _evaluate(self, coefficients: np.ndarray) -> _Point:
        n = len(coefficients)
        n_dense = len(self._dense)
        penalties = self._penalties
        block_positions = np.full(n, n_dense)
        block_positions[self._dense] = np.arange(n_dense)

        def aggregate_batch(rows: _SparseRows) -> np.ndarray:
            ratios = rows.ratios(coefficients)
            dense_features = np.zeros((len(rows.amounts), n_dense + 1))
            np.put_along_axis(
                dense_features, block_positions[rows.slots], rows.values, axis=1
            )
            block = (dense_features[:, :-1].T * ratios) @ dense_features[:, :-1]
            loss = (ratios + rows.dot(coefficients)).sum()
            return np.concatenate(
                [
                    [loss],
                    rows.total(1 - ratios, n),
                    rows.total(ratios, n, power=2),
                    block.ravel(),
                ]
            )

        [loss], gradient, diagonal, block = np.split(
            self._mean(aggregate_batch), [1, 1 + n, 1 + 2 * n]
        )
        return _Point(
            coefficients,
            loss + penalties @ coefficients**2 / 2,
            gradient + penalties * coefficients,
            diagonal + penalties,
            block.reshape(n_dense, n_dense) + np.diag(penalties[self._dense]),
        )

    def _direction(self, point: _Point) -> np.ndarray:
        """Solve ``Hessian @ step = gradient`` by preconditioned conjugate gradients."""
        scale = np.outer(*[1 / np.sqrt(point.diagonal[self._dense])] * 2)
        block_inverse = np.linalg.pinv(point.block * scale, hermitian=True) * scale

        def precondition(vector: np.ndarray) -> np.ndarray:
            preconditioned = vector / point.diagonal
            preconditioned[self._dense] = block_inverse @ vector[self._dense]
            return preconditioned

        residual = point.gradient
        direction = precondition(point.gradient)
        if len(self._dense) == len(direction):
            return direction
        step = np.zeros_like(direction)
        error = residual @ direction
        tolerance = 1e-4 * error
        for _ in range(_MAX_REFINEMENTS):
            if error <= tolerance:
                break
            hessian_product = self._hessian_times(point.coefficients, direction)
            step_size = error / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            preconditioned, previous_error = precondition(residual), error
            error = residual @ preconditioned
            direction = preconditioned + error / previous_error * direction
        return step

    def _hessian_times(
        self, coefficients: np.ndarray, vector: np.ndarray
    ) -> np.ndarray:
        product = self._mean(
            lambda rows: rows.total(
                rows.ratios(coefficients) * rows.dot(vector), len(vector)
            )
        )
        return product + self._penalties * vector

    def _mean(self, aggregate_batch: Callable[[_SparseRows], np.ndarray]) -> np.ndarray:
        """Compute the mean over all examples in one pass, using per-partition partial sums."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = sum(
                aggregate_batch(_to_sparse_rows(batch)) for batch in batches
            )
            if np.ndim(partial_sum):
                yield pa.record_batch(
                    {"cell": np.arange(len(partial_sum)), "part": partial_sum}
                )

        partial_sums_df = self._examples.mapInArrow(
            sum_partition, "cell long, part double"
        )
        totals = (
            partial_sums_df.groupBy("cell")
            .agg(F.sum("part").alias("total"))
            .toArrow()
            .sort_by("cell")
        )
        return totals["total"].to_numpy() / self._n_rows


def _to_sparse_rows(batch: pa.RecordBatch) -> _SparseRows:
    indices, values = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("slots", "values")
    )
    return _SparseRows(indices, values, batch[LABEL_COL].to_numpy())
