"""Naive single-machine reference implementations of the model fits and metrics."""

from collections.abc import Sequence

import numpy as np
import pandas as pd


def auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    """Return the fraction of positive-negative pairs where the positive scores higher, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def design_matrix(
    df: pd.DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> pd.DataFrame:
    """Build a design matrix with the numeric columns, one-hot encoded categoricals and an intercept."""
    inputs = pd.get_dummies(
        df[[*numeric_cols, *categorical_cols]],
        columns=list(categorical_cols),
        prefix_sep="=",
    )
    return inputs.assign(intercept=1).astype(float)


def linear_predictor(coefficients: pd.Series, inputs: pd.DataFrame) -> pd.Series:
    return inputs.reindex(columns=coefficients.index, fill_value=0) @ coefficients


def ridge(inputs: pd.DataFrame, y: pd.Series, penalty: float) -> pd.Series:
    x = inputs.loc[:, inputs.nunique() > 1]
    centred = (x - x.mean()).to_numpy()
    covariance = centred.T @ centred / len(x)
    shrinkage = penalty / y.std(ddof=0) * np.diag(np.diag(covariance))
    slopes = pd.Series(
        np.linalg.solve(covariance + shrinkage, centred.T @ y / len(x)), x.columns
    )
    coefficients = slopes.reindex(inputs.columns, fill_value=0.0)
    coefficients["intercept"] = y.mean() - x.mean() @ slopes
    return coefficients


def gamma(inputs: pd.DataFrame, y: pd.Series, penalty: float) -> pd.Series:
    """Minimise the penalised Gamma loss with damped Newton steps until the gradient is near zero."""
    x = inputs.to_numpy()
    is_intercept = inputs.columns == "intercept"
    shrinkage = np.where(is_intercept, 0, penalty)
    coefficients = np.where(is_intercept, np.log(y.mean()), 0)
    for _ in range(500):
        ratio = y.to_numpy() * np.exp(-x @ coefficients)
        gradient = x.T @ (1 - ratio) / len(x) + shrinkage * coefficients
        if np.abs(gradient).max() < 1e-12:
            return pd.Series(coefficients, inputs.columns)
        step = np.linalg.solve(
            (x.T * ratio) @ x / len(x) + np.diag(shrinkage), gradient
        )
        coefficients = coefficients - step / max(1, np.abs(x @ step).max())
    raise AssertionError("The brute-force Gamma fit did not converge")
