"""Ridge regression and log-link Gamma regression on numeric and one-hot encoded categorical features."""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Literal

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tablelearn.functions.sql import Sql, array, column, literal, quoted
from tablelearn.models.learner import Learner, Model
from tablelearn.models.newton import DENSE_INPUTS, GammaNewtonSolver
from tablelearn.models.training_set import (
    FEATURES_COL,
    LABEL_COL,
    TrainingError,
    TrainingSet,
)
from tablelearn.operators.encoding import Encoder
from tablelearn.operators.profiling import describe_columns
from tablelearn.sources.folders import StorageFolder

log = logging.getLogger("tablelearn")

_MIN_ROWS_PER_TASK = 20_000

# The normal equations grow quadratically with the feature count. Above this, iterative solvers find the same minimum.
MAX_NORMAL_INPUTS = 1_024
_MAX_RIDGE_PASSES = 10_000

Link = Literal["identity", "log"]
# The intercept and the coefficients.
Solution = tuple[float, np.ndarray]


@dataclass(frozen=True)
class LinearModel(Model):
    """Linear model with an intercept and a weight per numeric column and category level.

    Unseen levels contribute 0. With the ``log`` link, ``prediction`` is the exponential of the linear
    predictor, and ``n_negative_left_out`` counts the training rows excluded for having a negative label.
    """

    outputs = ("prediction",)

    intercept: float
    numeric: Mapping[str, float]
    levels: Mapping[str, Mapping[str, float]]
    link: Link = "identity"
    n_negative_left_out: int = 0

    @property
    def inputs(self) -> list[str]:
        return [*self.levels, *self.numeric]

    def terms(self) -> dict[str, float]:
        """Return the coefficients keyed by ``intercept``, numeric column name or ``<category>=<level>``."""
        indicators = {
            f"{name}={level}": weight
            for name, weights in self.levels.items()
            for level, weight in weights.items()
        }
        return {"intercept": self.intercept, **self.numeric, **indicators}

    def prediction(self) -> Sql:
        """Build the prediction as a SQL expression, with one lookup per categorical column and no feature vector."""
        encoder = Encoder(
            {name: list(weights) for name, weights in self.levels.items()}
        )
        categorical_terms = (
            f"{array(map(literal, [*weights.values(), 0.0]), 'double')}[{encoder.index(name)}]"
            for name, weights in self.levels.items()
        )
        numeric_terms = (
            f"{quoted(name)} * {literal(weight)}"
            for name, weight in self.numeric.items()
        )
        linear_predictor = " + ".join(
            [literal(self.intercept), *categorical_terms, *numeric_terms]
        )
        if self.link == "identity":
            return f"({linear_predictor})"
        # Add a tiny constant so the mean stays positive when an extreme input makes exp() underflow to zero.
        return f"(exp({linear_predictor}) + {literal(sys.float_info.min)})"

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", expr(self.prediction()))

    def save(self, folder: StorageFolder) -> None:
        folder.write_json("linear_model.json", asdict(self))

    @classmethod
    def load(cls, folder: StorageFolder) -> LinearModel:
        params = folder.read_json("linear_model.json")
        if params is None:
            raise FileNotFoundError(
                f"No complete linear model is stored in {folder.path}"
            )
        return cls(**params)


@dataclass(frozen=True)
class _RegressionProblem:
    """The non-constant features of a training set. Numeric features are centred because MLlib uses raw moments."""

    data: TrainingSet
    encoder: Encoder
    means: Mapping[str, float]

    def vectors(self) -> DataFrame:
        def encode(df: DataFrame) -> DataFrame:
            return self.encoder.with_linear_inputs(
                self._centred(df), FEATURES_COL
            ).select(LABEL_COL, FEATURES_COL)

        return self.data.examples("centred vectors", encode, _MIN_ROWS_PER_TASK)

    def slots(self) -> DataFrame:
        """Return the label and the features as sparse index and value arrays, with a trailing 1 for the intercept."""
        indices, values = zip(
            *self.encoder.linear_slots(),
            (literal(self.encoder.n_inputs), "1D"),
            strict=True,
        )
        exprs = (
            LABEL_COL,
            f"{array(indices, 'int')} AS slots",
            f"{array(values, 'double')} AS values",
        )
        return self.data.examples(
            "slots", lambda df: self._centred(df).selectExpr(*exprs), _MIN_ROWS_PER_TASK
        )

    def _centred(self, df: DataFrame) -> DataFrame:
        centred = {
            name: expr(f"{quoted(name)} - {literal(self.means[name])}")
            for name in self.encoder.numeric
        }
        return df.withColumns(
            {**centred, LABEL_COL: column(self.data.spec.label).cast("double")}
        )


@dataclass(frozen=True)
class Ridge(Learner[LinearModel]):
    """Minimises the mean squared error plus ``penalty / sd(label) * sum((sd(input) * coefficient) ** 2)``.

    The one-hot encoding keeps every level, so a unique solution requires a positive penalty.
    """

    outputs = LinearModel.outputs

    penalty: float = 0.01

    def _fit(self, data: TrainingSet) -> LinearModel:
        return _fit_linear(data, self._solve, "identity")

    def _solve(self, problem: _RegressionProblem) -> Solution:
        ridge = LinearRegression(
            featuresCol=FEATURES_COL,
            labelCol=LABEL_COL,
            regParam=self.penalty,
            solver="normal",
        )
        if problem.encoder.n_inputs > MAX_NORMAL_INPUTS:
            # L-BFGS scales by the sample standard deviation, while the normal solver uses the population one.
            penalty = self.penalty * math.sqrt(1 - 1 / problem.data.counts.n_rows)
            ridge.setParams(
                solver="l-bfgs", regParam=penalty, maxIter=_MAX_RIDGE_PASSES, tol=1e-14
            )
        model = ridge.fit(problem.vectors())
        if model.summary.totalIterations >= _MAX_RIDGE_PASSES:
            raise TrainingError(
                f"The ridge fit did not converge in {_MAX_RIDGE_PASSES} steps; raise the penalty"
            )
        return model.intercept, model.coefficients.toArray()


@dataclass(frozen=True)
class Gamma(Learner[LinearModel]):
    """Minimises the mean of ``y / mu + ln(mu)`` plus ``penalty / 2 * sum(coefficient ** 2)``.

    Coefficients and category levels are fitted only on rows with a positive label. Negative labels are
    counted and reported. Raises ``TrainingError`` if the fit does not converge.
    """

    outputs = LinearModel.outputs

    penalty: float = 0.01
    max_iterations: int = 100
    tolerance: float = 1e-6

    def _fit(self, data: TrainingSet) -> LinearModel:
        counts = data.counts
        if counts.n_negative:
            log.warning(
                "Negative amounts left out of the Gamma fit: %d", counts.n_negative
            )
        if not counts.n_positive:
            raise TrainingError(
                "No training amount is positive, so there is no size to model"
            )
        positive = data.once(
            "positive",
            lambda: TrainingSet(
                data.rows.where(column(data.spec.label) > 0), data.spec
            ),
        )
        return replace(
            _fit_linear(positive, self._solve, "log"),
            n_negative_left_out=counts.n_negative,
        )

    def _solve(self, problem: _RegressionProblem) -> Solution:
        use_mllib = problem.encoder.n_inputs <= MAX_NORMAL_INPUTS
        return (
            use_mllib and self._full_steps(problem.vectors())
        ) or self._damped_steps(problem)

    def _damped_steps(self, problem: _RegressionProblem) -> Solution:
        data, encoder = problem.data, problem.encoder
        # The dense block favours the terms that interact most: numeric features, the intercept and frequent levels.
        ranks = [
            *map(np.arange, map(len, encoder.levels.values())),
            np.full(len(encoder.numeric) + 1, -1),
        ]
        dense_indices = np.argsort(np.concatenate(ranks), kind="stable")[:DENSE_INPUTS]
        penalties = np.append(np.full(encoder.n_inputs, self.penalty), 0)
        initial_coefficients = np.append(
            np.zeros(encoder.n_inputs), math.log(problem.means[data.spec.label])
        )
        solver = GammaNewtonSolver(
            problem.slots(), data.counts.n_rows, penalties, dense_indices
        )
        solution = solver.minimise(
            initial_coefficients, self.max_iterations, self.tolerance
        )
        return float(solution[-1]), solution[:-1]

    def _full_steps(self, examples_df: DataFrame) -> Solution | None:
        """Fit the rate 1/mu as a Poisson model with one event and exposure y, then negate the coefficients.

        The two objectives are equivalent, but the log link is canonical for the Poisson family, so
        MLlib takes exact Newton steps and needs only a few iterations. Its Gamma family converges only
        linearly and can diverge on a single large outlier. Returns None if the fit fails or does not converge.
        """
        poisson_df = examples_df.select(
            FEATURES_COL, lit(1.0).alias("_events"), F.log(LABEL_COL).alias("_exposure")
        )
        poisson = GeneralizedLinearRegression(
            featuresCol=FEATURES_COL,
            labelCol="_events",
            offsetCol="_exposure",
            family="poisson",
            link="log",
            regParam=self.penalty,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        try:
            model = poisson.fit(poisson_df)
        except (IllegalArgumentException, Py4JJavaError) as error:
            log.warning(
                "Undamped steps broke down, so the Gamma fit starts again: %.200s",
                error,
            )
            return None
        has_converged = (
            model.summary.numIterations < self.max_iterations
            and math.isfinite(model.intercept)
        )
        return (
            (-model.intercept, -model.coefficients.toArray()) if has_converged else None
        )


def _fit_linear(
    data: TrainingSet, solve: Callable[[_RegressionProblem], Solution], link: Link
) -> LinearModel:
    """Run ``solve`` on a well-conditioned problem and map the coefficients back to feature names.

    Constant features are excluded from the fit and get a coefficient of 0, because they would make
    MLlib's system singular and trigger a fallback to an approximate solver.
    """
    spec, encoder = data.spec, data.encoder
    summary = data.once("summary", lambda: _summarise_columns(data))
    has_variance = {
        name: row.min_value < row.max_value for name, row in summary.items()
    }
    means = {name: row.mean_value for name, row in summary.items()}
    has_nulls = {
        name: not data.rows.where(column(name).isNull()).isEmpty()
        for name in spec.optional
    }
    active_encoder = Encoder(
        {
            name: levels
            for name, levels in encoder.levels.items()
            if len(levels) + has_nulls.get(name, 0) > 1
        },
        [name for name in spec.numeric if has_variance[name]],
    )

    numeric_weights = dict.fromkeys(spec.numeric, 0.0)
    level_weights = {
        name: dict.fromkeys(vocab, 0.0) for name, vocab in encoder.levels.items()
    }
    if not (active_encoder.names and has_variance[spec.label]):
        label_mean = means[spec.label]
        return LinearModel(
            math.log(label_mean) if link == "log" else label_mean,
            numeric_weights,
            level_weights,
            link,
        )

    intercept, coefficients = solve(_RegressionProblem(data, active_encoder, means))
    if not np.isfinite([intercept, *coefficients]).all():
        raise TrainingError(
            "The fit overflowed; look for extreme values in the training rows"
        )
    weights = iter(coefficients.tolist())
    level_weights |= {
        name: {level: next(weights) for level in vocab}
        for name, vocab in active_encoder.levels.items()
    }
    numeric_weights |= {name: next(weights) for name in active_encoder.numeric}
    uncentred_intercept = intercept - math.fsum(
        numeric_weights[name] * means[name] for name in active_encoder.numeric
    )
    return LinearModel(uncentred_intercept, numeric_weights, level_weights, link)


def _summarise_columns(data: TrainingSet) -> dict[str, Row]:
    names = [data.spec.label, *data.spec.numeric]
    return {
        row.column_name: row for row in describe_columns(data.rows, names).collect()
    }
