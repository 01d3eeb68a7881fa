"""Base classes for learners and fitted models."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any, ClassVar, Generic, Self, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tablelearn.functions.cells import is_complete
from tablelearn.functions.sql import column
from tablelearn.models.training_set import ModelSpec, TrainingError, TrainingSet
from tablelearn.sources.folders import StorageFolder

log = logging.getLogger("tablelearn")


@dataclass(frozen=True)
class Model(ABC):
    """A fitted model. ``outputs`` lists the columns ``transform`` adds; ``fit_seconds`` is the wall-clock fit time."""

    outputs: ClassVar[Sequence[str]]

    fit_seconds: float = field(default=0.0, compare=False, kw_only=True)

    @property
    @abstractmethod
    def inputs(self) -> list[str]:
        """The model's input column names."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add the output columns to rows with complete inputs. Use ``score`` if values may be missing."""

    @abstractmethod
    def save(self, folder: StorageFolder) -> None:
        """Save the model and its categorical levels, overwriting any existing model."""

    @classmethod
    @abstractmethod
    def load(cls, folder: StorageFolder) -> Self:
        """Load a saved model. Raises ``FileNotFoundError`` if it is missing or ``save`` did not complete."""

    @classmethod
    def load_or_fit(cls, folder: StorageFolder, fit_fn: Callable[[], Self]) -> Self:
        """Load the model from ``folder``, first saving the result of ``fit_fn()`` there if none exists."""
        with suppress(FileNotFoundError):
            return cls.load(folder)
        fit_fn().save(folder)
        return cls.load(folder)


Fitted = TypeVar("Fitted", bound=Model)


@dataclass(frozen=True)
class Learner(ABC, Generic[Fitted]):
    """An estimator that holds the hyperparameters used to fit a model."""

    outputs: ClassVar[Sequence[str]]

    def fit(self, train_df: DataFrame, spec: ModelSpec) -> Fitted:
        return self.fit_on(TrainingSet(train_df, spec))

    def fit_on(self, data: TrainingSet) -> Fitted:
        """Fit a model on a training set that may be shared with other fits."""
        self.check(data.spec)
        if data.counts.n_rows == 0:
            raise TrainingError("There are no training rows")
        start_time = time.perf_counter()
        model = self._fit(data)
        elapsed_seconds = time.perf_counter() - start_time
        log.info(
            "Fitted %s on %d rows in %.1f s", self, data.counts.n_rows, elapsed_seconds
        )
        return replace(model, fit_seconds=elapsed_seconds)

    def check(self, spec: ModelSpec) -> None:
        """Reject input columns that scoring would overwrite. Spark column names are case-insensitive."""
        conflicts = [
            name
            for name in spec.columns
            if name.lower() in (*self.outputs, "is_scored")
        ]
        if conflicts:
            raise ValueError(
                f"{type(self).__name__} writes its own columns named {conflicts}; rename those inputs"
            )

    def parameters(self) -> dict[str, Any]:
        return asdict(self)

    def fit_key(self, spec: ModelSpec) -> Hashable:
        """Return a grouping key. Learners with equal keys can share a single fit via ``fit_together``."""
        return self

    @classmethod
    def fit_together(cls, learners: Sequence[Self], data: TrainingSet) -> list[Fitted]:
        """Fit once and return one model per learner. All learners must have the same ``fit_key``."""
        return [learners[0].fit_on(data)] * len(learners)

    @abstractmethod
    def _fit(self, data: TrainingSet) -> Fitted:
        """Fit a model on a non-empty training set."""


def score(model: Model, df: DataFrame) -> DataFrame:
    """Apply a model to a raw DataFrame and add an ``is_scored`` flag.

    Rows with a null, sentinel, NaN or infinite value in any input column are kept, with null outputs.
    """
    scored_df = model.transform(
        df.withColumn("is_scored", expr(is_complete(df.schema, model.inputs)))
    )
    return scored_df.withColumns(
        {name: when(col("is_scored"), column(name)) for name in model.outputs}
    )
