"""Validation and partitioning of training data for iterative fits."""

import math
import threading
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import DataFrame

from tablelearn.execution import checkpoint_to_shared_dir
from tablelearn.functions.cells import is_complete
from tablelearn.functions.sql import column, quoted
from tablelearn.operators.cleaning import require_columns
from tablelearn.operators.encoding import Encoder

FEATURES_COL = "_features"
LABEL_COL = "_label"

# Keeps each partition that MLlib caches during a fit well under a gigabyte.
MAX_ROWS_PER_TASK = 1_000_000
# The task count is a multiple of this, provided each task gets enough rows.
_TASK_GROUP = 8

Shared = TypeVar("Shared")


class TrainingError(ValueError):
    """Raised when the requested model cannot be fitted on the training data."""


@dataclass(frozen=True)
class ModelSpec:
    """Column roles and partitioning for training a model.

    ``key`` names a unique column. It is never a feature: it only makes row order deterministic, so that
    the same rows give the same model regardless of storage layout. ``n_tasks`` sets the partition count,
    which otherwise depends only on the row count. MLlib subsamples within each partition, so changing the
    count changes the model, as changing the seed would. ``optional`` lists categorical columns that may be
    null in training, where null is treated as an unseen level; only linear models and networks support that.
    """

    label: str
    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    key: str | None = None
    n_tasks: int | None = None
    optional: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.features or len(set(self.columns)) != len(self.columns):
            raise ValueError(
                f"A model needs features, and each column in one role only: {self.columns}"
            )
        if not set(self.optional) <= set(self.categorical):
            raise ValueError(
                f"Only categories can be optional, not all of {list(self.optional)}"
            )

    @property
    def features(self) -> list[str]:
        return [*self.categorical, *self.numeric]

    @property
    def columns(self) -> list[str]:
        return [*([self.key] if self.key else []), self.label, *self.features]


class LabelCounts(NamedTuple):
    n_rows: int
    n_zero: int
    n_one: int
    n_negative: int

    @property
    def n_positive(self) -> int:
        return self.n_rows - self.n_zero - self.n_negative

    @property
    def has_both_classes(self) -> bool:
        return self.n_zero > 0 and self.n_one > 0


def num_tasks_for_concurrent_fit(n_rows: int, n_cores: int) -> int:
    """Return the minimum task count that uses all ``n_cores`` with at most ``MAX_ROWS_PER_TASK`` rows per task."""
    return max(n_cores, math.ceil(n_rows / MAX_ROWS_PER_TASK))


class TrainingSet:
    """Training data with cached label counts, encoder and encoded examples, safe to share across threads.

    The input is scanned up to four times, so checkpoint it first if it is a small subset of its source.
    ``cores_per_fit`` signals that many fits run concurrently, each on that many cores. It does not affect the models.
    """

    def __init__(
        self, train_df: DataFrame, spec: ModelSpec, cores_per_fit: int | None = None
    ) -> None:
        require_columns(train_df, spec.columns)
        self.spec = spec
        self.cores_per_fit = cores_per_fit
        self.rows = train_df.selectExpr(*map(quoted, spec.columns))
        self.counts = self._count_labels()
        self._shared: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    @property
    def encoder(self) -> Encoder:
        """The encoder fitted on this training data."""
        return self.once(
            "encoder",
            lambda: Encoder.fit(self.rows, self.spec.categorical, self.spec.numeric),
        )

    def once(self, cache_key: Hashable, compute: Callable[[], Shared]) -> Shared:
        """Return the value cached under ``cache_key``, computing it on first use. All fits share the result."""
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._shared:
                self._shared[cache_key] = compute()
            return self._shared[cache_key]

    def n_tasks(self, min_rows_per_task: int) -> int:
        """Return the spec's task count if set, or else one that gives each task at most ``MAX_ROWS_PER_TASK`` rows."""
        n_rows = self.counts.n_rows
        n_groups = math.ceil(n_rows / (_TASK_GROUP * MAX_ROWS_PER_TASK))
        return self.spec.n_tasks or max(
            1, min(n_rows // min_rows_per_task, _TASK_GROUP * n_groups)
        )

    def examples(
        self,
        name: str,
        encode: Callable[[DataFrame], DataFrame],
        min_rows_per_task: int,
    ) -> DataFrame:
        """Return the labels and feature vectors produced by ``encode``, cached under ``name``.

        Each partition adds overhead to every iteration, so rows are repartitioned evenly into no more
        partitions than their count justifies, regardless of input layout or cluster size. MLlib subsamples
        rows and pairs them with their residuals by position. Sorting makes those positions deterministic
        across runs, and the checkpoint preserves them if an executor is lost during a fit.
        """
        n_tasks = self.n_tasks(min_rows_per_task)

        def build_examples() -> DataFrame:
            key = [column(self.spec.key)] if self.spec.key else []
            order = key or [column(name) for name in self.spec.columns]
            return checkpoint_to_shared_dir(
                encode(
                    self.rows.repartition(n_tasks, *key).sortWithinPartitions(*order)
                )
            )

        return self.once((name, n_tasks), build_examples)

    def _count_labels(self) -> LabelCounts:
        label = quoted(self.spec.label)
        required_cols = [
            name
            for name in (self.spec.label, *self.spec.features)
            if name not in self.spec.optional
        ]
        is_valid = is_complete(self.rows.schema, required_cols, sentinels=())
        conditions = [
            "true",
            f"{label} = 0",
            f"{label} = 1",
            f"{label} < 0",
            f"NOT {is_valid}",
        ]
        [[*counts, n_incomplete]] = self.rows.selectExpr(
            *(f"count_if({cond})" for cond in conditions)
        ).collect()
        if n_incomplete:
            raise TrainingError(
                f"{n_incomplete} training rows hold a null, NaN or infinity; drop or fill them first"
            )
        return LabelCounts(*counts)
