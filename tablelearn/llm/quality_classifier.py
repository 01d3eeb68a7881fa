"""Quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel, which reduces fitting to a small linear system. Each
task accumulates the normal equations for its rows, so any number of labelled documents takes a single pass. The
sums are kept per fold, which gives out-of-fold scores for isotonic calibration without another training pass.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, lit, pmod, xxhash64

from tablelearn.functions.draws import SEED
from tablelearn.llm.columns import WHITESPACE, text_or_empty
from tablelearn.llm.spans import (
    NON_ASCII,
    RaggedArray,
    byte_class,
    find_words,
    is_in_class,
)
from tablelearn.llm.tables import materialize
from tablelearn.llm.tasks import make_text_udf

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = [
    byte_class(string.ascii_lowercase.encode() + NON_ASCII),
    byte_class(string.ascii_uppercase.encode()),
    byte_class(string.digits.encode()),
    byte_class(_PROSE_PUNCTUATION.encode()),
    byte_class(set(string.punctuation.encode()) - set(_PROSE_PUNCTUATION.encode())),
    byte_class(WHITESPACE.encode()),
    byte_class(b"\n"),
]

_N_FOLDS = 4
# Each task emits a full set of normal equations, so limit the number of tasks.
_ROWS_PER_TASK = 20_000
_MAX_TASKS = 2_000
# Bin width for calibrating ridge scores, which are clipped to [-1, 2].
_SCORE_STEP = 0.002


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text with its log word count, repetition ratios and byte-class frequencies."""
    word_spans = find_words(texts)
    words = RaggedArray(word_spans.hashes(), word_spans.bounds)
    n_words = np.maximum(words.sizes, 1)
    bigrams = words.grams((0, 1))
    repeats_previous = np.zeros(len(words.values) + 1, np.bool_)
    repeats_previous[1:-1] = words.values[1:] == words.values[:-1]
    repeats_previous[words.bounds] = False

    n_bytes = np.maximum(np.diff(word_spans.offsets), 1)
    byte_ratios = (
        RaggedArray(is_in_class(word_spans.data, char_class), word_spans.offsets).sums(
            np.int32
        )
        / n_bytes
        for char_class in _BYTE_CLASSES
    )
    columns = [
        np.log1p(words.sizes),
        1 - words.distinct().sizes / n_words,
        (bigrams.sizes - bigrams.distinct().sizes) / n_words,
        RaggedArray(repeats_previous[:-1], words.bounds).sums() / n_words,
        # The square root stabilizes the variance across small and large ratios.
        *map(np.sqrt, byte_ratios),
    ]
    return np.stack(columns, axis=1)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate a Gaussian kernel on standardized statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        return cls(
            centre,
            np.random.default_rng(seed).normal(size=(len(centre), n_features // 2))
            / length_scales[:, None],
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on ``features``, with a calibration curve from the scores in ``steps`` to ``probabilities``.

    A model fitted without labelled text has no features and gives every text that has words a score of 1.
    """

    features: FourierFeatures | None = None
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    probabilities: np.ndarray | None = None

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each ``text`` is high quality, without truncating it or shuffling.

        Null texts and texts without words score 0. Identical texts score the same, duplicate rows are kept, and
        empty input stays empty. An existing ``output_col`` is overwritten; other columns pass through unchanged.
        """
        return docs.withColumn(
            output_col,
            make_text_udf(docs.sparkSession, self._scores, "double")(text_or_empty()),
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        scores = (statistics[:, 0] > 0).astype(float)
        if self.features:
            scores *= np.interp(
                self.features(statistics) @ self.weights, self.steps, self.probabilities
            )
        return pa.array(scores)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 2.0,
    penalty: float = 0.01,
    seed: int = SEED,
) -> QualityModel:
    """Fit a model on all ``docs`` whose ``doc_id`` has a ``label`` in ``labels``: 1 for good and 0 for bad.

    ``bandwidth`` is the kernel width in standard deviations, as a root mean square over the statistics.
    Only the statistics are joined with the labels, never the texts. Rows with a null id, no words or a label
    other than 0 or 1 are ignored; duplicate rows each count. Training on a single class gives a constant score.
    """
    doc_statistics = docs.select(
        "doc_id", _text_statistics_column(docs.sparkSession).alias("statistics")
    )
    valid_labels = labels.where(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("double")
    )
    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold scores.
    fold = pmod(xxhash64("statistics"), lit(_N_FOLDS)).alias("fold")
    examples = materialize(
        doc_statistics.join(valid_labels, "doc_id").select("statistics", "label", fold),
        "quality-examples",
    )
    examples = examples.where(col("statistics")[0] > 0)
    n_examples = examples.count()
    if n_examples == 0:
        return QualityModel()

    [[mean, std]] = examples.agg(
        Summarizer.metrics("mean", "std").summary(array_to_vector("statistics"))
    ).first()
    length_scales = bandwidth * math.sqrt(len(mean)) * np.maximum(std.toArray(), 0.05)
    features = FourierFeatures.draw(mean.toArray(), length_scales, n_features, seed)

    examples = examples.repartition(
        min(math.ceil(n_examples / _ROWS_PER_TASK), _MAX_TASKS)
    )
    fold_equations = _compute_normal_equations(examples, features)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.stack(
        [_solve(total_equations - held_out, penalty) for held_out in fold_equations]
    )
    return QualityModel(
        features,
        _solve(total_equations, penalty),
        *_fit_calibration_curve(examples, features, out_of_fold_weights),
    )


def _text_statistics_column(spark: SparkSession) -> Column:
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        return RaggedArray(
            statistics.ravel(), np.arange(len(statistics) + 1) * statistics.shape[1]
        ).to_arrow()

    return make_text_udf(spark, compute_batch_statistics, "array<double>")(
        text_or_empty()
    )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), -1)


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold, where Z is its feature matrix and y its labels."""
    n_features = 2 * features.frequencies.shape[1]

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_N_FOLDS, n_features, n_features + 1))
        for batch in batches:
            rows = np.column_stack(
                [features(_to_matrix(batch["statistics"])), batch["label"].to_numpy()]
            )
            for fold in range(_N_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :n_features].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = examples.mapInArrow(accumulate_partition, "cell long, part double")
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["total"].to_numpy().reshape(_N_FOLDS, n_features, n_features + 1)


def _solve(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for ridge weights with no intercept, so out-of-distribution texts tend to 0, not the majority label."""
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration_curve(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of positive rate on out-of-fold ridge score, and return the curve's knots."""

    @arrow_udf("double")
    def ridge_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = np.einsum(
            "ij,ij->i", features(_to_matrix(statistics)), weights[folds.to_numpy()]
        )
        return pa.array(np.round(scores.clip(-1, 2) / _SCORE_STEP) * _SCORE_STEP)

    scored = examples.select(ridge_score("statistics", "fold").alias("step"), "label")
    positive_rates = scored.groupBy("step").agg(
        avg("label").alias("label"), count("*").alias("n")
    )
    curve = IsotonicRegression(featuresCol="step", weightCol="n").fit(
        materialize(positive_rates, "score-steps")
    )
    return curve.boundaries.toArray(), curve.predictions.toArray().clip(0, 1)
