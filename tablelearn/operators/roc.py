"""ROC curves and AUC for many classifiers at once.

All operators use only rows with a 0/1 label and a finite score. The exact operators first count rows
per distinct score, so ties are aggregated before the shuffle, and then compute running totals that
distribute even a single classifier across the cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tablelearn.execution import checkpoint_to_shared_dir, coalesce_scan
from tablelearn.functions.sql import array, column, literal
from tablelearn.operators.metrics import prediction_pairs
from tablelearn.operators.ordering import (
    SLICE_COL,
    descending_running_totals,
    with_quantile_slices,
)

DEFAULT_THRESHOLD = 0.5


def roc_curve(
    scored: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per distinct score, predicting 1 at or above that ``threshold``.

    Includes ``true_pos``, ``false_pos`` and the rates ``tpr`` and ``fpr``, which are null for an absent class.
    """
    return _cumulative_class_counts(scored, label, score, by).select(
        *map(column, by),
        col("score").alias("threshold"),
        col("pos_so_far").alias("true_pos"),
        col("neg_so_far").alias("false_pos"),
        try_divide("pos_so_far", "pos_total").alias("tpr"),
        try_divide("neg_so_far", "neg_total").alias("fpr"),
    )


def roc_auc(
    scored: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and the exact ``auc_score``, which is null if a class is absent.

    AUC is the probability that a random positive scores higher than a random negative, with ties counting half.
    Concordant pairs are counted within each score slice, and pairs across slices are derived from slice totals.
    """
    group_cols = [column(key) for key in by]
    slice_window = Window.partitionBy(*group_cols, SLICE_COL).orderBy(desc("score"))
    slice_totals = (
        with_quantile_slices(
            checkpoint_to_shared_dir(_class_counts_by_score(scored, label, score, by)),
            "score",
        )
        .withColumn("pos_so_far", F.sum("pos").over(slice_window))
        .groupBy(*group_cols, SLICE_COL)
        .agg(
            F.sum("pos").alias("pos"),
            F.sum("neg").alias("neg"),
            _concordant_pairs().alias("won"),
        )
    )
    n_pos_above = F.sum("pos").over(
        Window.partitionBy(*group_cols).orderBy(desc(SLICE_COL))
    ) - col("pos")
    return (
        slice_totals.withColumn(
            "won", col("won") + n_pos_above.cast("double") * col("neg")
        )
        .groupBy(*group_cols)
        .agg(
            zeroifnull(F.sum("pos")).alias("n_pos"),
            zeroifnull(F.sum("neg")).alias("n_neg"),
            _auc_from_pairs(F.sum("won")).alias("auc_score"),
        )
    )


def best_threshold(
    scored: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Find the ``threshold`` of ``roc_curve`` with the ``best_accuracy``, choosing the highest threshold on ties.

    ``default_accuracy`` is the accuracy of predicting 1 for scores above 0.5.
    """
    n_rows = F.sum(col("pos") + col("neg"))
    n_correct = col("pos_so_far") + col("neg_total") - col("neg_so_far")
    n_correct_at_default = when(col("score") > DEFAULT_THRESHOLD, col("pos")).otherwise(
        col("neg")
    )
    return (
        _cumulative_class_counts(scored, label, score, by)
        .groupBy(*map(column, by))
        .agg(
            zeroifnull(n_rows).alias("n_rows"),
            max_by("score", struct(n_correct, "score")).alias("threshold"),
            (F.max(n_correct) / n_rows).alias("best_accuracy"),
            (F.sum(n_correct_at_default) / n_rows).alias("default_accuracy"),
        )
    )


def approx_roc_auc(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    max_error: float = 0.002,
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``max_error`` in one pass that shuffles only quantile sketches.

    Each class is represented by the medians of ``n_bins`` equal-frequency bins of its scores. For any
    score distribution, the error in a class's CDF is at most ``1 / (2 * n_bins)`` plus the sketch's rank
    error, and the AUC error is at most the sum of both classes' CDF errors. The counts are exact.
    """
    n_bins = math.ceil(2 / max_error)
    midpoints = expr(
        array((literal((i + 0.5) / n_bins) for i in range(n_bins)), "double")
    )
    group_cols = [column(key) for key in by]
    is_positive = col("label") == 1

    score_quantiles = (
        coalesce_scan(prediction_pairs(scored, label, score, by))
        .groupBy(*group_cols, "label")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("score", midpoints, 4 * n_bins).alias("scores"),
        )
        .select(*group_cols, "label", "n_rows", explode("scores").alias("score"))
    )
    # Each group now has at most 2 * n_bins rows, so a single task can sort it.
    score_window = Window.partitionBy(*group_cols).orderBy(desc("score"))
    return (
        score_quantiles.groupBy(*group_cols, "score")
        .agg(
            *_class_count_exprs(),
            F.max(when(is_positive, col("n_rows"))).alias("n_pos"),
            F.max(when(~is_positive, col("n_rows"))).alias("n_neg"),
        )
        .withColumn("pos_so_far", F.sum("pos").over(score_window))
        .groupBy(*group_cols)
        .agg(
            zeroifnull(F.max("n_pos")).alias("n_pos"),
            zeroifnull(F.max("n_neg")).alias("n_neg"),
            _auc_from_pairs(_concordant_pairs()).alias("auc_score"),
        )
    )


def _cumulative_class_counts(
    scored: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Count the rows of each class per distinct score, with running totals in descending score order."""
    return descending_running_totals(
        _class_counts_by_score(scored, label, score, by), ["pos", "neg"], "score", by
    )


def _class_counts_by_score(
    scored: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    return (
        prediction_pairs(scored, label, score, by)
        .groupBy(*map(column, by), "score")
        .agg(*_class_count_exprs())
    )


def _class_count_exprs() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("pos"),
        count_if(col("label") == 0).alias("neg"),
    ]


def _concordant_pairs() -> Column:
    """Count pairs where the positive outscores the negative, with ties as half. Doubles avoid 64-bit overflow."""
    return F.sum(col("neg") * (col("pos_so_far") - col("pos") / 2))


def _auc_from_pairs(n_concordant: Column) -> Column:
    return try_divide(n_concordant, F.sum("pos").cast("double") * F.sum("neg"))
