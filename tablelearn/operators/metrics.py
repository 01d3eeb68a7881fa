"""Prediction quality metrics. Each report takes one pass and shuffles only partial aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from tablelearn.functions.cells import is_binary, is_finite
from tablelearn.functions.sql import Sql, array, column, quoted
from tablelearn.operators.ordering import rank_report, running_totals
from tablelearn.operators.reshaping import aggregate_per_column

# Round mean scores to this many decimals so floating-point summation order cannot break ties.
TIE_DECIMALS = 12


def prediction_pairs(
    scored: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Select ``by`` plus ``label`` and ``score`` as doubles, for rows with a 0/1 label and a finite score."""
    pair_exprs = (
        f"double({quoted(label)}) AS label",
        f"double({quoted(score)}) AS score",
    )
    return (
        scored.selectExpr(*map(quoted, by), *pair_exprs)
        .where(is_binary("label"))
        .where(is_finite("score"))
    )


def confusion_counts(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` and the confusion matrix counts over rows whose label and prediction are 0 or 1."""
    outcomes = {
        "true_pos": (1, 1),
        "false_pos": (0, 1),
        "true_neg": (0, 0),
        "false_neg": (1, 0),
    }
    counts = (
        f"count_if(label = {actual} AND score = {pred}) AS {name}"
        for name, (actual, pred) in outcomes.items()
    )
    return (
        prediction_pairs(scored, label, prediction, by)
        .where(is_binary("score"))
        .groupBy(*map(column, by))
        .agg(count("*").alias("n_rows"), *map(expr, counts))
    )


def with_hard_metrics(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and ``auc_hard`` to confusion counts. A metric is null if a denominator is zero.

    ``auc_hard`` is the ROC AUC with the 0/1 prediction as the score, which equals balanced accuracy.
    """
    return counts.selectExpr(
        "*",
        "try_divide(true_pos + true_neg, n_rows) AS accuracy",
        "(try_divide(true_pos, true_pos + false_neg) + try_divide(true_neg, true_neg + false_pos)) / 2 AS auc_hard",
    )


def confusion_report(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the confusion matrix counts with ``accuracy`` and ``auc_hard``."""
    return with_hard_metrics(confusion_counts(scored, label, prediction, by))


def cross_validation_report(
    scored: DataFrame, family: str, candidate: str, fold: str, n_folds: int
) -> DataFrame:
    """Rank candidates from their logged held-out ``label`` and ``prediction``.

    Returns one row per family and candidate, with ``n_rows``, the ``n_folds`` present and the unweighted
    mean fold accuracy. ``is_best`` marks each family's best candidate among those that completed every
    fold, with ties broken by name. A family with only incomplete runs has no best candidate.
    """
    valid_fold_df = scored.where(column(fold).between(0, n_folds - 1))
    candidates = (
        confusion_report(valid_fold_df, by=[family, candidate, fold])
        .groupBy(column(family), column(candidate))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").cast("int").alias("n_folds"),
            avg("accuracy").alias("mean_accuracy"),
        )
    )
    has_all_folds = col("n_folds") == n_folds
    order = [
        has_all_folds.desc(),
        F.round("mean_accuracy", TIE_DECIMALS).desc(),
        column(candidate),
    ]
    ranked = rank_report(candidates, order, "_rank", by=[family])
    return ranked.withColumn("is_best", has_all_folds & (col("_rank") == 1)).drop(
        "_rank"
    )


def error_sums(
    scored: DataFrame,
    actual: str,
    predictions: Mapping[str, Sql],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum errors per ``by`` group and ``model`` in ``predictions``, evaluating all models on the same rows.

    Returns ``n_rows`` and the sums ``actual_total``, ``predicted_total``, ``squared_error`` and
    ``absolute_error``. The caller must filter out rows with missing values.
    """
    actual_sql = quoted(actual)
    sums = {
        model: {
            "n_rows": "count(*)",
            "actual_total": f"sum(double({actual_sql}))",
            "predicted_total": f"sum(double({predicted}))",
            "squared_error": f"sum(pow(double({predicted}) - {actual_sql}, 2))",
            "absolute_error": f"sum(abs(double({predicted}) - {actual_sql}))",
        }
        for model, predicted in predictions.items()
    }
    return aggregate_per_column(scored, sums, by, name="model")


def with_mean_errors(sums: DataFrame) -> DataFrame:
    """Replace summed errors with their means, ``mse`` and ``mae``, which are null if ``n_rows`` is 0."""
    means = (
        "try_divide(squared_error, n_rows) AS mse",
        "try_divide(absolute_error, n_rows) AS mae",
    )
    return sums.selectExpr("*", *means).drop("squared_error", "absolute_error")


def regression_errors(
    scored: DataFrame,
    actual: str,
    predictions: Mapping[str, Sql],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each model's totals, mean squared error and mean absolute error."""
    return with_mean_errors(error_sums(scored, actual, predictions, by))


def gini_index(
    scored: DataFrame, actual: str, predictions: Mapping[str, Sql]
) -> DataFrame:
    """Compute each ``model``'s Gini index, which measures how well it ranks rows by actual amount.

    Tied predictions share their average rank. ``normalized_gini`` divides ``gini`` by that of a perfect
    ranking. Both are null unless the total amount is positive. Ties are aggregated before the shuffle, and
    ranks are computed as running totals over range partitions.
    """
    values = array([*predictions.values(), quoted(actual)], "double")
    ties = (
        scored.selectExpr(
            f"double({quoted(actual)}) AS amount",
            f"posexplode({values}) AS (ordering, value)",
        )
        .groupBy("ordering", "value")
        .agg(count("*").alias("n"), F.sum("amount").alias("amount"))
    )

    def sum_expr(value: Sql, ordering: int) -> Sql:
        return f"sum(if(ordering = {ordering}, {value}, NULL))"

    # Each tie group's term in the Gini numerator is amount * (2 * average rank - total row count - 1).
    term = "amount * (2 * n_so_far - n - n_total)"
    actual_idx = len(predictions)
    n_rows = sum_expr("n", actual_idx)
    total_amount = sum_expr("amount", actual_idx)
    metrics = {
        model: {
            "n_rows": f"coalesce({n_rows}, 0)",
            "gini": f"if({total_amount} > 0, {sum_expr(term, idx)} / ({n_rows} * {total_amount}), NULL)",
            "normalized_gini": f"if({total_amount} > 0, try_divide({sum_expr(term, idx)}, {sum_expr(term, actual_idx)}), NULL)",
        }
        for idx, model in enumerate(predictions)
    }
    return aggregate_per_column(
        running_totals(ties, ["n"], [col("value")], by=["ordering"]),
        metrics,
        name="model",
    )
