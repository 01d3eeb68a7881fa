"""Streaming jobs that monitor deployed models from their score logs. Redelivered entries are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, to_date

from tablelearn.operators.metrics import (
    confusion_counts,
    error_sums,
    with_hard_metrics,
    with_mean_errors,
)
from tablelearn.plans.scores.costs import ACTUAL, PREDICTIONS, filter_comparable_scores
from tablelearn.sources.folders import resolve_job_folder
from tablelearn.sources.tables import stream_table
from tablelearn.streaming.batches import deduplicate_stream
from tablelearn.streaming.sinks import update_running_sums

DATE = "score_date"
WINDOW_DAYS = 7


def stream_classifier_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each classifier's daily accuracy and the ROC AUC of its 0/1 predictions."""
    folder = resolve_job_folder(spark, output_dir, "stream_classifier_accuracy")
    group_cols = ["model_name", DATE]
    scores_df = _with_score_date(stream_table(spark, data_dir, "signal_scores")).select(
        "score_id", *group_cols, "label", "prediction"
    )
    counts_df = update_running_sums(
        deduplicate_stream(scores_df.dropna()),
        lambda df: confusion_counts(df, by=group_cols),
        group_cols,
        folder,
    )
    return with_hard_metrics(counts_df).selectExpr(
        *group_cols,
        "n_rows",
        "true_pos + true_neg AS n_correct",
        "accuracy",
        "auc_hard"
    )


def stream_cost_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the cost models' errors over seven-day windows that slide by one day.

    Each entry is aggregated once into daily sums, which are then rolled up into the windows.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_cost_errors")
    scores_df = filter_comparable_scores(
        _with_score_date(stream_table(spark, data_dir, "claim_scores"))
    )
    deduped_df = deduplicate_stream(
        scores_df.select(
            "score_id", DATE, ACTUAL, "linear_pred", "claim_pred", "size_pred"
        )
    )
    daily_df = update_running_sums(
        deduped_df,
        lambda df: error_sums(df, ACTUAL, PREDICTIONS, by=[DATE]),
        [DATE, "model"],
        folder,
    )

    window_starts = explode(
        array(*(date_sub(DATE, days) for days in range(WINDOW_DAYS)))
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in daily_df.drop(DATE, "model").columns
    )
    windows_df = (
        daily_df.withColumn("window_start", window_starts)
        .groupBy("window_start", "model")
        .agg(*sum_exprs)
    )
    return with_mean_errors(windows_df).select(
        "window_start", "model", "n_rows", "mse", "mae"
    )


def _with_score_date(scores_df: DataFrame) -> DataFrame:
    return scores_df.where(col("scored_at").isNotNull()).withColumn(
        DATE, to_date("scored_at")
    )
