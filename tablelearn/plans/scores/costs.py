"""Reports on ``claim_scores``, a log of cost model predictions and actual claim amounts."""

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.amounts import gate_prediction
from tablelearn.functions.cells import is_binary
from tablelearn.operators.cleaning import drop_incomplete
from tablelearn.operators.metrics import gini_index, regression_errors
from tablelearn.sources.tables import read_table

ACTUAL = "claim_amount"
UNKNOWN_MAKE = "?"
GATED_AMOUNT = gate_prediction("claim_pred", "size_pred")

# Prediction expressions for the linear model, the standalone severity model and the gated severity model.
PREDICTIONS = {"linear": "linear_pred", "gamma": "size_pred", "two_part": GATED_AMOUNT}


def filter_comparable_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows where the actual amount and all predictions are valid, so models are compared on the same rows."""
    complete_df = drop_incomplete(scores_df, [ACTUAL, "linear_pred", "size_pred"])
    return complete_df.where(is_binary("claim_pred"))


def gate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each row's claim occurrence and severity predictions into a predicted amount."""
    return read_table(spark, data_dir, "claim_scores").selectExpr(
        "score_id",
        ACTUAL,
        "claim_pred",
        "size_pred",
        f"{GATED_AMOUNT} AS claim_amount_pred",
    )


def cost_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged cost models' mean squared and mean absolute errors."""
    scores_df = read_table(spark, data_dir, "claim_scores")
    return regression_errors(
        filter_comparable_scores(scores_df), ACTUAL, PREDICTIONS
    ).select("model", "n_rows", "mse", "mae")


def cost_errors_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors and totals by vehicle make to find where the models over- or underprice."""
    scores_df = read_table(spark, data_dir, "claim_scores").fillna(
        {"blind_make": UNKNOWN_MAKE}
    )
    return regression_errors(
        filter_comparable_scores(scores_df), ACTUAL, PREDICTIONS, by=["blind_make"]
    )


def cost_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Gini index to measure how well it ranks records by cost, which MSE and MAE do not show."""
    return gini_index(
        filter_comparable_scores(read_table(spark, data_dir, "claim_scores")),
        ACTUAL,
        PREDICTIONS,
    )
