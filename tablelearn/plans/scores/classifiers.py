"""Reports on ``signal_scores``, a log of classifiers' labels, predictions and probabilities.

Rows are not deduplicated, folds are pooled unless stated otherwise, and names are matched exactly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablelearn.models.tuning import N_FOLDS
from tablelearn.operators.metrics import confusion_report, cross_validation_report
from tablelearn.operators.roc import approx_roc_auc, best_threshold, roc_auc, roc_curve
from tablelearn.sources.tables import read_table

MODEL = "model_name"


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's confusion matrix, accuracy and ROC AUC from its 0/1 predictions."""
    return confusion_report(_read_classifier_scores(spark, data_dir), by=[MODEL])


def classifier_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC AUC from its predicted probabilities."""
    return roc_auc(
        _read_classifier_scores(spark, data_dir), "label", "probability", by=[MODEL]
    )


def approx_classifier_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's ROC AUC to within 0.002, for logs too large to rank in full."""
    return approx_roc_auc(
        _read_classifier_scores(spark, data_dir),
        "label",
        "probability",
        by=[MODEL],
        max_error=0.002,
    )


def classifier_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each classifier's ROC curve."""
    return roc_curve(
        _read_classifier_scores(spark, data_dir), "label", "probability", by=[MODEL]
    )


def classifier_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each classifier's accuracy, and include its default-threshold accuracy."""
    return best_threshold(
        _read_classifier_scores(spark, data_dir), "label", "probability", by=[MODEL]
    )


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logged cross-validation candidates by mean fold accuracy and flag the best in each model family."""
    scores_df = _read_classifier_scores(spark, data_dir).where(
        col("model_family").isNotNull()
    )
    return cross_validation_report(scores_df, "model_family", MODEL, "fold", N_FOLDS)


def _read_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_scores").where(col(MODEL).isNotNull())
