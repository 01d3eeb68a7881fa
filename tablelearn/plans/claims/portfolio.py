"""Portfolio pricing, backtesting and retraining jobs for the claim cost models."""

from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from tablelearn.execution import checkpoint_to_shared_dir, run_in_parallel
from tablelearn.functions.amounts import correct_for_undersampling
from tablelearn.models import LinearModel, TrainingSet, TwoPartModel
from tablelearn.models.comparison import evaluate_hard_predictions
from tablelearn.models.learner import Model
from tablelearn.operators.roc import roc_auc
from tablelearn.operators.sampling import Splits
from tablelearn.plans.claims.costs import compare_cost_models, fit_cost_models
from tablelearn.plans.claims.dataset import (
    AMOUNT,
    CATEGORICAL_FEATURES,
    COST_SPEC,
    DRAWS,
    KEY,
    LABEL,
    PREPARATION,
    YEAR,
    load_claim_splits,
    load_clean_claims,
    load_prepared_claims,
)
from tablelearn.plans.claims.ingest import claims_merge_feed
from tablelearn.plans.claims.presets import TWO_PART
from tablelearn.sources.folders import StorageFolder, resolve_job_folder
from tablelearn.sources.splits import write_splits
from tablelearn.sources.tables import create_local_df

MODELS = ("linear", "gamma", "two_part")
VERSIONS = ("old", "new")

# Exclude the calendar year feature because the forecast year never appears in the training data.
FORECAST_SPEC = replace(
    COST_SPEC, categorical=[name for name in CATEGORICAL_FEATURES if name != YEAR]
)

_CURRENT_VERSIONS_FILE = "current.json"


class CostModels(NamedTuple):
    """One version of the cost models. The ``gamma`` model is the two-part model's severity component."""

    linear: LinearModel
    two_part: TwoPartModel

    def save(self, folder: StorageFolder) -> None:
        self.linear.save(folder / "linear")
        self.two_part.save(folder / "two_part")

    @classmethod
    def load(cls, folder: StorageFolder) -> "CostModels":
        return cls(
            LinearModel.load(folder / "linear"), TwoPartModel.load(folder / "two_part")
        )

    def errors(self, test_df: DataFrame) -> dict[str, dict[str, Any]]:
        metric_rows = compare_cost_models(*self, test_df).collect()
        return {row.model: row.asDict() for row in metric_rows if row.model in MODELS}


def claims_expected_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expected cost (claim probability times severity) and actual cost by year for all clean records.

    The classifier is trained with zero amounts undersampled, so its probabilities are corrected first.
    ``uncorrected_total`` shows the overpricing without that correction. Totals are not rescaled to match actuals.
    """
    model = TWO_PART.fit(load_claim_splits(spark, data_dir).train, COST_SPEC)
    corrected_probability = expr(
        correct_for_undersampling("probability", PREPARATION.zero_rate)
    )
    severity = col("size")
    return (
        model.transform(load_clean_claims(spark, data_dir))
        .groupBy(col(YEAR).cast("int").alias(YEAR))
        .agg(
            count("*").alias("n_rows"),
            count_if(col(LABEL) == 1).alias("n_claims"),
            F.sum(AMOUNT).alias("actual_total"),
            F.sum(severity).alias("size_total"),
            F.sum(col("probability") * severity).alias("uncorrected_total"),
            F.sum(corrected_probability).alias("expected_claims"),
            F.sum(corrected_probability * severity).alias("expected_total"),
        )
        .withColumn("actual_to_expected", try_divide("actual_total", "expected_total"))
    )


def claims_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest: for each year, train on earlier years and evaluate on all its clean records.

    A year's metrics are null unless its training data contains both zero and positive amounts.
    """
    year_col = col(YEAR).cast("int")
    clean_df = load_clean_claims(spark, data_dir)
    prepared_df = checkpoint_to_shared_dir(
        load_prepared_claims(spark, data_dir).hint("rebalance")
    )
    counts_by_year = dict(clean_df.groupBy(year_col).count().collect())

    def evaluate_year(test_year: int) -> list[dict[str, Any]]:
        train_df = prepared_df.where(year_col < test_year)
        test_df = clean_df.where(year_col == test_year)
        train_counts = TrainingSet(train_df, FORECAST_SPEC).counts
        metrics = {name: {"model": name} for name in MODELS}
        if train_counts.n_zero and train_counts.n_positive:
            models = CostModels(*fit_cost_models(train_df, FORECAST_SPEC))
            metrics = models.errors(test_df)
            scored_df = models.two_part.gate.transform(test_df)
            metrics["two_part"]["gate_auc"] = (
                roc_auc(scored_df, LABEL, "probability").first().auc_score
            )
        common_fields = {
            "test_year": test_year,
            "n_train": train_counts.n_rows,
            "n_test": counts_by_year[test_year],
        }
        return [{**row, **common_fields} for row in metrics.values()]

    rows = (
        row
        for year_rows in run_in_parallel(
            spark, evaluate_year, sorted(counts_by_year)[1:], at_once=4
        )
        for row in year_rows
    )
    return create_local_df(
        spark,
        rows,
        "test_year int, model string, n_train bigint, n_test bigint, mse double, mae double, gate_auc double",
    )


def claims_retrain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed, retrain the cost models, and promote each new model only if it lowers MSE on the same test set.

    Both versions are saved, reloaded and evaluated on the merged test split. Split assignment is stable per record,
    so neither was trained on those rows. Use ``load_current_cost_model`` to load the selected models in a later run.
    """
    folder = resolve_job_folder(spark, output_dir, "claims_retrain")
    merged_df = PREPARATION.clean(
        claims_merge_feed(spark, data_dir, folder.path), keep=[KEY]
    )
    prepared_df = PREPARATION.rebalance_and_split(merged_df, DRAWS).hint("rebalance")
    splits = Splits.of(write_splits(prepared_df, folder / "splits"))
    # Each run writes to its own folder, so the current models remain intact until the new selection is committed.
    run_id = len((folder / "models").names())

    def train_and_evaluate(version: str) -> dict[str, dict[str, Any]]:
        train_df = (
            load_claim_splits(spark, data_dir).train
            if version == "old"
            else splits.train
        )
        model_folder = folder / "models" / str(run_id) / version
        CostModels(*fit_cost_models(train_df)).save(model_folder)
        models = CostModels.load(model_folder)
        folder.report(
            f"{version}_gamma_fit",
            {"n_negative_left_out": models.two_part.size.n_negative_left_out},
        )
        metrics = models.errors(splits.test)
        n_train = train_df.count()
        metrics["two_part"]["gate_accuracy"] = evaluate_hard_predictions(
            models.two_part.gate, splits.test, LABEL
        )["accuracy"]
        return {
            name: {**row, "version": version, "n_train": n_train}
            for name, row in metrics.items()
        }

    old_metrics, new_metrics = run_in_parallel(spark, train_and_evaluate, VERSIONS)
    selected_versions = {
        name: (
            "new"
            if new_metrics[name]["n_test"]
            and new_metrics[name]["mse"] < old_metrics[name]["mse"]
            else "old"
        )
        for name in MODELS
    }
    folder.write_json(
        _CURRENT_VERSIONS_FILE, {"run": run_id, "versions": selected_versions}
    )
    return create_local_df(
        spark,
        (
            {**row, "is_current": row["version"] == selected_versions[row["model"]]}
            for row in [*old_metrics.values(), *new_metrics.values()]
        ),
        "model string, version string, n_train bigint, n_test bigint, mse double, mae double, gate_accuracy double, "
        "is_current boolean",
    )


def load_current_cost_model(folder: StorageFolder, name: str) -> Model:
    """Load the ``linear``, ``gamma`` or ``two_part`` model last selected by ``claims_retrain`` from ``folder``."""
    manifest = folder.read_json(_CURRENT_VERSIONS_FILE)
    if manifest is None:
        raise FileNotFoundError(f"No retraining has finished in {folder.path}")
    linear, two_part = CostModels.load(
        folder / "models" / str(manifest["run"]) / manifest["versions"][name]
    )
    return {"linear": linear, "gamma": two_part.size, "two_part": two_part}[name]
