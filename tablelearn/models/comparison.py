"""Classifier evaluation on held-out data, and feature importance."""

import math
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    first,
    get,
    lead,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tablelearn.execution import ConcurrencyLimiter, cached, run_in_parallel
from tablelearn.functions.draws import SEED, Sampler
from tablelearn.functions.sql import column
from tablelearn.models.classifiers import Classifier
from tablelearn.models.learner import Learner
from tablelearn.models.networks import make_permutation_udf
from tablelearn.models.training_set import ModelSpec, TrainingSet
from tablelearn.models.tuning import FITS_AT_ONCE, Grid, Search, grid_search
from tablelearn.operators.metrics import confusion_report
from tablelearn.operators.ordering import rank_report
from tablelearn.operators.roc import roc_auc
from tablelearn.operators.sampling import Splits
from tablelearn.sources.folders import StorageFolder
from tablelearn.sources.tables import create_local_df

N_TOP_FEATURES = 3

_ROWS_PER_PERMUTATION_GROUP = 4_000


class TuningResult(NamedTuple):
    """A grid search, its best model refitted on ``n_train`` rows, and its ``evaluate_hard_predictions`` metrics."""

    search: Search
    model: Classifier
    n_train: int
    quality: Mapping[str, Any]

    def rows(self) -> list[dict[str, Any]]:
        """Return one report row per candidate. Only the best candidate has test metrics."""
        counts = {
            "n_tuning": self.search.n_rows,
            "n_train": self.n_train,
            "n_test": self.quality["n_test"],
        }
        test_metrics = {
            "test_accuracy": self.quality["accuracy"],
            "test_auc_hard": self.quality["auc_hard"],
        }
        return [
            {
                **row,
                **counts,
                "fold_accuracy": row["fold_scores"],
                "mean_accuracy": row["mean_score"],
                **(test_metrics if row["is_best"] else {}),
            }
            for row in self.search.rows()
        ]


def repartition_and_predict(model: Classifier, df: DataFrame) -> DataFrame:
    """Apply ``model.transform``, rebalancing first for forests, where scoring costs far more than the shuffle."""
    return model.transform(df.hint("rebalance") if model.family == "forest" else df)


def evaluate_hard_predictions(
    model: Classifier, test_df: DataFrame, label: str
) -> dict[str, Any]:
    """Return ``n_test``, ``accuracy`` and ``auc_hard`` for the model's 0/1 predictions."""
    # The generator blocks predicate pushdown, which would copy the model into each of the report's filters.
    prediction = explode(array("prediction")).alias("prediction")
    report = confusion_report(
        repartition_and_predict(model, test_df).select(column(label), prediction), label
    ).first()
    return {
        "n_test": report.n_rows,
        "accuracy": report.accuracy,
        "auc_hard": report.auc_hard,
    }


def compare_classifiers(
    models: Mapping[str, Classifier], test_df: DataFrame, label: str
) -> dict[str, dict[str, Any]]:
    """Return each model's ``evaluate_hard_predictions`` metrics and probability-based ``auc_score``.

    Each model scores every row only once.
    """
    metrics = {
        name: {"n_test": 0, "accuracy": None, "auc_hard": None, "auc_score": None}
        for name in models
    }
    if not models:
        return metrics
    prediction_dfs = (
        repartition_and_predict(model, test_df).select(
            lit(name).alias("model"), column(label), *model.outputs
        )
        for name, model in models.items()
    )
    with cached(reduce(DataFrame.unionByName, prediction_dfs)) as scored_df:
        for row in confusion_report(scored_df, label, by=["model"]).collect():
            metrics[row.model].update(
                n_test=row.n_rows, accuracy=row.accuracy, auc_hard=row.auc_hard
            )
        for row in roc_auc(scored_df, label, "probability", by=["model"]).collect():
            metrics[row.model].update(auc_score=row.auc_score)
    return metrics


def tune_then_refit(
    folder: StorageFolder,
    splits: Splits,
    spec: ModelSpec,
    base_learner: Learner[Classifier],
    grid: Grid,
    sampler: Sampler,
    tuning_df: DataFrame | None = None,
    fits_at_once: int = FITS_AT_ONCE,
    slots: ConcurrencyLimiter | None = None,
) -> TuningResult:
    """Run a grid search, then refit the best candidate on the full training set and evaluate it on the test set.

    The search uses ``tuning_df``, which defaults to the full training set. The best candidate is saved to
    ``folder`` before the refit, and a report with all of its fit parameters is written there afterwards.
    The test set is not used for model selection.
    """
    search_df = splits.train if tuning_df is None else tuning_df
    search = grid_search(
        search_df,
        spec,
        base_learner,
        grid,
        sampler,
        fits_at_once=fits_at_once,
        folder=folder,
        slots=slots,
    )
    data = TrainingSet(splits.train, spec)
    with slots or nullcontext():
        model = search.winner.fit_on(data)
    metrics = evaluate_hard_predictions(model, splits.test, spec.label)
    folder.report(
        f"{model.family}_winner",
        {"parameters": {**search.winner.parameters(), **model.settings}, **metrics},
    )
    return TuningResult(search, model, data.counts.n_rows, metrics)


def tune_families(
    folder: StorageFolder,
    splits: Splits,
    spec: ModelSpec,
    base_learners: Mapping[str, Learner[Classifier]],
    grids: Mapping[str, Grid],
    sampler: Sampler,
    fits_at_once: int = FITS_AT_ONCE,
) -> dict[str, TuningResult]:
    """Run ``tune_then_refit`` in parallel for each family in ``grids``, sharing ``fits_at_once`` concurrent fits.

    A search leaves most cores idle during its last fits and the refit, so the other searches can use them.
    """
    slots = ConcurrencyLimiter(fits_at_once)

    def tune_family(family: str) -> TuningResult:
        base_learner = base_learners[family]
        grid = grids[family]
        return tune_then_refit(
            folder,
            splits,
            spec,
            base_learner,
            grid,
            sampler,
            fits_at_once=fits_at_once,
            slots=slots,
        )

    return dict(
        zip(
            grids,
            run_in_parallel(folder.spark, tune_family, grids, on_failure=slots.close),
            strict=True,
        )
    )


def get_top_features(model: Classifier, k: int = N_TOP_FEATURES) -> list[str]:
    """Return the top ``k`` features in descending order of importance."""
    return list(model.importances())[:k]


def feature_importance(
    spark: SparkSession, models: Mapping[str, Classifier], k: int = N_TOP_FEATURES
) -> DataFrame:
    """Return one row per tree model and feature, with its ``importance``, rank and a top-``k`` flag."""
    rows = (
        {
            "model": name,
            "feature": feature,
            "importance": importance,
            "importance_rank": rank,
            "is_top": rank <= k,
        }
        for name, model in models.items()
        for rank, (feature, importance) in enumerate(
            model.importances().items(), start=1
        )
    )
    return create_local_df(
        spark,
        rows,
        "model string, feature string, importance double, importance_rank int, is_top boolean",
    )


def permutation_importance(
    model: Classifier,
    test_df: DataFrame,
    label: str,
    key: str,
    seed: int = SEED,
    k: int = N_TOP_FEATURES,
) -> DataFrame:
    """Rank any classifier's features by the drop in accuracy when each is permuted across the test rows.

    Rows are grouped and ordered by a seeded hash of their unique ``key``. Each row takes its permuted values
    from the next row in its group, wrapping around at the end. All features use the same permutation, so the
    rows are shuffled once and all variants are scored in one pass.
    """
    key_hash = xxhash64(lit(seed), column(key))
    window = Window.partitionBy(
        pmod(
            key_hash,
            lit(max(1, math.ceil(test_df.count() / _ROWS_PER_PERMUTATION_GROUP))),
        )
    ).orderBy(key_hash)
    features = struct(*map(column, model.inputs))
    paired_df = test_df.withColumn(
        "_borrowed", coalesce(lead(features).over(window), first(features).over(window))
    )

    is_numeric_network = model.family == "network" and not model.encoder.levels
    predict_permuted = (
        _predict_permuted_batched if is_numeric_network else _predict_permuted_rowwise
    )
    permuted_feature = col("_shuffled")
    baseline_accuracy = F.max(when(permuted_feature.isNull(), col("accuracy"))).over(
        Window.partitionBy()
    )
    report_df = (
        confusion_report(predict_permuted(model, paired_df), label, by=["_shuffled"])
        .select(permuted_feature, "n_rows", baseline_accuracy, "accuracy")
        .toDF("feature", "n_test", "accuracy", "shuffled_accuracy")
        .where("feature IS NOT NULL")
        .withColumn("importance", col("accuracy") - col("shuffled_accuracy"))
    )
    ranked_df = rank_report(
        report_df, [desc("importance"), col("feature")], "importance_rank"
    )
    return ranked_df.withColumn("is_top", col("importance_rank") <= k)


def _predict_permuted_rowwise(model: Classifier, seated: DataFrame) -> DataFrame:
    """Score each row unchanged, then once per feature with that ``_shuffled`` feature taken from ``_borrowed``."""
    permuted_feature = col("_shuffled")
    variants_df = seated.withColumn(
        "_shuffled", explode(lit([None, *model.inputs]))
    ).withColumns(
        {
            name: when(permuted_feature == name, col("_borrowed")[name]).otherwise(
                column(name)
            )
            for name in model.inputs
        }
    )
    return model.transform(variants_df)


def _predict_permuted_batched(model: Classifier, seated: DataFrame) -> DataFrame:
    """Compute the same predictions as ``_predict_permuted_rowwise`` for a network with only numeric features.

    All variants are scored by matrix multiplication before the rows are exploded.
    """

    def build_feature_array(get_column: Callable[[str], Column]) -> Column:
        return array(
            *(
                coalesce(get_column(name).cast("double"), lit(math.nan))
                for name in model.inputs
            )
        )

    predict_udf = make_permutation_udf(seated.sparkSession, model.mllib_model)
    predictions = predict_udf(
        build_feature_array(column), build_feature_array(col("_borrowed").getField)
    )
    variants_df = seated.select(
        "*", posexplode(predictions).alias("_variant", "_class")
    )
    permuted_feature = get(lit([None, *model.inputs]), "_variant")
    return variants_df.withColumns(
        {"_shuffled": permuted_feature, "prediction": col("_class")}
    )
