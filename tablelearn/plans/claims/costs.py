"""Training, tuning, scoring and evaluation jobs for the claim cost models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    when,
)

from tablelearn.execution import run_in_parallel
from tablelearn.models import (
    SQUARED_ERROR,
    LinearModel,
    ModelSpec,
    TrainingSet,
    TwoPartModel,
    grid_search,
    score,
)
from tablelearn.models.comparison import feature_importance, tune_then_refit
from tablelearn.models.tuning import FITS_AT_ONCE, Grid, expand_grid
from tablelearn.operators.cleaning import rename_columns
from tablelearn.operators.metrics import confusion_report, regression_errors
from tablelearn.operators.sampling import Splits
from tablelearn.operators.versions import current_versions
from tablelearn.plans.claims.dataset import (
    AMOUNT,
    COST_SPEC,
    DRAWS,
    FEED_VERSION_COLUMNS,
    GATE_SPEC,
    KEY,
    LABEL,
    PREPARATION,
    claim_feed,
    load_claim_splits,
    load_clean_claims,
)
from tablelearn.plans.claims.presets import (
    COST_COLUMNS,
    GATE,
    GATE_GRID,
    LINEAR,
    LINEAR_GRID,
    SEVERITY,
    TWO_PART,
)
from tablelearn.sources.folders import StorageFolder, resolve_job_folder
from tablelearn.sources.keyed_table import KeyedTable
from tablelearn.sources.splits import stored_splits
from tablelearn.sources.tables import create_local_df


def fit_cost_models(
    train_df: DataFrame, spec: ModelSpec = COST_SPEC
) -> tuple[LinearModel, TwoPartModel]:
    """Fit the linear and two-part models in parallel."""
    training_set = TrainingSet(train_df, spec)
    linear, two_part = run_in_parallel(
        train_df.sparkSession,
        lambda learner: learner.fit_on(training_set),
        [LINEAR, TWO_PART],
    )
    return linear, two_part


def compare_cost_models(
    linear: LinearModel, two_part: TwoPartModel, test_df: DataFrame
) -> DataFrame:
    """Return test errors and fit times for ``linear``, ``gamma`` (severity only), ``two_part`` and a ``zero`` baseline."""
    prediction_exprs = {
        "zero": "0",
        "linear": "linear",
        "gamma": "size",
        "two_part": "prediction",
    }
    fit_seconds = {
        "zero": 0.0,
        "linear": linear.fit_seconds,
        "gamma": two_part.size.fit_seconds,
        "two_part": two_part.fit_seconds,
    }
    scored_df = two_part.transform(test_df).withColumn(
        "linear", expr(linear.prediction())
    )
    fit_seconds_col = coalesce(
        *(when(col("model") == name, seconds) for name, seconds in fit_seconds.items())
    )
    return regression_errors(scored_df, AMOUNT, prediction_exprs).select(
        "model",
        col("n_rows").alias("n_test"),
        "mse",
        "mae",
        fit_seconds_col.alias("fit_seconds"),
    )


def load_or_train_cost_model(folder: StorageFolder, data_dir: str) -> TwoPartModel:
    """Load the two-part model from ``folder``. If it is missing, train it on the stored claims and save it first."""
    return TwoPartModel.load_or_fit(
        folder,
        lambda: TWO_PART.fit(
            load_claim_splits(folder.spark, data_dir).train, COST_SPEC
        ),
    )


def claims_ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on claim amounts, including zeros, and return its coefficients by term."""
    return _build_coefficients_df(
        spark, LINEAR.fit(load_claim_splits(spark, data_dir).train, COST_SPEC).terms()
    )


def claims_ridge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict claim amounts for the test set with the ridge regression baseline."""
    train_df, test_df = load_claim_splits(spark, data_dir)
    return (
        LINEAR.fit(train_df, COST_SPEC)
        .transform(test_df)
        .selectExpr(KEY, AMOUNT, "prediction AS linear_pred")
    )


def claims_tune_ridge(
    spark: SparkSession, data_dir: str, grid: Grid = LINEAR_GRID
) -> DataFrame:
    """Tune the ridge penalty with three-fold cross-validation on mean squared error."""
    search = grid_search(
        load_claim_splits(spark, data_dir).train,
        COST_SPEC,
        LINEAR,
        grid,
        DRAWS,
        SQUARED_ERROR,
    )
    report_df = create_local_df(
        spark, search.rows(), "penalty double, mean_score double, is_best boolean"
    )
    return rename_columns(report_df, {"mean_score": "mean_mse"})


def claims_gamma_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gamma severity model and return each term's relativity (its multiplicative effect on the amount)."""
    coefficients_df = _build_coefficients_df(
        spark, SEVERITY.fit(load_claim_splits(spark, data_dir).train, COST_SPEC).terms()
    )
    return coefficients_df.select("term", exp("coefficient").alias("relativity"))


def claims_gamma_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict claim severity for each test record, whether or not it has a claim."""
    train_df, test_df = load_claim_splits(spark, data_dir)
    return (
        SEVERITY.fit(train_df, COST_SPEC)
        .transform(test_df)
        .selectExpr(KEY, AMOUNT, "prediction AS size_pred")
    )


def claims_gate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each test record has a claim using boosted trees."""
    train_df, test_df = load_claim_splits(spark, data_dir)
    scored_df = GATE.fit(train_df, GATE_SPEC).transform(test_df)
    return scored_df.select(
        KEY, LABEL, "probability", col("prediction").alias("claim_pred")
    )


def claims_gate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the claim classifier on the ``rebalanced`` and ``natural`` (original class distribution) test sets.

    The ``natural`` confusion matrix shows how many false positives to expect per true positive.
    """
    classifier = GATE.fit(load_claim_splits(spark, data_dir).train, GATE_SPEC)
    test_df = Splits.of(
        PREPARATION.split(load_clean_claims(spark, data_dir), DRAWS)
    ).test
    test_sets_expr = f"if({PREPARATION.is_sampled(DRAWS)}, array('natural', 'rebalanced'), array('natural'))"
    scored_df = classifier.transform(test_df).withColumn(
        "test_set", explode(expr(test_sets_expr))
    )
    return confusion_report(scored_df, LABEL, by=["test_set"])


def claims_gate_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the claim classifier's 17 features by importance."""
    classifier = GATE.fit(load_claim_splits(spark, data_dir).train, GATE_SPEC)
    return feature_importance(spark, {"gate": classifier}).select(
        "feature", "importance", "importance_rank"
    )


def claims_tune_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = GATE_GRID,
    fits_at_once: int = FITS_AT_ONCE,
) -> DataFrame:
    """Tune the claim classifier with three-fold cross-validation and evaluate the best model on the test set."""
    expand_grid(GATE, grid)
    folder = resolve_job_folder(spark, output_dir, "claims_tune_gate")
    splits = load_claim_splits(spark, data_dir)
    tuning_result = tune_then_refit(
        folder, splits, GATE_SPEC, GATE, grid, DRAWS, fits_at_once=fits_at_once
    )
    return create_local_df(
        spark,
        tuning_result.rows(),
        "candidate int, max_depth int, n_trees int, feature_subset string, subsample double, n_train bigint, "
        "fold_accuracy array<double>, mean_accuracy double, is_best boolean, test_accuracy double",
    )


def claims_two_part_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict claim amounts for the test set with the two-part model: claim occurrence, then severity."""
    train_df, test_df = load_claim_splits(spark, data_dir)
    scored_df = rename_columns(
        TWO_PART.fit(train_df, COST_SPEC).transform(test_df), COST_COLUMNS
    )
    return scored_df.select(KEY, AMOUNT, *COST_COLUMNS.values())


def claims_compare_cost_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the cost models on the ``rebalanced`` and ``natural`` (original class distribution) test sets.

    Reads the splits from ``output_dir``, writing them first if they do not exist.
    """
    folder = resolve_job_folder(spark, output_dir, "claims_compare_cost_models")

    def prepare_splits() -> DataFrame:
        prepared_df = PREPARATION.rebalance_and_split(
            load_clean_claims(spark, data_dir), DRAWS, rebalance="train"
        )
        return prepared_df.withColumn("is_sampled", expr(PREPARATION.is_sampled(DRAWS)))

    train_df, test_df = stored_splits(
        folder / "comparison_splits", prepare_splits, within=["is_sampled"]
    )
    linear, two_part = fit_cost_models(train_df)
    folder.report(
        "gamma_fit", {"n_negative_left_out": two_part.size.n_negative_left_out}
    )

    def evaluate_test_set(name: str, df: DataFrame) -> DataFrame:
        return compare_cost_models(linear, two_part, df).select(
            lit(name).alias("test_set"), "*"
        )

    return evaluate_test_set("rebalanced", test_df.where("is_sampled")).unionByName(
        evaluate_test_set("natural", test_df)
    )


def claims_household_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all clean records with both models and aggregate actual and predicted cost by household.

    Scoring and partial aggregation run map-side, so a household with many vehicles shuffles only one row
    per task.
    """
    linear, two_part = fit_cost_models(load_claim_splits(spark, data_dir).train)
    portfolio_df = load_clean_claims(spark, data_dir, "household_id").where(
        col("household_id").isNotNull()
    )
    return (
        two_part.transform(portfolio_df)
        .groupBy("household_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col(LABEL) == 1).alias("n_claims"),
            F.sum(AMOUNT).alias("actual_total"),
            F.sum(expr(linear.prediction())).alias("linear_total"),
            count_if(col("gate") == 1).alias("n_flagged"),
            F.sum("prediction").alias("two_part_total"),
        )
    )


def claims_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally score the latest version of each feed record and upsert into the predictions table.

    The first run trains and saves the two-part model. Later runs with the same ``output_dir`` load it
    and score only the versions that are not stored yet. A version with a missing feature is still written,
    with ``is_scored`` false and null predictions.
    """
    folder = resolve_job_folder(spark, output_dir, "claims_score_feed")
    model = load_or_train_cost_model(folder / "model", data_dir)

    def predict(versions_df: DataFrame) -> DataFrame:
        scored_df = rename_columns(score(model, versions_df), COST_COLUMNS)
        return scored_df.select(
            KEY, *FEED_VERSION_COLUMNS, "is_scored", *COST_COLUMNS.values()
        )

    feed_df = claim_feed(spark, data_dir).select(
        KEY, *FEED_VERSION_COLUMNS, *model.inputs
    )
    table = KeyedTable(
        folder / "predictions", predict(feed_df).schema, [KEY], FEED_VERSION_COLUMNS
    )
    unscored_df = current_versions(feed_df, [KEY], FEED_VERSION_COLUMNS).join(
        table.versions(), [KEY, "delivery_id"], "anti"
    )
    table.upsert(predict(unscored_df))
    return table.read().drop("changed_at")


def _build_coefficients_df(
    spark: SparkSession, terms: Mapping[str, float]
) -> DataFrame:
    rows = (
        {"term": term, "coefficient": coefficient}
        for term, coefficient in terms.items()
    )
    return create_local_df(spark, rows, "term string, coefficient double")
