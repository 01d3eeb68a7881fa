"""Cleaning, sampling and splitting claim records."""

from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from tablelearn.execution import coalesce_scan
from tablelearn.functions.amounts import nonzero_label
from tablelearn.functions.cells import is_float_field
from tablelearn.functions.draws import SEED, GroupSampler, SeededSampler
from tablelearn.functions.sql import array, literal, quoted
from tablelearn.operators.cleaning import (
    drop_incomplete,
    filter_rows,
    nullify_sentinels,
    select_numeric,
)
from tablelearn.operators.ordering import top_n_rows
from tablelearn.operators.sampling import (
    SPLIT,
    undersample_to_ratio,
    assign_train_test_split,
    stratified_sample,
)
from tablelearn.operators.screening import KEEP, screen_columns
from tablelearn.plans.claims.dataset import (
    AMOUNT,
    DRAWS,
    KEY,
    LABEL,
    PREPARATION,
    load_clean_claims,
    load_prepared_claims,
    read_raw_claims,
)
from tablelearn.plans.claims.profile import SCREENING_RULES
from tablelearn.sources.folders import StorageFolder, resolve_job_folder
from tablelearn.sources.splits import write_splits

ZEROS_PER_CLAIM = 60 / 40


def claims_nullify_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``?`` sentinel with null in every column."""
    return nullify_sentinels(read_raw_claims(spark, data_dir))


def claims_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the modelling columns, drop incomplete rows, cast years to strings and add a binary label."""
    return load_clean_claims(spark, data_dir)


def claims_screen_then_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the claims using the columns that pass screening instead of a hardcoded list.

    The selected columns depend on the data, so they are returned as two arrays in schema order: ``categories``
    as ``<column>=<value>`` and ``measures`` as numbers. The screening results are written to a report.
    """
    raw = read_raw_claims(spark, data_dir)
    screening_results = dict(
        screen_columns(raw, AMOUNT, SCREENING_RULES)
        .select("column_name", "verdict")
        .collect()
    )
    selected_cols = [
        name for name in raw.columns if screening_results.get(name) == KEEP
    ]
    drop_reasons = {
        name: result for name, result in screening_results.items() if result != KEEP
    }
    folder = resolve_job_folder(spark, output_dir, "claims_screen_then_clean")
    folder.report("screening", {"kept": selected_cols, "dropped": drop_reasons})

    float_cols = [name for name in selected_cols if is_float_field(raw.schema[name])]
    category_exprs = (
        f"{literal(f'{name}=')} || string({quoted(name)})"
        for name in selected_cols
        if name not in float_cols
    )
    return drop_incomplete(raw, [*selected_cols, AMOUNT]).selectExpr(
        KEY,
        f"{array(category_exprs, 'string')} AS categories",
        f"{array(map(quoted, float_cols), 'double')} AS measures",
        AMOUNT,
        f"{nonzero_label(AMOUNT)} AS {LABEL}",
    )


def claims_nonzero_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of records with a nonzero claim amount, for severity analysis."""
    return select_numeric(
        filter_rows(read_raw_claims(spark, data_dir), AMOUNT, 0, equal=False)
    )


def claims_stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Keep all nonzero claims and a deterministic 1.1% sample of zero claims. Missing amounts are dropped."""
    labelled_df = PREPARATION.labelled(read_raw_claims(spark, data_dir)).select(
        KEY, "household_id", AMOUNT, LABEL
    )
    return stratified_sample(
        labelled_df, LABEL, {0: PREPARATION.zero_rate, 1: 1.0}, SeededSampler(KEY, seed)
    )


def claims_rebalance_to_mix(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Undersample zero claims in the cleaned data to a 60:40 ratio of zero to nonzero claims."""
    clean_df = load_clean_claims(spark, data_dir).select(KEY, AMOUNT, LABEL)
    return undersample_to_ratio(
        clean_df, LABEL, ZEROS_PER_CLAIM, SeededSampler(KEY, seed)
    )


def claims_split_by_household(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Split 70/30 by household, so that no policyholder appears in both the training and test sets.

    The split is derived from the household ID, so no grouping is needed, even for very large households.
    """
    claims_df = read_raw_claims(spark, data_dir).select(KEY, "household_id")
    return assign_train_test_split(claims_df, GroupSampler("household_id", KEY, seed))


def claims_split_preview(
    spark: SparkSession, data_dir: str, n_rows: int = 5
) -> DataFrame:
    """Return the ``n_rows`` prepared rows with the lowest IDs in each split."""
    return top_n_rows(
        load_prepared_claims(spark, data_dir), n_rows, [col(KEY)], by=[SPLIT]
    )


def claims_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, label, undersample and split the records, then write the training and test tables."""
    return _write_prepared_splits(
        read_raw_claims(spark, data_dir),
        resolve_job_folder(spark, output_dir, "claims_prepare"),
        "all",
    )


def claims_prepare_natural_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the splits, undersampling only the training set so test metrics reflect the true class distribution."""
    folder = resolve_job_folder(spark, output_dir, "claims_prepare_natural_test")
    return _write_prepared_splits(read_raw_claims(spark, data_dir), folder, "train")


def _write_prepared_splits(
    raw: DataFrame, folder: StorageFolder, rebalance: Literal["all", "train"]
) -> DataFrame:
    """Write the splits and report the shape before and after cleaning. Clean rows are counted during the write."""
    observation = Observation()
    clean_df = PREPARATION.clean(raw, keep=[KEY]).observe(
        observation, count("*").alias("n_rows")
    )
    prepared_df = PREPARATION.rebalance_and_split(clean_df, DRAWS, rebalance)
    if rebalance == "all":
        # Undersampling leaves few rows per input partition, so coalesce to avoid small files. This needs no
        # shuffle, which keeps the observed count in the final stage, where Spark counts a retried task only once.
        prepared_df = coalesce_scan(prepared_df)
    splits_df = write_splits(prepared_df, folder / "splits")
    folder.report(
        "shape",
        {
            "raw": {"n_rows": raw.count(), "n_cols": len(raw.columns)},
            "clean": {
                "n_rows": observation.get["n_rows"],
                "n_cols": len(clean_df.columns),
            },
        },
    )
    return splits_df
