"""Exploratory data profiling of the claims table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from tablelearn.operators import profiling
from tablelearn.operators.correlation import correlation_matrix, rank_correlations
from tablelearn.operators.sampling import SPLIT
from tablelearn.operators.screening import ScreeningRules, screen_columns
from tablelearn.plans.claims.dataset import (
    ALL_NUMERIC_FEATURES,
    AMOUNT,
    DRAWS,
    IDENTIFIERS,
    LABEL,
    PREPARATION,
    load_clean_claims,
    read_raw_claims,
)

SCREENING_RULES = ScreeningRules(
    IDENTIFIERS, max_missing_share=0.35, max_levels=32, min_abs_correlation=0.01
)


def claims_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw table's columns and types, with its row and column counts."""
    return profiling.table_shape(read_raw_claims(spark, data_dir))


def claims_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and ``?`` sentinels in every column."""
    return profiling.profile_missing_values(read_raw_claims(spark, data_dir))


def claims_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics over the finite values of every numeric column."""
    return profiling.describe_columns(read_raw_claims(spark, data_dir))


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to cheaply detect identifiers and high-cardinality categoricals."""
    return profiling.approx_distinct_counts(read_raw_claims(spark, data_dir))


def claims_screen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag identifier, sparse and high-cardinality columns, and numeric columns uncorrelated with the claim amount."""
    return screen_columns(read_raw_claims(spark, data_dir), AMOUNT, SCREENING_RULES)


def claims_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped in cleaning due to each column, to help decide whether to drop the column instead."""
    return profiling.profile_row_loss(
        read_raw_claims(spark, data_dir), PREPARATION.required
    )


def claims_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns of the cleaned data by their signed correlation with the claim amount."""
    return rank_correlations(
        load_clean_claims(spark, data_dir, "var8"),
        AMOUNT,
        [*ALL_NUMERIC_FEATURES, AMOUNT],
    ).drop("n_pairs")


def claims_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the cleaned data to find redundant features."""
    return correlation_matrix(
        load_clean_claims(spark, data_dir, "var8"), [*ALL_NUMERIC_FEATURES, AMOUNT]
    )


def claims_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero and nonzero claims after cleaning, after undersampling and in each split."""
    splits_df = PREPARATION.split(load_clean_claims(spark, data_dir), DRAWS)
    split_if_sampled = when(expr(PREPARATION.is_sampled(DRAWS)), col(SPLIT))
    counts_df = splits_df.groupBy(
        split_if_sampled.alias("fate"), col(LABEL).cast("int").alias(LABEL)
    ).count()
    stages = array(lit("clean"), when(col("fate").isNotNull(), "rebalanced"), "fate")
    stage_counts_df = counts_df.withColumn("stage", explode(array_compact(stages)))
    return profiling.class_balance(stage_counts_df, LABEL, by=["stage"], weight="count")
