"""Sampling, splits and folds. Each uses a pseudorandom value per row, so sizes are approximate."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from tablelearn.functions.draws import Sampler
from tablelearn.functions.sql import Sql, column, literal, quoted
from tablelearn.operators.cleaning import drop_columns, filter_rows

SPLIT = "split"
TRAIN = "train"
TEST = "test"
FOLD = "fold"
ROW_KEY = "row_key"

TRAIN_SHARE = 0.7


class Splits(NamedTuple):
    train: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Splits:
        """Separate a DataFrame into train and test sets by its ``split`` column."""
        return cls(
            *(
                drop_columns(filter_rows(df, SPLIT, split_name), [SPLIT])
                for split_name in (TRAIN, TEST)
            )
        )

    def where(self, condition: Column) -> Splits:
        return Splits(self.train.where(condition), self.test.where(condition))


def sample_rows(df: DataFrame, fraction: float, sampler: Sampler) -> DataFrame:
    """Keep each row with probability ``fraction``. For a given sampler, smaller samples are subsets of larger ones."""
    return df.where(sampler.below("sample", fraction))


def compute_sample_fraction(df: DataFrame, fraction: float, at_least: int) -> float:
    """Return ``fraction``, increased if needed so that a sample of ``df`` has about ``at_least`` rows.

    Counting stops once there are enough rows for ``fraction``, which avoids a full scan of a large table.
    """
    if df.select().offset(math.ceil(at_least / fraction)).take(1):
        return fraction
    return min(1.0, max(fraction, at_least / max(df.count(), 1)))


def assign_train_test_split(
    df: DataFrame, sampler: Sampler, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Add ``split``, which is ``train`` with probability ``train_share`` and otherwise ``test``."""
    return df.withColumn(
        SPLIT, when(expr(sampler.below("split", train_share)), TRAIN).otherwise(TEST)
    )


def split_by_weights(
    df: DataFrame, weights: Mapping[str, float], sampler: Sampler
) -> DataFrame:
    """Add ``split``, assigning each split name with probability proportional to its weight."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(f"Every split needs a positive weight, not {dict(weights)}")
    bounds = dict(zip(weights, accumulate(weights.values()), strict=True))
    total = max(bounds.values())
    cases = (
        f"WHEN {sampler.below('split', bound / total)} THEN {literal(name)}"
        for name, bound in bounds.items()
    )
    return df.withColumn(SPLIT, expr(f"CASE {' '.join(cases)} END"))


def assign_folds(
    df: DataFrame, n_folds: int, sampler: Sampler, fold_col: str = FOLD
) -> DataFrame:
    """Add ``fold_col``, a fold index uniformly distributed from 0 to ``n_folds - 1``."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    boundary_flags = (
        f"int(NOT {sampler.below('fold', fold / n_folds)})"
        for fold in range(1, n_folds)
    )
    return df.withColumn(fold_col, expr(" + ".join(boundary_flags)))


def is_sampled(label: str, rates: Mapping[Any, float], sampler: Sampler) -> Sql:
    """Build the SQL predicate that selects rows for ``stratified_sample``."""
    cases = " ".join(
        f"WHEN {literal(value)} THEN {sampler.below('sample', rate)}"
        for value, rate in rates.items()
    )
    return f"CASE {quoted(label)} {cases} ELSE false END" if rates else "false"


def stratified_sample(
    df: DataFrame, label: str, rates: Mapping[Any, float], sampler: Sampler
) -> DataFrame:
    """Sample each class at its rate in ``rates``. Rows of an unlisted or null class are dropped."""
    return df.where(is_sampled(label, rates, sampler))


def undersample_to_ratio(
    df: DataFrame, label: str, neg_pos_ratio: float, sampler: Sampler
) -> DataFrame:
    """Keep all positives and about ``neg_pos_ratio`` negatives per positive, and add ``keep_rate``."""
    n_neg, n_pos = df.agg(
        count_if(column(label) == 0), count_if(column(label) == 1)
    ).first()
    rates = {0: min(1.0, neg_pos_ratio * n_pos / max(n_neg, 1)), 1: 1.0}
    keep_rate = when(column(label) == 0, rates[0]).otherwise(rates[1])
    return stratified_sample(df, label, rates, sampler).withColumn(
        "keep_rate", keep_rate
    )


def with_position_key(df: DataFrame) -> DataFrame:
    """Add a surrogate ``row_key`` based on each row's partition and position, without a shuffle.

    As with Spark's own sampling, samples based on this key are reproducible as long as the partitions
    are unchanged. Use it on a materialized table.
    """
    return df.withColumn(ROW_KEY, monotonically_increasing_id())


def with_row_key(df: DataFrame, copies_per_task: int = 100_000) -> DataFrame:
    """Add a surrogate ``row_key`` that is stable under reordering and repartitioning, at the cost of a shuffle.

    The key hashes the row's values and its index among its exact duplicates, so it does not depend on
    the order of rows or files. To avoid skew, duplicates are counted and regenerated instead of being
    numbered in a window: each task shuffles one row per set of duplicates, and large sets are
    regenerated across many tasks.
    """
    cols = [column(name) for name in df.columns]
    n_copies = col("_n_copies")
    start_idx = col("_first")
    duplicate_counts = df.groupBy(*cols).agg(count("*").alias("_n_copies"))
    small_groups = duplicate_counts.where(n_copies <= copies_per_task).withColumn(
        "_first", lit(0).cast("bigint")
    )
    large_groups = (
        duplicate_counts.where(n_copies > copies_per_task)
        .withColumn(
            "_first", explode(sequence(lit(0), n_copies - 1, lit(copies_per_task)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, start_idx, *cols)
    )
    copy_idx = explode(
        sequence(start_idx, least(start_idx + copies_per_task, n_copies) - 1)
    )
    # Hash each column separately: a single hash would skip nulls and lose which columns were null.
    key = xxhash64(*map(xxhash64, cols), "_copy")
    return (
        small_groups.unionByName(large_groups)
        .withColumn("_copy", copy_idx)
        .select(*cols, key.alias(ROW_KEY))
    )
