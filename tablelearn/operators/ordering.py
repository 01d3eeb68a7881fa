"""Top-N selection, ranking and running totals."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, row_number, spark_partition_id

from tablelearn.execution import checkpoint_to_shared_dir
from tablelearn.functions.sql import column

SLICE_COL = "_slice"


def top_n_rows(
    df: DataFrame, n: int, order: Sequence[Column] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``, overall or per ``by`` group.

    Spark applies a small limit in each task before the shuffle, so skewed groups add no extra cost.
    ``order`` may be omitted only when ``by`` is empty, in which case ``n`` arbitrary rows are returned.
    """
    if not by:
        return (df.orderBy(*order) if order else df).limit(n)
    return rank_report(df, order, "_rank", by).where(col("_rank") <= n).drop("_rank")


def rank_report(
    report: DataFrame, order: Sequence[Column], rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group, sorted by ``order``.

    Intended for small reports with one row per column or model. Use ``running_totals`` for large datasets.
    """
    return report.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*map(column, by)).orderBy(*order)),
    )


def with_quantile_slices(materialized_df: DataFrame, input_col: str) -> DataFrame:
    """Bucket a column of finite numbers into ascending slices by approximate quantile, without shuffling rows."""
    n_slices = 4 * int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = materialized_df.approxQuantile(
        input_col, [n / n_slices for n in range(1, n_slices)], 0.25 / n_slices
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    return Bucketizer(splits=splits, inputCol=input_col, outputCol=SLICE_COL).transform(
        materialized_df
    )


def running_totals(
    df: DataFrame,
    values: Sequence[str],
    order: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<value>_so_far`` and ``<value>_total`` within each ``by`` group, scaling to groups of any size.

    ``order`` must be unique within a group. A window over the whole group would run in one task, so
    the rows are range-partitioned into slices of similar size. The slices are checkpointed because their
    boundaries come from a sample and their totals are only valid for one particular partitioning.
    """
    partitioned = df.repartitionByRange(*map(column, by), *order)
    return _running_totals_by_slice(
        checkpoint_to_shared_dir(
            partitioned.withColumn(SLICE_COL, spark_partition_id())
        ),
        values,
        order,
        by,
    )


def descending_running_totals(
    df: DataFrame, values: Sequence[str], order_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``running_totals`` in descending order of ``order_col``, which must hold finite numbers.

    Quantile bucketing replaces the range repartition, so the rows are shuffled once instead of twice.
    """
    sliced = with_quantile_slices(checkpoint_to_shared_dir(df), order_col).withColumn(
        SLICE_COL, -col(SLICE_COL).cast("int")
    )
    return _running_totals_by_slice(sliced, values, [column(order_col).desc()], by)


def _running_totals_by_slice(
    sliced: DataFrame, values: Sequence[str], order: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    """Compute running totals per slice, starting from an offset row that holds the sum of the preceding slices."""
    group_cols = [column(key) for key in by]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy(*group_cols, SLICE_COL)
        .agg(*(F.sum(column(value)).alias(value) for value in values))
        .select(
            *group_cols,
            SLICE_COL,
            lit(True).alias("_opening"),
            *(
                F.sum(column(value)).over(preceding_window).alias(value)
                for value in values
            ),
            *(
                F.sum(column(value)).over(group_window).alias(f"{value}_total")
                for value in values
            ),
        )
    )

    running_window = (
        Window.partitionBy(*group_cols, SLICE_COL)
        .orderBy(col("_opening").desc_nulls_last(), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = (
        F.sum(column(value)).over(running_window).alias(f"{value}_so_far")
        for value in values
    )
    totals = (
        first(column(f"{value}_total")).over(running_window).alias(f"{value}_total")
        for value in values
    )
    return (
        sliced.unionByName(offsets, allowMissingColumns=True)
        .select(
            *map(column, sliced.drop(SLICE_COL).columns),
            *running_sums,
            *totals,
            "_opening",
        )
        .where(col("_opening").isNull())
        .drop("_opening")
    )
