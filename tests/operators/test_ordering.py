import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, spark_partition_id

from tablelearn.operators.ordering import (
    descending_running_totals,
    top_n_rows,
    running_totals,
)
from tests.support import assert_rows, get_query_plan, values


def test_top_n_rows_limits_each_group_before_shuffle(spark):
    df = spark.range(1_000).selectExpr("id", "id = 999 AS is_last")
    top_df = top_n_rows(df, 2, [col("id")], by=["is_last"])
    assert_rows(top_df, [(0, False), (1, False), (999, True)])
    assert "Partial" in get_query_plan(top_df)
    assert values(top_n_rows(df, 2, [desc("id")]), "id") == [999, 998]


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_match_window_sums(spark):
    df = spark.range(6_000).selectExpr(
        "if(id % 3 > 0, 0, nullif(id % 7, 1)) AS g", "xxhash64(id) AS k", "id % 11 AS v"
    )
    window = Window.partitionBy("g")
    expected_df = df.select(
        "*", F.sum("v").over(window.orderBy(desc("k"))), F.sum("v").over(window)
    )
    assert_rows(running_totals(df, ["v"], [desc("k")], by=["g"]), expected_df.collect())


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_distribute_single_group_across_partitions(spark):
    totals_df = running_totals(
        spark.range(8_000).withColumn("v", lit(1)), ["v"], [col("id")]
    )
    counts_df = totals_df.groupBy(spark_partition_id()).agg(
        count_if(col("v_so_far") == col("id") + 1).alias("n")
    )
    partition_counts = values(counts_df, "n")
    assert sum(partition_counts) == 8_000 and max(partition_counts) < 4_500


@pytest.mark.usefixtures("many_tasks")
def test_descending_running_totals_match_window_sums_and_distribute_skewed_group(spark):
    df = spark.range(6_000).selectExpr(
        "if(id % 9 > 0, 0, nullif(id % 7, 1)) AS g", "id / 8 - 99 AS k", "id % 11 AS v"
    )
    window = Window.partitionBy("g")
    expected_df = df.select(
        "*", F.sum("v").over(window.orderBy(desc("k"))), F.sum("v").over(window)
    )
    totals_df = descending_running_totals(df, ["v"], "k", by=["g"])
    assert_rows(totals_df, expected_df.collect())
    assert (
        max(
            values(
                totals_df.groupBy(spark_partition_id()).agg(
                    count("v_so_far").alias("n")
                ),
                "n",
            )
        )
        < 3_000
    )
    assert descending_running_totals(df.where("v < 0"), ["v"], "k", by=["g"]).isEmpty()
