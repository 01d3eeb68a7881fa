from collections import Counter

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from tablelearn.functions.draws import GroupSampler, PortableSampler, SeededSampler
from tablelearn.operators import sampling
from tablelearn.operators.preparation import PreparationConfig
from tests.support import assert_binomial, get_query_plan, values

N_ROWS = 30_000
DRAWS = SeededSampler("id")


@pytest.mark.parametrize(
    "draws", [DRAWS, PortableSampler("id")], ids=["seeded", "portable"]
)
def test_splits_and_folds_are_independent_of_partitioning_and_row_order(spark, draws):
    def collect_assignments(df):
        return sorted(
            sampling.assign_folds(
                sampling.assign_train_test_split(df, draws), 3, draws
            ).collect()
        )

    rows = collect_assignments(spark.range(0, N_ROWS, numPartitions=2))
    assert rows == collect_assignments(spark.range(N_ROWS - 1, -1, -1, numPartitions=5))
    for (split, _), count in Counter((row.split, row.fold) for row in rows).items():
        assert_binomial(count, N_ROWS, (0.7 if split == "train" else 0.3) / 3)


def test_smaller_sample_is_subset_of_larger_sample(spark):
    small, large = (
        set(values(sampling.sample_rows(spark.range(N_ROWS), rate, DRAWS), "id"))
        for rate in (0.01, 0.1)
    )
    assert small < large
    assert_binomial(len(small), N_ROWS, 0.01)


@pytest.mark.parametrize(
    "n_rows, expected", [(0, 1), (15, 1), (80, 0.25), (200, 0.1), (10**15, 0.1)]
)
def test_sample_fraction_increases_for_small_tables_and_avoids_full_count(
    spark, n_rows, expected
):
    assert (
        sampling.compute_sample_fraction(spark.range(n_rows), 0.1, at_least=20)
        == expected
    )


def test_group_split_keeps_groups_intact_and_assigns_null_keys_per_row(spark):
    df = spark.range(N_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 300 END AS home"
    )
    split_df = sampling.assign_train_test_split(df, GroupSampler("home", "id"))
    splits_per_group = dict(
        split_df.groupBy("home").agg(count_distinct("split")).collect()
    )
    assert splits_per_group.pop(None) == 2
    assert set(splits_per_group.values()) == {1}


def test_stratified_sample_drops_unlisted_and_null_classes(spark):
    df = spark.range(4 * N_ROWS).selectExpr("id", "nullif(id % 4, 3) AS label")
    counts = Counter(
        values(
            sampling.stratified_sample(df, "label", {0: 0.011, 1: 1.0}, DRAWS), "label"
        )
    )
    assert set(counts) == {0, 1} and counts[1] == N_ROWS
    assert_binomial(counts[0], N_ROWS, 0.011)


@pytest.mark.parametrize(
    "n_ones, rate", [(1_000, 1_500 / 29_000), (20_000, 1.0), (0, 0.0)]
)
def test_undersample_to_ratio_computes_sampling_rate(spark, n_ones, rate):
    df = spark.range(N_ROWS).selectExpr("id", f"int(id < {n_ones}) AS label")
    counts = Counter(
        sampling.undersample_to_ratio(df, "label", 1.5, DRAWS)
        .select("label", "keep_rate")
        .collect()
    )
    assert counts.pop((1, 1.0), 0) == n_ones
    assert_binomial(counts.pop((0, rate), 0), N_ROWS - n_ones, rate)
    assert not counts


def test_row_keys_are_unique_for_duplicates_and_independent_of_row_order(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 700) AS x", "if(id % 3 = 0, 7, NULL) AS y"
    )
    keyed_rows = sampling.with_row_key(df, copies_per_task=64).collect()
    assert len({row.row_key for row in keyed_rows}) == 3_000
    assert Counter(row[:2] for row in keyed_rows) == Counter(df.collect())
    assert set(keyed_rows) == set(sampling.with_row_key(df.repartition(3)).collect())


def test_row_keys_distinguish_null_positions(table):
    keyed_df = sampling.with_row_key(table("x int, y int", [(7, None), (None, 7)]))
    assert len(set(values(keyed_df, "row_key"))) == 2


def test_with_row_key_distributes_duplicates_across_partitions(spark):
    keyed_df = sampling.with_row_key(
        spark.range(N_ROWS).selectExpr("1 AS x"), copies_per_task=100
    )
    assert (
        max(values(keyed_df.groupBy(spark_partition_id()).count(), "count"))
        < 0.7 * N_ROWS
    )


def test_rebalancing_only_training_split_preserves_all_test_rows(spark):
    config = PreparationConfig(["z"], ["x"], "amount", "claim", zero_rate=0.1)
    raw_df = spark.range(N_ROWS).selectExpr(
        "id", "id % 3 AS z", "1D AS x", "double(id < 50) AS amount"
    )
    clean_df = config.clean(raw_df, keep=["id"])
    train_rebalanced, all_rebalanced = (
        sampling.Splits.of(config.rebalance_and_split(clean_df, DRAWS, scope))
        for scope in ("train", "all")
    )
    assert values(train_rebalanced.train, "id") == values(all_rebalanced.train, "id")
    assert values(train_rebalanced.test, "id") == values(
        sampling.Splits.of(sampling.assign_train_test_split(clean_df, DRAWS)).test, "id"
    )
    assert set(values(all_rebalanced.test, "id")) < set(
        values(train_rebalanced.test, "id")
    )


def test_weighted_split_of_unkeyed_rows_avoids_shuffle(spark):
    keyed_df = sampling.with_position_key(spark.range(N_ROWS).selectExpr("1 AS x"))
    split_df = sampling.split_by_weights(
        keyed_df, {"a": 5, "b": 3, "c": 2}, SeededSampler("row_key")
    )
    assert (
        "Exchange" not in get_query_plan(split_df)
        and split_df.collect() == split_df.collect()
    )
    for name, fraction in {"a": 0.5, "b": 0.3, "c": 0.2}.items():
        assert_binomial(values(split_df, "split").count(name), N_ROWS, fraction)
    with pytest.raises(ValueError, match="positive weight"):
        sampling.split_by_weights(keyed_df, {"a": 1, "b": 0}, DRAWS)
