from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import expr

from tablelearn.operators import encoding
from tablelearn.operators.encoding import (
    Encoder,
    assemble_features,
    index_categories,
    fit_levels,
    one_hot_categories,
)
from tests.support import assert_rows, collect_by_key, values


@pytest.fixture(scope="module")
def train(table):
    return table("z string, one int", [("b", 1), ("b", 1), ("c", 1), ("a", 1)])


def test_levels_are_sorted_by_descending_frequency_then_code_point(table):
    df = table(
        "z string", ["\U0001f697", "？", "b", "b", "", "a", "A", None, None, None]
    )
    expected = ["b", "", "A", "a", "？", "\U0001f697"]
    assert fit_levels(df, ["z"]) == {"z": expected}
    assert dict(index_categories(df, df, ["z"]).collect()) == {
        level: i for i, level in enumerate([*expected, None])
    }


def test_one_hot_encoding_with_drop_last_matches_mllib(train):
    stages = [
        StringIndexer(inputCol="z", outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="vector"),
    ]
    expected = (
        Pipeline(stages=stages)
        .fit(train)
        .transform(train)
        .select("z", vector_to_array("vector"))
        .collect()
    )
    encoded_df = one_hot_categories(
        index_categories(train, train, train.columns), train.columns, drop_last=True
    )
    assert_rows(encoded_df.select("z", "z_ohe"), expected)
    assert values(encoded_df, "one_ohe") == [[]] * 4


def test_unseen_level_gets_next_index_and_all_zero_encoding(table, train):
    encoder = Encoder.fit(train, ["z"], ["one"])
    encoded_df = encoder.with_linear_inputs(
        table("z string, one int", [("c", 5), ("q", 6)]), "vector"
    )
    features_df = encoded_df.select(
        expr(encoder.tree_inputs()), vector_to_array("vector")
    )
    assert features_df.collect() == [([2, 5], [0, 0, 1, 5]), ([3, 6], [0, 0, 0, 6])]


def test_unseen_level_raises_in_error_mode(table, train):
    with pytest.raises(PySparkException, match="Unseen level in z: q"):
        table("z string", ["q"]).selectExpr(
            Encoder.fit(train, ["z"], unseen="error").index("z")
        ).collect()


def test_fit_levels_raises_when_max_levels_is_exceeded(spark):
    with pytest.raises(ValueError, match="wide ones such as 'id'"):
        fit_levels(
            spark.range(100).selectExpr("id", "id % 2 AS narrow"),
            ["narrow", "id"],
            max_levels=20,
        )


def test_high_cardinality_column_is_encoded_as_sparse_vector(spark):
    df = spark.range(5_000).selectExpr("lpad(id, 4, '0') AS z", "id + 1 AS x")
    for row in Encoder.fit(df, ["z"], ["x"]).with_linear_inputs(df, "vector").collect():
        assert (row.vector.size, list(row.vector.indices)) == (
            5_001,
            [int(row.z), 5_000],
        )


@pytest.mark.parametrize("small_index_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_skewed_high_cardinality_columns_are_indexed_exactly(
    spark, monkeypatch, small_index_bytes
):
    monkeypatch.setattr(encoding, "SMALL_INDEX_BYTES", small_index_bytes)
    df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 5000)) AS a", "nullif(id % 40, 0) AS b"
    )
    indexed = collect_by_key(
        index_categories(df, df.where("id < 4000"), ["a", "b"], inline=4), "id"
    )
    assert len(indexed) == 9_000
    for name in ("a", "b"):
        counts = Counter(
            str(indexed[key][name])
            for key in range(4_000)
            if indexed[key][name] is not None
        )
        indices = {
            level: i
            for i, level in enumerate(
                sorted(counts, key=lambda level: (-counts[level], level))
            )
        }
        assert all(
            row[f"{name}_index"] == indices.get(str(row[name]), len(indices))
            for row in indexed.values()
        )


def test_assemble_features_preserves_order_and_rejects_nulls(table):
    df = table(
        "a int, b array<double>, c double", [(1, [2.0, 0.0], 4.0), (1, [], None)]
    )
    features_df = assemble_features(df.where("c IS NOT NULL"), ["c", "b", "a"])
    assert values(features_df, "features") == [[4, 2, 0, 1]]
    with pytest.raises(PySparkException, match="null"):
        assemble_features(df, ["a", "c"]).collect()
