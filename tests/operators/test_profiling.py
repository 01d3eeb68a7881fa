import math

import numpy as np
import pytest

from tablelearn.operators import profiling
from tablelearn.operators.correlation import (
    correlation_matrix,
    rank_correlations,
    target_correlations,
)
from tablelearn.operators.screening import ScreeningRules, screen_columns
from tests.support import assert_rows, collect_by_key

NAN, INF = math.nan, math.inf


@pytest.fixture(scope="module")
def records(table):
    return table(
        "`z.z` string, `x-x` double",
        [("?", 1.0), ("a?", NAN), (None, 3.0), ("", None), ("", INF)],
    )


def test_table_shape(records):
    assert_rows(
        profiling.table_shape(records),
        [(0, "z.z", "string", 5, 2), (1, "x-x", "double", 5, 2)],
    )


def test_missing_value_profile_distinguishes_nulls_from_sentinels(records):
    assert_rows(
        profiling.profile_missing_values(records),
        [("z.z", 5, 1, 1, 2, 0.4), ("x-x", 5, 1, 0, 1, 0.2)],
    )


def test_describe_uses_finite_values_only(records):
    assert_rows(
        profiling.describe_columns(records), [("x-x", 2, 2.0, math.sqrt(2), 1.0, 3.0)]
    )


def test_row_loss_counts_rows_dropped_solely_due_to_each_column(records):
    assert_rows(
        profiling.profile_row_loss(records, ["x-x"]),
        [("z.z", False, 2, 2, 2), ("x-x", True, 3, 3, 2)],
    )


def test_approx_distinct_counts_include_empty_strings_and_normalize_signed_zeros(table):
    df = table(
        "z string, x double, none int",
        [("", 0.0, None), ("?", -0.0, None), ("a", NAN, None), ("A", INF, None)],
    )
    assert_rows(
        profiling.approx_distinct_counts(df), [("z", 3, 3), ("x", 3, 2), ("none", 0, 0)]
    )


def test_quantile_boundaries_skip_all_nan_column(table):
    df = table("x double, none double", [(float(value), NAN) for value in range(1, 9)])
    boundaries_df = profiling.quantile_boundaries(df, df.columns, 4)
    assert_rows(boundaries_df, [("x", 1, 8, 2.0), ("x", 2, 8, 4.0), ("x", 3, 8, 6.0)])


def test_class_proportions_sum_to_one_per_group(table):
    df = table(
        "side string, label int", [("a", 0), ("a", 0), ("a", 0), ("a", 1), ("b", 1)]
    )
    balance_df = profiling.class_balance(df, "label", by=["side"])
    assert_rows(balance_df, [("a", 0, 3, 0.75), ("a", 1, 1, 0.25), ("b", 1, 1, 1.0)])


def test_correlation_skips_nulls_and_is_null_for_constant_column(table):
    df = table(
        "a double, b double, c double",
        [(1.0, 1.0, 0.1), (2.0, None, 0.1), (3.0, 2.0, 0.1), (4.0, 9.0, 0.1)],
    )
    expected = [
        ("a", 4, 1.0),
        ("b", 3, float(np.corrcoef([1, 3, 4], [1, 2, 9])[0, 1])),
        ("c", 4, None),
    ]
    assert_rows(target_correlations(df, "a"), expected)


def test_correlation_ranking_uses_signed_values_and_is_stable_with_large_offset(spark):
    df = spark.range(100).selectExpr(
        "double(id) AS y",
        "id + 1e12 AS shifted",
        "-id AS against",
        "id % 2 AS weak",
        "1 AS flat",
    )
    ranks = {
        name: row.corr_rank
        for name, row in collect_by_key(
            rank_correlations(df, "y"), "column_name"
        ).items()
    }
    assert ranks == {"shifted": 1, "y": 2, "weak": 3, "against": 4, "flat": 5}


@pytest.mark.parametrize("n_columns", [1, 2, 5, 6])
def test_correlation_matrix_matches_numpy(table, n_columns):
    data = np.random.default_rng(n_columns).normal(size=(40, n_columns)).cumsum(axis=1)
    columns = [f"c{i}" for i in range(n_columns)]
    df = table(
        ", ".join(f"{name} double" for name in columns),
        [*map(tuple, data.tolist()), (NAN,) * n_columns],
    )
    matrix = np.atleast_2d(np.corrcoef(data.T)).tolist()
    expected = [
        (a, b, 40, matrix[i][j])
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    ]
    assert_rows(correlation_matrix(df, columns), expected)


def test_screening_applies_first_matching_rule(spark):
    df = spark.range(100).selectExpr(
        "id",
        "double(id) AS target",
        "if(id < 36, '?', string(id)) AS sparse",
        "if(id < 35, NULL, string(id % 4)) AS at_the_limits",
        "string(id % 5) AS wide",
        "abs(id - 49.5D) AS weak",
        "double('nan') AS undefined",
        "-sqrt(id) AS strong",
    )
    report_df = screen_columns(
        df, "target", ScreeningRules(identifiers=["id"], max_levels=4)
    )
    assert dict(report_df.select("column_name", "verdict").collect()) == {
        "id": "identifier",
        "sparse": "sparse",
        "at_the_limits": "keep",
        "wide": "wide",
        "weak": "weak",
        "undefined": "weak",
        "strong": "keep",
    }
