import math

import pytest

from tablelearn.operators import cleaning
from tests.support import assert_rows, values


@pytest.fixture(scope="module")
def records(table):
    rows = [
        (1, "?", 0.0, [1]),
        (2, "a?", math.nan, []),
        (3, None, 2.0, None),
        (4, "", -0.0, [4]),
        (5, "b", None, [5]),
    ]
    return table("id int, z string, x double, other array<int>", rows)


def test_assigned_column_names_are_sanitized_and_work_downstream(records):
    renamed_df = cleaning.assign_column_names(
        records, ["row no", "jet 1 b-tag", "m.x", "other"]
    )
    assert renamed_df.columns == ["row_no", "jet_1_b-tag", "m.x", "other"]
    assert values(
        cleaning.drop_incomplete(cleaning.nullify_sentinels(renamed_df)), "row_no"
    ) == [4]


def test_nullify_sentinels_replaces_only_exact_matches(records):
    nullified_df = cleaning.nullify_sentinels(records)
    assert values(nullified_df, "z") == [None, "a?", None, "", "b"]
    assert_rows(nullified_df.drop("z"), records.drop("z").collect())
    assert values(cleaning.nullify_sentinels(records, ["", "b"]), "z") == [
        "?",
        "a?",
        None,
        None,
        None,
    ]


def test_drop_incomplete_checks_only_specified_columns(records):
    assert values(cleaning.drop_incomplete(records, ["x"]), "id") == [1, 3, 4]
    assert values(cleaning.drop_incomplete(records, ["z"]), "id") == [2, 4, 5]


def test_equality_and_inequality_filters_exclude_null_and_nan(records):
    assert values(cleaning.filter_rows(records, "x", 0), "id") == [1, 4]
    assert values(cleaning.filter_rows(records, "x", 0, equal=False), "id") == [3]


def test_select_numeric_reflects_column_casts(records):
    assert cleaning.select_numeric(records).columns == ["id", "x"]
    assert cleaning.select_numeric(
        cleaning.cast_columns(records, {"id": "string"})
    ).columns == ["x"]


def test_renaming_allows_swaps_and_rejects_duplicate_names(records):
    assert cleaning.rename_columns(records, {"z": "x", "x": "z"}).columns == [
        "id",
        "x",
        "z",
        "other",
    ]
    with pytest.raises(ValueError, match="repeat"):
        cleaning.rename_columns(records, {"z": "x"})
    with pytest.raises(ValueError, match="distinct"):
        cleaning.assign_column_names(records, ["a b", "a_b", "c", "d"])


@pytest.mark.parametrize(
    "operator",
    [
        cleaning.drop_columns,
        cleaning.rename_columns,
        cleaning.cast_columns,
        cleaning.drop_incomplete,
    ],
)
def test_rejects_unknown_column(records, operator):
    with pytest.raises(ValueError, match="Unknown columns .'idd'."):
        operator(records, {"idd": "string"})
