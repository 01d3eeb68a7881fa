from collections import Counter

import pytest

from tablelearn.llm import tables
from tablelearn.llm.tables import join_texts, materialize
from tests.support import get_query_plan, values


@pytest.fixture(scope="module")
def rows(spark):
    """Return two rows per key (0 to 1,999 and null), with column names that clash with the Bloom filter's."""
    return spark.range(4_002).selectExpr(
        "nullif(id % 2001, 2000) AS key", "'mine' AS word", "'mine' AS bits"
    )


@pytest.fixture(scope="module")
def tenths(spark):
    return materialize(
        spark.range(0, 2_001, 10).selectExpr("nullif(id, 2000) AS key"), "keys"
    )


@pytest.mark.parametrize(
    "max_rows, n_words, is_filtered",
    [(1_000, 16, False), (0, 16, True), (0, 1, False)],
    ids=["broadcast", "filtered", "shuffled"],
)
def test_all_join_strategies_return_same_rows(
    rows, tenths, monkeypatch, max_rows, n_words, is_filtered
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(tables, "FILTER_WORDS", n_words)
    matched_counts = Counter(2 * [*range(0, 2_000, 10)])
    expected = {
        "inner": matched_counts,
        "semi": matched_counts,
        "anti": Counter(values(rows, "key")) - matched_counts,
    }
    for how, key_counts in expected.items():
        joined_df = join_texts(rows, tenths, "key", how)
        assert ("shiftleft" in get_query_plan(joined_df)) == is_filtered
        assert (
            joined_df.columns == rows.columns
            and Counter(values(joined_df, "key")) == key_counts
        )


def test_bloom_filter_at_capacity_prunes_most_rows_before_shuffle(
    rows, tenths, monkeypatch
):
    monkeypatch.setattr(tables, "FILTER_WORDS", 13)
    _, pruned_df = tables._split_by_bloom_filter(rows, tenths, "key")
    assert (
        pruned_df.count() > 0.75 * 3_600
        and "Exchange hashpartitioning" not in get_query_plan(pruned_df)
    )
