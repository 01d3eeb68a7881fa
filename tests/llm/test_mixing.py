from collections import Counter

import pytest
from pyspark.sql.functions import avg

from tablelearn.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, words
from tests.support import assert_rows, values

MIX = MixConfig(weights=(1, 2, 3))


def reference_targets(sizes):
    """Compute target sizes by repeatedly capping sources at 3x their size and redistributing the excess."""
    sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {name: 1 + i % 3 for i, name in enumerate(sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if weight * scale > 3 * sizes[name]
        ]
        if not over_cap:
            return capped | {name: weight * scale for name, weight in weights.items()}
        capped |= {name: 3 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def totals(rows, value_fn):
    sums = Counter()
    for row in rows:
        sums[row.source] += value_fn(row)
    return sums


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "array('hot', 'Z', '\U0001f697', '？', NULL, '', 'tiny')[int(log2(2000 / (id + 16)) + 0.02)]"
    return spark.range(2_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 40)) AS text", f"{source_expr} AS source"
    )


@pytest.mark.usefixtures("many_tasks")
def test_sources_are_within_half_a_document_of_target_regardless_of_partitioning(docs):
    rows = plan_mix(docs, MIX).collect()
    sizes = totals(rows, lambda row: row.size)
    sampled_sizes = totals(rows, lambda row: row.size * row.copies)
    targets = reference_targets(sizes)
    assert (
        len(targets) == 7
        and 1 < sum(targets[name] == 3 * sizes[name] for name in sizes) < 6
    )
    for row in rows:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 39 / 2
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    assert_rows(plan_mix(docs.repartition(5), MIX), rows)


def test_documents_are_sampled_in_proportion_to_importance(spark):
    docs = spark.range(8_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'w', 'w w w') AS text", "id < 6000 AS source"
    )
    config = MixConfig({"true": 1}, total=6_000 / 16_000, importance=lambda size: size)
    avg_copies_df = plan_mix(docs, config).groupBy("source", "size").agg(avg("copies"))
    assert_rows(
        avg_copies_df,
        [("true", 1, 0.2), ("true", 3, 0.6), ("false", 1, 0.0), ("false", 3, 0.0)],
        tolerance=0.025,
    )


@pytest.mark.parametrize("n_words, takes_the_long_one", [(30, False), (1_030, True)])
def test_small_source_with_long_document_meets_target(
    spark, n_words, takes_the_long_one
):
    """Each source has one 1,000-word document and twenty 2-word documents."""
    text_expr = "repeat('w ', if(id < 12, 1000, 2)) AS text"
    docs = spark.range(12 * 21).selectExpr(
        "id AS doc_id", text_expr, "id % 12 AS source"
    )
    rows = plan_mix(docs, MixConfig([1], total=n_words / 1_040)).collect()
    assert list(
        totals(rows, lambda row: row.size * row.copies).values()
    ) == pytest.approx(12 * [n_words], abs=2)
    assert {row.copies for row in rows if row.size == 1_000} == {
        int(takes_the_long_one)
    }


def test_edge_case_rows_match_planned_copy_counts(odd_docs):
    planned = plan_mix(odd_docs, MIX).collect()
    assert sorted(row.size for row in planned) == sorted(
        len(words(text)) for _, text, *_ in EDGE_CASE_ROWS
    )
    targets = reference_targets(totals(planned, lambda row: row.size))
    assert {row.source: row.target for row in planned} == pytest.approx(targets)

    mixed_df = mix_sources(odd_docs, MIX)
    assert mixed_df.columns == odd_docs.columns and set(values(mixed_df, "copies")) == {
        "mine"
    }
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        row.doc_id for row in planned for _ in range(row.copies)
    )


def test_input_without_rows_or_words_returns_empty_result(no_docs, odd_docs):
    assert plan_mix(no_docs, MIX).isEmpty()
    assert mix_sources(odd_docs.where("doc_id IN (1, 2, 3)"), MIX).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixConfig({"a": -1})
