"""Resample sources to target weights using Pareto order sampling.

If a source's target is 2.4 times its size, every document gets two guaranteed copies and the remaining 0.4 is
sampled without replacement. Each document has an inclusion probability proportional to its importance and is
ranked by its random odds divided by its inclusion odds; the lowest ranks are selected. The sample size is fixed
in words, the same unit as the targets, which avoids the size variance of Bernoulli sampling. If a long document
would substantially overshoot the target, the next-ranked documents that fit are selected instead.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sort_array,
    struct,
    try_divide,
    when,
)

from tablelearn.functions.draws import SEED
from tablelearn.llm.columns import text_or_empty, hash_to_uniform, split_words
from tablelearn.llm.tables import broadcast_if_small, materialize
from tablelearn.operators.ordering import top_n_rows, running_totals

# Number of documents, starting at the cutoff, considered for filling the rest of a sample's word budget.
_N_CUTOFF_CANDIDATES = 32


@dataclass(frozen=True)
class MixConfig:
    """Target weights and sampling settings for a source mix.

    ``weights`` maps source names to weights; unlisted sources get 0. If it is a sequence, weights are assigned
    round-robin to the sources in code point order, nulls last. A budget of ``total`` times the corpus word count
    is split by weight. Each target is capped at ``max_copies`` times the source size and the excess is redistributed.

    ``importance`` maps a document's word count to a positive sampling weight. The default slightly favours full
    articles over fragments; a constant samples uniformly within each source.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_copies: int = 3
    importance: Callable[[Column], Column] = log1p
    seed: int = SEED

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.total < 0 or self.max_copies < 1:
            raise ValueError(
                f"A mix needs weights and a total of 0 or more, and at least one copy: {self}"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target`` and ``copies`` for each row.

    Each source's sampled word count is within half a document of its target, and usually much closer. Random
    draws depend only on the seed, id and text, so results are deterministic regardless of row order.

    Null is treated as a regular source, and rows with a null id are sampled by their text. Null and empty texts
    have size 0 and get no copies; long texts are not truncated. Duplicate rows each count but share a rank, so
    they are selected or dropped together as one document. Other columns are ignored; empty input yields empty output.
    """
    doc_sizes = materialize(docs.select("doc_id", *_sampling_columns(config)), "sizes")
    return _with_copies(
        doc_sizes, _build_source_plans(doc_sizes, config), config
    ).select(
        "doc_id",
        col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, by the copy count that ``plan_mix`` assigns it.

    Copy counts are derived from a few cutoff ranks per source, which avoids joining the text by id.
    """
    plans = _build_source_plans(
        materialize(docs.select(*_sampling_columns(config)), "sizes"), config
    )
    with_copies = _with_copies(
        docs.select(struct("*").alias("row"), *_sampling_columns(config)), plans, config
    )
    return with_copies.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _sampling_columns(config: MixConfig) -> list[Column]:
    # Wrap the source in a struct to get a null-safe join key that sorts nulls last.
    source_name = col("source").cast("string")
    return [
        struct(source_name.isNull().alias("is_null"), source_name.alias("name")).alias(
            "source"
        ),
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
        hash_to_uniform(lit(config.seed), col("doc_id"), text_or_empty()).alias("draw"),
    ]


def _build_source_plans(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, guaranteed copy count (``whole``) and sample cutoff."""
    size = col("size")
    # Sum as decimal so the result does not depend on aggregation order.
    importance = F.sum(
        when(size > 0, size * config.importance(size)).cast("decimal(28, 6)")
    ).cast("double")
    sources = doc_sizes.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        F.max(size).alias("longest"),
        importance.alias("importance"),
    )
    targets = materialize(
        _with_targets(_with_weights(sources, config), config), "targets"
    )

    ranks = (
        doc_sizes.where(size > 0)
        .join(broadcast_if_small(targets), "source")
        .where(col("remainder") > 0)
        .groupBy("source", "remainder", "longest", _sampling_rank(config).alias("rank"))
        .agg(F.sum(size).alias("size"))
    )
    return materialize(
        targets.join(_compute_sample_cutoffs(ranks), "source", "left"), "source-plans"
    )


def _compute_sample_cutoffs(ranks: DataFrame) -> DataFrame:
    """Compute each source's sample, defined as all ranks below ``cutoff`` plus those in ``last_ranks``.

    The cutoff document is the first to reach the sample's word budget. It is included unless greedily filling
    the remaining budget with the next-ranked documents gets closer to the target.
    """
    rank, size = col("rank"), col("size")
    remaining_words = col("remainder") - (col("size_so_far") - size)
    ranked = running_totals(ranks, ["size"], [rank], by=["source"]).withColumn(
        "gap", remaining_words
    )
    # All candidates fall within this range, so the other tasks of a large source have no rows to shuffle.
    near_cutoff = ranked.where(
        col("gap").between(-_N_CUTOFF_CANDIDATES * col("longest"), size)
    )
    candidates = top_n_rows(near_cutoff, _N_CUTOFF_CANDIDATES, [rank], by=["source"])
    candidate_lists = candidates.groupBy("source").agg(
        sort_array(collect_list(struct(rank, size, "gap"))).alias("queue")
    )

    def make_state(gap: Column, selected_ranks: Column) -> Column:
        return struct(gap.alias("gap"), selected_ranks.alias("taken"))

    def add_if_fits(acc: Column, candidate: Column) -> Column:
        updated = make_state(
            acc["gap"] - candidate["size"],
            array_append(acc["taken"], candidate["rank"]),
        )
        return when(candidate["size"] <= acc["gap"], updated).otherwise(acc)

    cutoff_doc = col("queue")[0]
    final_state = col("filled")
    initial_state = make_state(cutoff_doc["gap"], array().cast("array<double>"))
    overshoot = cutoff_doc["size"] - cutoff_doc["gap"]
    last_ranks = when(
        overshoot <= final_state["gap"], array(cutoff_doc["rank"])
    ).otherwise(final_state["taken"])
    return candidate_lists.withColumn(
        "filled", aggregate("queue", initial_state, add_if_fits)
    ).select(
        "source", cutoff_doc["rank"].alias("cutoff"), last_ranks.alias("last_ranks")
    )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_cases = (
            when(col("source.name").eqNullSafe(name), float(value))
            for name, value in config.weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    numbered = running_totals(
        sources.withColumn("sources", lit(1)), ["sources"], [col("source")]
    )
    weight_index = ((col("sources_so_far") - 1) % len(config.weights)).cast("int")
    return numbered.select(
        *sources.columns,
        lit(list(map(float, config.weights)))[weight_index].alias("weight"),
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate targets by water-filling: every source gets the same words per unit of weight, up to its cap.

    Sources reach their caps in order of size / weight. For each source, assuming that all earlier ones are capped
    gives a candidate fill level for the rest. The actual level is the maximum of these candidates.
    """
    size = col("source_size")
    weight = col("weight")
    target = col("target")
    with_caps = sources.withColumn(
        "cap", when(weight > 0, config.max_copies * size).otherwise(0)
    )
    sort_keys = [try_divide(size, weight), col("source")]
    remaining_words = config.total * col("source_size_total") - (
        col("cap_so_far") - col("cap")
    )
    remaining_weight = col("weight_total") - col("weight_so_far") + weight
    with_totals = materialize(
        running_totals(with_caps, ["source_size", "cap", "weight"], sort_keys),
        "sources",
    )
    [fill_level] = (
        with_totals.where(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()
    )
    return (
        with_totals.select(
            *sources.columns,
            least(col("cap"), weight * (fill_level or 0.0)).alias("target"),
        )
        .withColumn("whole", floor(target / greatest(size, lit(1))))
        .withColumn("remainder", target - col("whole") * size)
    )


def _sampling_rank(config: MixConfig) -> Column:
    """Return the Pareto rank: random odds / inclusion odds. Probabilities >= 1 give ranks <= 0, which sort first."""
    draw = col("draw")
    probability = try_divide(
        col("remainder") * config.importance(col("size")), col("importance")
    )
    return try_divide(draw / (1 - draw) * (1 - probability), probability)


def _with_copies(
    doc_sizes: DataFrame, plans: DataFrame, config: MixConfig
) -> DataFrame:
    is_sampled = (_sampling_rank(config) < col("cutoff")) | array_contains(
        "last_ranks", _sampling_rank(config)
    )
    copies = col("whole") + when(is_sampled, 1).otherwise(0)
    joined = doc_sizes.join(broadcast_if_small(plans), "source")
    return joined.withColumn("copies", when(col("size") > 0, copies).otherwise(0))
