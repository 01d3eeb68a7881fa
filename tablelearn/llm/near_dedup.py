"""Near-duplicate detection with bottom-k MinHash.

1. Sketch each document once, and collapse documents with identical shingle sets into one representative.
2. Build an inverted index on each sketch's rarest values, using enough of them to share a bucket with every match.
3. Compare each bucket member with the bucket's hubs, which connects n duplicates in about n comparisons.
4. Compare the bucket members that are still in different components, so no bucket is capped and no edge is
   lost. Each document probes whole bundles of candidates (the hosts), so pairs are never materialized as rows.

Candidates are filtered by the union-sketch estimate first, and become edges only by exact Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tablelearn.llm.columns import row_key, text_or_empty
from tablelearn.llm.components import connected_components
from tablelearn.llm.sketches import SKETCH_TYPE, SimilarityConfig
from tablelearn.llm.spans import RaggedArray
from tablelearn.llm.tables import (
    broadcast_if_small,
    join_texts,
    filter_kept_docs,
    materialize,
)
from tablelearn.llm.tasks import make_text_udf

# Approximate maximum number of documents on each side of a task's pairwise comparison.
BLOCK_SIZE = 256

_DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = _DEFAULT_SIMILARITY,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each row of ``docs`` to a connected component of near-duplicate texts.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id), ``kept`` (true for one
    row per component, which has that id) and ``row_key``.

    Null texts and texts without words have no shingles and match nothing. Texts are never truncated, and the
    similarity threshold is inclusive. Null ids sort last. Duplicate rows are all returned and matched like any
    other duplicates. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    sketch_udf = make_text_udf(docs.sparkSession, similarity.sketches, SKETCH_TYPE)
    sketched = texts.select("row_key", sketch_udf("text").alias("made")).select(
        "row_key", "made.*"
    )
    doc_id = col("row_key.doc_id")
    sketches = materialize(
        sketched.withColumn("row", monotonically_increasing_id()), "sketches"
    ).withColumn(
        "node", struct(doc_id.isNull().alias("lacks_id"), doc_id.alias("doc_id"), "row")
    )

    non_empty = sketches.where(col("n_shingles") > 0)
    exact_duplicates = _find_identical_sets(non_empty)
    deduplicated = non_empty.join(
        broadcast_if_small(exact_duplicates.select("row")), "row", "anti"
    )
    postings = _build_inverted_index(deduplicated, similarity)

    def find_edges(candidates: DataFrame) -> DataFrame:
        return _verify_candidates(
            _assign_tiles(candidates, block_size), sketches, texts, similarity
        )

    hub_components = connected_components(
        find_edges(_generate_hub_candidates(postings, similarity, block_size))
    )
    bucket_edges = find_edges(
        _generate_bucket_candidates(
            _find_unresolved_members(postings, hub_components, block_size), similarity
        )
    )
    components = connected_components(bucket_edges.union(hub_components))

    representative = coalesce("component", "original")
    return (
        sketches.join(exact_duplicates, "row", "left")
        .withColumn("original", coalesce("original", "node"))
        .join(components.withColumnRenamed("node", "original"), "original", "left")
        .select(
            doc_id,
            "n_shingles",
            representative["doc_id"].alias("component_id"),
            (representative["row"] == col("row")).alias("kept"),
            "row_key",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = _DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps for each component, with all its columns."""
    return filter_kept_docs(docs, find_near_duplicates(docs, similarity))


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``row`` to its ``original``, the smallest node with the same shingle set."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("node").alias("original"), count("*").alias("n")
    )
    duplicates = sketches.join(
        materialize(groups.where(col("n") > 1), "originals"), "fingerprint"
    )
    return materialize(
        duplicates.where(col("row") != col("original.row")).select("row", "original"),
        "copies",
    )


def _build_inverted_index(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one posting per indexed ``value`` and ``member``, with the ``count`` of sketches containing the value.

    The rarest values are indexed first, so common phrases that would create huge buckets are seldom indexed. A
    value unique to one sketch counts towards the prefix length but needs no bucket.
    """
    sketch_values = sketches.select("row", explode("sketch").alias("value"))
    shared_values = materialize(
        sketch_values.groupBy("value").count().where(col("count") > 1), "shared-values"
    )
    # A document's values are spread across partitions, so map-side aggregation would not reduce the shuffle.
    ranked = (
        sketch_values.join(shared_values, "value")
        .repartition("row")
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("count", "value"))).alias("entries"),
            F.sum(log("count")).alias("commonness"),
        )
    )
    n_unique = least("n_shingles", lit(similarity.sketch_size)) - size("entries")
    n_postings = greatest(
        similarity.n_indexed(col("n_shingles")) - n_unique, lit(0)
    ).cast("int")
    postings = sketches.join(ranked, "row").select(
        "*", posexplode(F.slice("entries", 1, n_postings)).alias("place", "entry")
    )
    previous_values = array(
        *(get("entries", col("place") - lag)["value"] for lag in (1, 2))
    )
    member = struct("row", "n_shingles", "bitmap")
    return materialize(
        postings.select(
            "entry.*",
            member.alias("member"),
            "commonness",
            previous_values.alias("earlier"),
        ),
        "lists",
    )


def _generate_hub_candidates(
    postings: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Pair each member with its bucket's hub: the most typical member, which among duplicates is the least edited.

    That hub may be unrelated to a large cluster in the bucket, so large buckets also get a random hub, which is
    likely to belong to their largest cluster.
    """
    random_hub = min_by(
        "member", when(col("count") > block_size, xxhash64("member.row"))
    )
    hubs = array_compact(array(max_by("member", _hub_sort_key()), random_hub))
    buckets = materialize(
        postings.groupBy("value")
        .agg(count("*").alias("n"), hubs.alias("hubs"))
        .where("n > 1"),
        "hubs",
    )
    member, hub = col("member"), col("hub")
    hub_pairs = (
        postings.join(broadcast_if_small(buckets), "value")
        .withColumn("hub", explode("hubs"))
        .where((member["row"] != hub["row"]) & similarity.may_match(member, hub))
    )
    candidates = (
        _candidate_struct(hub["row"], side["row"], side["row"], is_host=side is hub)
        for side in (member, hub)
    )
    return hub_pairs.select(inline(array(*candidates)))


def _candidate_struct(
    bundle: Column, row: Column, component: Column, is_host: bool
) -> Column:
    """Build a host or probe record for a bundle. Each probe is compared with the hosts from other components."""
    fields = {
        "bundle": bundle,
        "row": row,
        "component": component,
        "hosts": lit(is_host),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _hub_sort_key() -> Column:
    return struct("commonness", "member.row")


def _find_unresolved_members(
    postings: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Return the members of buckets that still span multiple components, each as a ``side`` with its ``bundle``.

    Every unconnected pair has a member outside the bucket's largest component, so only those need to probe. A
    document's bundle is its block in its largest bucket, which it shares with the most similar documents.
    """
    row_components = components.select(
        col("node.row").alias("row"), col("component.row").alias("component")
    )
    members = (
        postings.withColumn("row", col("member.row"))
        .join(broadcast_if_small(row_components), "row", "left")
        .withColumn("component", coalesce("component", "row"))
    )
    bucket_components = members.groupBy("value", "component").agg(
        count("*").alias("size"), F.max(_hub_sort_key()).alias("hub")
    )
    buckets = bucket_components.groupBy("value").agg(
        F.sum("size").alias("size"),
        count("*").alias("n_components"),
        max_by("component", "size").alias("largest"),
        F.max("hub")["row"].alias("hub"),
    )
    unresolved_buckets = materialize(
        buckets.where((col("n_components") > 1) & (col("size") > 2)), "unsettled-lists"
    )
    unresolved_members = members.join(
        broadcast_if_small(unresolved_buckets), "value"
    ).where(col("row") != col("hub"))
    side = struct(
        "member.*",
        "component",
        "earlier",
        (col("component") != col("largest")).alias("visits"),
    )
    n_blocks = ceil(col("size") / block_size).alias("n_blocks")
    block_id = xxhash64("value", pmod(xxhash64("row"), n_blocks))
    bundle = (
        max_by(block_id, struct("size", "value"))
        .over(Window.partitionBy("row"))
        .alias("bundle")
    )
    return materialize(
        unresolved_members.select("value", n_blocks, bundle, side.alias("side")),
        "unsettled-members",
    )


def _generate_bucket_candidates(
    unresolved_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each probe to every bundle that shares a bucket with it and contains a possible match."""
    bundles = unresolved_members.groupBy("value", "n_blocks", "bundle").agg(
        collect_list("side").alias("sides")
    )
    host_blocks = bundles.select(
        "value", pmod("bundle", "n_blocks").alias("block"), "bundle", "sides"
    )
    probe_blocks = (
        unresolved_members.where("side.visits")
        .groupBy("value", "n_blocks", col("bundle").alias("home"))
        .agg(collect_list("side").alias("visitors"))
        .withColumn("block", explode(sequence(lit(0), col("n_blocks") - 1)))
    )

    def has_candidate(probe: Column) -> Column:
        def is_candidate(host: Column) -> Column:
            shares_earlier_bucket = coalesce(
                arrays_overlap(probe["earlier"], host["earlier"]), lit(False)
            )
            needs_comparison = (probe["component"] != host["component"]) & (
                ~host["visits"] | (probe["row"] < host["row"])
            )
            return (
                needs_comparison
                & ~shares_earlier_bucket
                & similarity.may_match(probe, host)
            )

        return exists("sides", is_candidate)

    def to_candidate(side: Column, is_host: bool) -> Column:
        return _candidate_struct(col("bundle"), side["row"], side["component"], is_host)

    probe_candidates = transform(
        F.filter("visitors", has_candidate),
        lambda probe: to_candidate(probe, is_host=False),
    )
    probes = (
        probe_blocks.join(host_blocks, ["value", "block"])
        .where(exists("visitors", has_candidate))
        .groupBy("bundle", "home")
        .agg(array_distinct(flatten(collect_list(probe_candidates))).alias("attendees"))
    )
    hosts = unresolved_members.select(array(to_candidate(col("side"), is_host=True)))
    return probes.select("attendees").union(hosts).select(inline("attendees"))


def _assign_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    """Hash each bundle's probes into tiles and replicate its hosts to every tile. Drop bundles without probes."""
    candidates = materialize(candidates.distinct(), "meetings")
    tile_counts = (
        candidates.where("NOT hosts")
        .groupBy("bundle")
        .agg(ceil(count("*") / block_size).alias("n_tiles"))
    )
    all_tiles = sequence(lit(0), col("n_tiles") - 1)
    probe_tile = array(pmod(xxhash64("row"), "n_tiles"))
    tile = explode(when(col("hosts"), all_tiles).otherwise(probe_tile))
    return materialize(
        candidates.join(materialize(tile_counts, "bundles"), "bundle").withColumn(
            "tile", tile
        ),
        "tiles",
    )


def _verify_candidates(
    tiles: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return enough verified edges to connect all matching pairs of nodes in each tile.

    Full shingle sets are recomputed, but only for the documents that reach this stage.
    """
    candidate_rows = materialize(
        sketches.join(tiles, "row", "semi").select("row_key", "row", "node"), "wanted"
    )
    shingle_udf = make_text_udf(
        sketches.sparkSession,
        lambda batch: similarity.shingle_sets(batch).to_arrow(),
        "array<long>",
    )
    candidate_texts = join_texts(
        texts, candidate_rows, "row_key", "inner"
    ).dropDuplicates(["row"])
    shingle_sets = candidate_texts.select(
        "row", "node", shingle_udf("text").alias("shingles")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile_sets = RaggedArray.from_arrow(tile["shingles"].combine_chunks())
        edges = find_spanning_edges(
            tile_sets,
            tile["hosts"].to_numpy(),
            tile["component"].to_numpy(),
            similarity,
        )
        return pa.table(
            {"a": tile["node"].take(edges[:, 0]), "b": tile["node"].take(edges[:, 1])}
        )

    node_type = sketches.schema["node"].dataType.simpleString()
    return (
        tiles.join(shingle_sets, "row")
        .groupBy("bundle", "tile")
        .applyInArrow(find_tile_edges, f"a {node_type}, b {node_type}")
    )


def find_spanning_edges(
    sets: RaggedArray,
    is_host: np.ndarray,
    components: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return an edge from each probe to one matching host in every component it is not yet connected to."""
    hosts = np.flatnonzero(is_host)
    components = components.copy()
    edges = []
    sketches = similarity.sketch_rows(sets)
    sizes = sets.sizes
    for probe in np.flatnonzero(~is_host):
        probe_set = sets.values[sets.bounds[probe] : sets.bounds[probe + 1]]
        unconnected_hosts = hosts[components[hosts] != components[probe]]
        candidates = unconnected_hosts[
            similarity.sketches_match(
                probe_set, sketches[unconnected_hosts], sizes[unconnected_hosts]
            )
        ]
        for host in candidates[similarity.sets_match(probe_set, sets.take(candidates))]:
            if components[host] != components[probe]:
                components[components == components[host]] = components[probe]
                edges.append((probe, host))
    return np.array(edges, np.int64).reshape(-1, 2)
