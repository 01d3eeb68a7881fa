"""Sort-based exact deduplication using only built-in Spark functions.

Normalised texts are range-partitioned on sampled boundaries and sorted within each partition. Each text is
compared in full with the previous one, so identical texts form a run, of which the first row is kept.

A boundary can fall inside a duplicate group, which avoids skew by spreading a large group across tasks in
proportion to its size. The few runs that touch a boundary are merged afterwards, again by full-text comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    lit,
    lpad,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tablelearn.functions.draws import SEED
from tablelearn.llm.columns import WHITESPACE, row_key, text_or_empty, remove_chars
from tablelearn.llm.tables import filter_kept_docs, materialize

NormaliseFn = Callable[[Column], Column]
PreferenceFn = Callable[[Column], Column]

# Spark cannot split a range later, so large tables use more ranges than the configured shuffle partition count.
_ROWS_PER_RANGE = 200_000
_MAX_RANGES = 100_000

_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 1_000_000

# Range keys are fixed-width regardless of text length: content prefix, content digest and row key hash.
_PREFIX_BYTES = 16
_CONTENT_BYTES = _PREFIX_BYTES + 32
_KEY_BYTES = _CONTENT_BYTES + 8


def without_white_space(text: Column) -> Column:
    return remove_chars(text, WHITESPACE)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: NormaliseFn = without_white_space,
    prefer: PreferenceFn | None = None,
) -> DataFrame:
    """Assign each row of ``docs`` to a group of rows whose texts are identical after ``normalise``.

    Returns ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``, ``kept``, ``digest`` (the SHA-256
    of the normalised text) and ``row_key``. Each group keeps the row with the highest ``prefer(text)``, if
    provided, breaking ties by smallest id.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids sort last.
    Duplicate rows are all counted and returned, but only one is marked ``kept``. Other columns are ignored, and
    empty input produces an empty result.
    """
    runs = materialize(
        _find_duplicate_runs(
            docs.select("doc_id", text_or_empty().alias("text")), normalise, prefer
        ),
        "runs",
    )

    # Only runs at a range's two boundaries can span ranges, so this has at most two rows per range.
    content_window = Window.partitionBy("edge_content")
    boundary_runs = runs.where(col("edge_content").isNotNull()).select(
        "range",
        "run",
        F.min("leader").over(content_window).alias("group_leader"),
        F.sum("run_size").over(content_window).alias("group_size"),
    )
    canonical_row = coalesce("group_leader", "leader")
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").select(
        col("row_key.doc_id"),
        canonical_row["doc_id"].alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("starts_run") & (canonical_row["range"] == col("range"))).alias("kept"),
        "digest",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: NormaliseFn = without_white_space,
    prefer: PreferenceFn | None = None,
) -> DataFrame:
    """Keep one row per duplicate group, as selected by ``find_exact_duplicates``, preserving all columns."""
    return filter_kept_docs(docs, find_exact_duplicates(docs, normalise, prefer))


def _find_duplicate_runs(
    docs: DataFrame, normalise: NormaliseFn, prefer: PreferenceFn | None
) -> DataFrame:
    """Annotate each row with its range and the id, size and canonical row (``leader``) of its run in that range."""

    def build_range_keys(df: DataFrame) -> DataFrame:
        text = col("text")
        preference_key = -prefer(text) if prefer else lit(0)
        row_key_hash = unhex(lpad(F.hex(xxhash64("row_key")), 16, "0"))
        prefix = rpad(substring("content", 1, _PREFIX_BYTES), _PREFIX_BYTES, lit(b"\0"))
        content = normalise(text).cast("binary")
        return (
            df.select(
                row_key().alias("row_key"),
                preference_key.alias("demerit"),
                content.alias("content"),
            )
            .withColumn("digest", unhex(sha2("content", 256)))
            .withColumn("key", concat(prefix, "digest", row_key_hash))
        )

    n_rows = docs.count()
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(max(n_partitions, n_rows // _ROWS_PER_RANGE), _MAX_RANGES)
    n_samples = min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES, n_rows)
    sample = build_range_keys(docs.sample(n_samples / max(n_rows, 1), SEED)).select(
        "key"
    )
    keys = sorted(sample.toArrow()["key"].to_pylist())
    boundaries = sorted(
        {keys[len(keys) * n // n_ranges] for n in range(1, n_ranges)} if keys else ()
    )

    doc_id = col("row_key.doc_id")
    content = col("content")
    rank = struct(
        "demerit", doc_id.isNull().alias("lacks_id"), doc_id.alias("doc_id"), "range"
    )
    sort_window = Window.partitionBy("range").orderBy(content, "rank")
    flagged_df = (
        _partition_by_range(build_range_keys(docs), boundaries)
        .withColumn("rank", rank)
        .select(
            "*",
            (~content.eqNullSafe(lag(content).over(sort_window))).alias("starts_run"),
            row_number().over(sort_window).alias("place"),
        )
        .withColumn("edge_content", when(col("starts_run") & col("on_edge"), content))
    )
    cum_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run_window = Window.partitionBy("range", "run")
    return flagged_df.withColumn("run", count_if("starts_run").over(cum_window)).select(
        *("row_key", "digest", "range", "run", "starts_run", "edge_content"),
        F.min("rank").over(run_window).alias("leader"),
        count("*").over(run_window).alias("run_size"),
    )


def _partition_by_range(keyed_df: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Repartition rows by ``range``, setting ``on_edge`` on those whose content matches a range boundary."""
    packed = lit(b"".join(boundaries))

    def get_boundary(index: Column, width: int) -> Column:
        """Return the first ``width`` bytes of the boundary at a 1-based index, or null if out of bounds."""
        return when(
            index.between(1, len(boundaries)),
            substring(packed, (index - 1) * _KEY_BYTES + 1, width),
        )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get_boundary(index + step, _KEY_BYTES) <= col("key"), index + step
        ).otherwise(index)

    step_sizes = lit(
        [2**power for power in range(len(boundaries).bit_length(), -1, -1)]
    )
    range_bounds = (
        get_boundary(col("range") + offset, _CONTENT_BYTES) for offset in (0, 1)
    )
    return (
        keyed_df.withColumn("range", aggregate(step_sizes, lit(0), binary_search_step))
        .withColumn("on_edge", substring("key", 1, _CONTENT_BYTES).isin(*range_bounds))
        .drop("key")
        .repartitionById(len(boundaries) + 1, "range")
    )
