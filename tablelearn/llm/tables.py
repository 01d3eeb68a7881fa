"""Helpers for materializing intermediate tables and for joining, sampling and filtering documents."""

import uuid
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tablelearn.execution import get_shared_dir
from tablelearn.functions.draws import SEED
from tablelearn.llm.columns import row_key, unique_column_name

# Row limit for broadcasting a narrow table: roughly 20 to 80 MB as a hash table.
MAX_BROADCAST_ROWS = 300_000

# Maximum Bloom filter size in 64-bit words, roughly 40 MB as a hash table. At the maximum number of keys
# per word, the false positive rate is about 1 in 6.
FILTER_WORDS = 2**20
_KEYS_PER_WORD = 16


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared directory and read it back, so it survives executor loss.

    Unlike a checkpoint, the table is compressed, supports column pruning and can be counted from its footers.
    """
    path = f"{get_shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_texts(
    texts: DataFrame, lookup: DataFrame, key: str, how: Literal["inner", "semi", "anti"]
) -> DataFrame:
    """Join wide rows to a narrow, materialized lookup table, picking the cheapest strategy for its row count.

    A small table is broadcast. Up to about 50 times that limit, a Bloom filter is broadcast instead, and only
    the rows that pass it are shuffled. Larger tables use a full shuffle join. All strategies give the same result.
    """
    n_keys = lookup.count()
    if n_keys <= MAX_BROADCAST_ROWS:
        return texts.join(broadcast(lookup), key, how)
    if n_keys > _KEYS_PER_WORD * FILTER_WORDS:
        return texts.join(lookup, key, how)
    candidates, unmatched = _split_by_bloom_filter(texts, lookup, key)
    joined = candidates.join(lookup, key, how)
    return joined.unionByName(unmatched) if how == "anti" else joined


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys`` and definite non-matches. Each key sets 3 bits of one word."""
    key_hash = xxhash64(key)
    index_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    bloom_filter = materialize(
        keys.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col)),
        "filter",
    )

    probed = df.join(broadcast(bloom_filter), word_index == col(index_col), "left")
    may_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(may_match).drop(index_col, bits_col), probed.where(
        ~may_match
    ).drop(index_col, bits_col)


def sample_n_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Return a uniform random sample of about ``n_rows`` rows, or all rows if ``df`` has at most that many."""
    return df.sample(min(1.0, n_rows / max(df.count(), 1)), SEED)


def filter_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept``, with all columns preserved and duplicate rows removed.

    ``decisions`` has one row per row of ``docs``, identified by ``row_key``. Only rejected or duplicated keys
    are joined, so most texts avoid a shuffle unless there are many millions of such keys.
    """
    key = unique_column_name(docs, "row_key")
    per_key = decisions.groupBy(col("row_key").alias(key)).agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    rejected_or_duplicated = materialize(
        per_key.where(~col("kept") | (col("n") > 1)), "exceptions"
    )

    keyed_docs = docs.withColumn(key, row_key())
    kept_docs = join_texts(keyed_docs, rejected_or_duplicated.select(key), key, "anti")
    duplicate_keys = rejected_or_duplicated.where("kept").select(key)
    if not duplicate_keys.isEmpty():
        kept_docs = kept_docs.unionByName(
            join_texts(keyed_docs, duplicate_keys, key, "semi").dropDuplicates([key])
        )
    return kept_docs.drop(key)
