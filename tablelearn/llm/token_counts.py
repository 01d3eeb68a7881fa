"""Exact token counting with a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back to a
per-worker cache and then to the tokenizer. Texts are never exploded into pre-token rows for a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tablelearn.llm.columns import text_or_empty
from tablelearn.llm.hash_table import NOT_FOUND, HashTable
from tablelearn.llm.spans import RaggedArray
from tablelearn.llm.tables import sample_n_rows
from tablelearn.llm.tasks import map_texts, make_text_udf
from tablelearn.llm.tokenization import broadcast_tokenizer, worker_tokenizer

_SAMPLE_TASKS = 8
_SAMPLE_SLICE_BYTES = 2**22
_PRETOKEN_COUNTS_SCHEMA = pa.schema(
    [("hash", pa.int64()), ("n_tokens", pa.int64()), ("count", pa.int64())]
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 2**16,
    sample_size: int = 5_000,
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each ``text``, without truncating or adding special tokens.

    The lookup table holds the ``table_size`` most frequent pre-tokens in about ``sample_size`` random texts. Both
    parameters affect only performance: every pre-token of every text is counted.

    Null and empty texts have 0 tokens. A special token's string counts as that token with a JSON tokenizer and
    as plain text with a SentencePiece model. Rows are counted independently, so duplicates are preserved and empty
    input gives empty output. An existing ``n_tokens`` column is replaced; all others pass through, including nulls.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)
    sample = sample_n_rows(docs.select(text_or_empty().alias("text")), sample_size)
    count_table = spark.sparkContext.broadcast(
        build_token_count_table(sample, definition, table_size)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        tokenizer = worker_tokenizer(definition.value)
        pretokens = tokenizer.split(texts)
        hashes = pretokens.hashes()
        n_tokens = count_table.value.get(hashes)
        misses = np.flatnonzero(n_tokens == NOT_FOUND)
        _, n_tokens[misses] = tokenizer.look_up(pretokens, hashes[misses], misses)
        return pa.array(RaggedArray(n_tokens, pretokens.bounds).sums(np.int64))

    return docs.withColumn(
        "n_tokens", make_text_udf(spark, count_batch, "long")(text_or_empty())
    )


def build_token_count_table(
    sample: DataFrame, definition: Broadcast[str | bytes], size: int
) -> HashTable:
    """Build a token count table for the sample's top ``size`` pre-tokens by merging per-partition top-k lists."""

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition.value)
        top_k = _PRETOKEN_COUNTS_SCHEMA.empty_table()
        for batch in batches:
            pretokens = tokenizer.split(batch["text"])
            hashes, first_indices, counts = np.unique(
                pretokens.hashes(), return_index=True, return_counts=True
            )
            repeated = counts > 1
            _, n_tokens = tokenizer.look_up(
                pretokens, hashes[repeated], first_indices[repeated]
            )
            stats = pa.table(
                [hashes[repeated].view(np.int64), n_tokens, counts[repeated]],
                schema=_PRETOKEN_COUNTS_SCHEMA,
            )
            top_k = _top_pretokens(pa.concat_tables([top_k, stats]), size)
        return top_k.to_batches()

    schema = "hash long, n_tokens long, count long"
    partial_counts = map_texts(
        sample.repartition(_SAMPLE_TASKS), count_pretokens, schema, _SAMPLE_SLICE_BYTES
    )
    merged = _top_pretokens(partial_counts.toArrow(), size)
    return HashTable.of(
        merged["hash"].to_numpy().view(np.uint64),
        merged["n_tokens"].to_numpy().astype(np.int32),
    )


def _top_pretokens(partial_counts: pa.Table, size: int) -> pa.Table:
    totals = partial_counts.group_by(["hash", "n_tokens"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return (
        totals.rename_columns(_PRETOKEN_COUNTS_SCHEMA.names)
        .sort_by([("count", "descending")])
        .slice(0, size)
    )
