"""Pack tokenized documents into training sequences with best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of its squared chunk
lengths). Chunks are placed longest first, each in the feasible sequence that is left with the smallest weighted
norm of remaining capacity. When two limits are tight at once, that heuristic fills one and wastes the other, so
a second one is also tried, which maximizes the weighted dot product of remaining capacity and demand.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablelearn.execution import ship_library
from tablelearn.llm.columns import unique_column_name, text_or_empty
from tablelearn.llm.spans import sizes_to_bounds, ragged_arange
from tablelearn.llm.tables import materialize
from tablelearn.llm.tasks import make_text_udf
from tablelearn.llm.tokenization import broadcast_tokenizer, worker_tokenizer

SHARD_SIZE = 8192

_ID_BYTES = 4


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. Unset limits are derived from ``tokens``."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError(f"Capacities must be positive: {self}")

    @property
    def limits(self) -> tuple[int, int, int]:
        documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_into_chunks(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: SequenceCapacity
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split only documents too long for one sequence.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's last chunk can be shorter than the maximum.

    Null or empty text produces just the EOS token. Null ids pass through, and duplicate rows each produce their
    own chunks. Other columns are ignored, and empty input produces an empty result.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    max_length = capacity.longest_piece

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = worker_tokenizer(tokenizer_broadcast.value).encode(texts)
        ids = np.insert(encoded.values, encoded.bounds[1:], eos_id)
        sizes = encoded.sizes + 1
        n_chunks = -(-sizes // max_length)
        starts = np.repeat(
            sizes_to_bounds(sizes)[:-1], n_chunks
        ) + max_length * ragged_arange(n_chunks)
        offsets = (_ID_BYTES * np.append(starts, len(ids))).astype(np.int32)
        chunks = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )
        return pa.ListArray.from_arrays(
            sizes_to_bounds(n_chunks).astype(np.int32), chunks
        )

    chunks = make_text_udf(docs.sparkSession, tokenize_and_split, "array<binary>")(
        text_or_empty()
    )
    return docs.select("doc_id", posexplode_outer(chunks).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_chunks(
    chunks: DataFrame, capacity: SequenceCapacity, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Assign each chunk of ``length`` tokens a ``sequence_id`` and an ``offset``, leaving no gaps from offset 0.

    Chunks are randomly partitioned into shards of about ``shard_size``, regardless of id or source. Each shard
    therefore has the corpus's length distribution and is packed independently, wasting about half a sequence.

    Chunks of equal length are placed in stored order, and duplicate rows are all placed. Raises ``ValueError``
    if a length is null, below 1 or too large for a sequence. Existing output columns are overwritten, other
    columns pass through, and empty input produces an empty result.
    """
    chunks = chunks.drop("sequence_id", "offset")
    schema = chunks.schema.toNullable().add("sequence_id", "long").add("offset", "long")
    return _pack_shards(chunks, capacity, shard_size, lambda packed: packed, schema)


def pack_sequences(
    chunks: DataFrame, capacity: SequenceCapacity, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Pack the output of ``tokenize_into_chunks`` like ``pack_chunks``, returning one row per training sequence.

    ``ids`` holds the sequence's tokens as little-endian uint32, without padding. ``doc_ids`` and ``lengths``
    list its chunks in order, as needed to build an attention mask. Each sequence is assembled in the task that
    packed it, so the tokens are still shuffled only once.

    Null ids are preserved, and duplicate rows are all placed. Other columns are ignored, and empty input
    produces an empty result.
    """

    def assemble_sequences(packed: pa.Table) -> pa.Table:
        packed = packed.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence_starts = np.flatnonzero(packed["offset"].to_numpy() == 0)
        bounds = np.append(sequence_starts, len(packed)).astype(np.int32)
        ids, doc_ids, lengths = (
            pa.ListArray.from_arrays(bounds, packed[name].combine_chunks())
            for name in column_types
        )
        columns = [
            packed["sequence_id"].take(sequence_starts),
            pc.binary_join(ids, b""),
            doc_ids,
            lengths,
        ]
        return pa.table(columns, ["sequence_id", "ids", "doc_ids", "lengths"])

    column_types = {"ids": "binary", "doc_id": "long", "length": "long"}
    typed_chunks = chunks.select(
        *(col(name).cast(dtype) for name, dtype in column_types.items())
    )
    schema = "sequence_id long, ids binary, doc_ids array<long>, lengths array<long>"
    return _pack_shards(typed_chunks, capacity, shard_size, assemble_sequences, schema)


def _pack_shards(
    chunks: DataFrame,
    capacity: SequenceCapacity,
    shard_size: int,
    postprocess: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` within each shard, then apply ``postprocess`` to the packed shard."""
    ship_library(chunks.sparkSession)
    row_col = unique_column_name(chunks, "row")
    shard_col = unique_column_name(chunks, "shard")
    numbered = materialize(
        chunks.withColumn(row_col, monotonically_increasing_id()), "pieces"
    )
    has_valid_length = col("length").between(1, capacity.longest_piece)
    n_chunks, n_valid = numbered.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces lack a length from 1 to {capacity.longest_piece}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), (row_col, "ascending")])
        first_chunks, offsets = pack_best_fit(
            shard["length"].to_numpy().astype(np.int64), capacity
        )
        packed = shard.append_column(
            "sequence_id", shard[row_col].take(first_chunks)
        ).append_column("offset", [offsets])
        return postprocess(packed.drop_columns([row_col, shard_col]))

    sharded = numbered.withColumn(
        shard_col,
        pmod(xxhash64(row_col), lit(max(1, math.ceil(n_chunks / shard_size)))),
    )
    return sharded.groupBy(shard_col).applyInArrow(pack_shard, schema)


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order. For each, return the index of its sequence's first chunk and its own offset."""
    limits = np.array(capacity.limits, np.int64)
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2])
    # Weight each limit by the number of sequences it alone would require, so the tightest one dominates.
    min_sequences = demands.sum(axis=1) / limits
    weights = min_sequences**4 / limits.astype(float) ** 2

    def residual_norm(remaining: np.ndarray, demand: np.ndarray) -> np.ndarray:
        return weights @ np.square(remaining - demand[:, None], dtype=float)

    packings = [_place_chunks(demands, limits, residual_norm, n_open=0)]
    if np.sort(min_sequences)[-2] > 0.75 * min_sequences.max():
        packings.append(
            _place_chunks(
                demands,
                limits,
                lambda remaining, demand: -(weights * demand) @ remaining,
                int(min_sequences.max()),
            )
        )
    return min(packings, key=lambda packing: len(np.unique(packing[0])))


def _place_chunks(
    demands: np.ndarray,
    limits: np.ndarray,
    cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_open: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Place chunks greedily, starting with ``n_open`` empty sequences and opening another only when none fits."""
    n_chunks = demands.shape[1]
    remaining = np.repeat(limits[:, None], n_chunks, axis=1)
    first_chunk_by_sequence = {}
    first_chunks, offsets = np.zeros((2, n_chunks), np.int64)
    for chunk, demand in enumerate(demands.T):
        feasible = np.flatnonzero(
            (remaining[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        chosen = (
            feasible[np.argmin(cost_fn(remaining[:, feasible], demand))]
            if len(feasible)
            else n_open
        )
        n_open = max(n_open, chosen + 1)
        first_chunks[chunk], offsets[chunk] = (
            first_chunk_by_sequence.setdefault(chosen, chunk),
            limits[0] - remaining[0, chosen],
        )
        remaining[:, chosen] -= demand
    return first_chunks, offsets
