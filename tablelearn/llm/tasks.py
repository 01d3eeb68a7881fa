"""Helpers for running vectorized text functions in Spark tasks with bounded memory.

Invalid UTF-8 bytes are converted to replacement characters before the functions are called.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tablelearn.execution import ship_library

# A slice's intermediate arrays are roughly 20 times its size, and processing is fastest when they fit in CPU cache.
SLICE_BYTES = 2**19

# The JVM and Python hold several off-heap copies of each batch. Spark's default is 64 MB.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4_000_000


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of whole texts and returns one result per text."""
    _prepare_session(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[rows]) for rows in iter_slices(texts, slice_bytes)]
            )
        _release_memory()

    return lambda text: arrow_udf(apply_to_slices, return_type)(make_valid_utf8(text))


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches sliced to about ``slice_bytes`` of data in the ``text`` column."""
    _prepare_session(df.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], slice_bytes)
        )
        _release_memory()

    return df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        apply_to_slices, schema
    )


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most ``slice_bytes``. An oversized text gets its own slice and is never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        max_offset = slice_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and lower the Arrow batch size unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def _release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
