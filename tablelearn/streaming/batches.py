"""Helpers for running a stream in micro-batches until all available input is processed."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tablelearn.functions.sql import column
from tablelearn.sources.folders import StorageFolder

_STREAM_SETTINGS = {
    # Deduplicating without a watermark requires state for every id, so the state must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Whole-stage codegen can fuse parsing, validation and scoring into a method too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_QUERY_START_LOCK = threading.Lock()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears, however late duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. ``current_timestamp`` is constant within a micro-batch, so a row is
    new exactly when its first-seen and last-seen timestamps match. Every distinct row is kept in state,
    so pass only the id and the few columns needed downstream.
    """
    return (
        stream_df.withColumn("_seen", current_timestamp())
        .groupBy(*map(column, stream_df.columns))
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def for_each_batch(
    stream_df: DataFrame,
    folder: StorageFolder,
    write_batch: Callable[[DataFrame, int], object],
    mode: Literal["update", "complete"] = "update",
) -> None:
    """Call ``write_batch`` with each micro-batch and its id. The last batch may be replayed after a restart."""
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _stream_settings(folder.spark):
        query = writer.start(checkpointLocation=(folder / "checkpoint").path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for configs the caller has not set. A query copies them when it starts."""
    unset_keys = [key for key in _STREAM_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STREAM_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
