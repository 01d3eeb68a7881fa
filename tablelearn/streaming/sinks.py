"""Idempotent streaming sinks. Each write is keyed by its batch id, so replaying a batch has no effect."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelearn.functions.sql import column
from tablelearn.sources.folders import StorageFolder
from tablelearn.sources.quarantine import with_status, write_checked
from tablelearn.sources.series import VersionedTables
from tablelearn.sources.tables import create_local_df
from tablelearn.streaming.batches import for_each_batch

_BATCH_ID = "batch_id"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table with a ``reason`` column, partitioned by ``batch_id`` and ``status``."""

    folder: StorageFolder
    schema: StructType

    def append(self, validated_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's accepted and quarantined rows, and return them as read back from storage."""
        return write_checked(validated_df, self.folder / f"{_BATCH_ID}={batch_id}")

    def read(self) -> DataFrame:
        spark = self.folder.spark
        empty_df = with_status(create_local_df(spark, [], self.schema))
        if not self.folder.exists():
            return empty_df
        return (
            spark.read.schema(empty_df.schema).parquet(self.folder.path).drop(_BATCH_ID)
        )


@dataclass(frozen=True)
class SummaryTable:
    """A table of aggregates with one snapshot per batch. Only the last two snapshots need to be retained."""

    folder: StorageFolder
    schema: StructType

    def write(self, summary_df: DataFrame, batch_id: int) -> None:
        VersionedTables(self.folder)[batch_id].write_table(summary_df)

    def add(self, df: DataFrame, key_cols: Sequence[str], batch_id: int) -> None:
        """Add ``df`` to the running sums from the previous batch, grouped by ``key_cols``."""
        if batch_id > 0:
            df = df.unionByName(VersionedTables(self.folder)[batch_id - 1].read_table())
        sum_exprs = (
            F.sum(column(name)).alias(name)
            for name in self.schema.names
            if name not in key_cols
        )
        self.write(df.groupBy(*map(column, key_cols)).agg(*sum_exprs), batch_id)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        snapshots = VersionedTables(self.folder)
        latest = snapshots.latest()
        return (
            snapshots[latest].read_table()
            if latest >= 0
            else create_local_df(self.folder.spark, [], self.schema)
        )


def update_running_sums(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    key_cols: Sequence[str],
    folder: StorageFolder,
) -> DataFrame:
    """Apply ``aggregate`` to each available micro-batch, and return the running sums over all batches.

    ``aggregate`` must return ``key_cols`` followed only by additive columns.
    """
    sums_table = SummaryTable(folder / "sums", aggregate(stream_df).schema)
    for_each_batch(
        stream_df,
        folder,
        lambda df, batch_id: sums_table.add(aggregate(df), key_cols, batch_id),
    )
    return sums_table.read()
