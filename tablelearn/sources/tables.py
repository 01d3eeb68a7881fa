"""Helpers for reading named Parquet tables and building small DataFrames of model results."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Approximate micro-batch input size per core. This bounds the work lost when a run is interrupted.
BATCH_BYTES_PER_CORE = 512 * 2**20

# By default, Spark silently skips files over a week older than the newest one, such as backfilled files.
_UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream, including files added later."""
    # The file source treats a plain path as a directory. A glob pattern also matches a single file.
    pattern = name + ".{parquet}"
    return (
        file_stream_reader(spark)
        .schema(read_table(spark, data_dir, name).schema)
        .parquet(f"{data_dir}/{pattern}")
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with no file age limit and micro-batches sized for this cluster."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as coefficients. Missing keys become null.

    Converting through Arrow produces a local relation, which can be read without Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
