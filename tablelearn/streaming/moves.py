"""Track changes in group membership as records are updated."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    collect_list,
    current_timestamp,
    from_json,
    lit,
    struct,
    to_json,
)

from tablelearn.execution import ship_library
from tablelearn.functions.sql import column

CHANGE = "change"


def stream_group_deltas(
    versions_df: DataFrame,
    key_col: str,
    time_col: str,
    sequence_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Stream ``group_cols`` with a ``change`` of -1 when a record leaves a group and +1 when it enters one.

    A record's group comes from its latest version, ordered by ``time_col`` (null is oldest) and then
    ``sequence_col``. Null keys are dropped. The state store holds each record's versions with their processing
    timestamps, and a batch touches only the state of its own keys. ``current_timestamp`` is constant within a
    micro-batch, so versions with any other timestamp determine the previous group. Run the stream in update mode.
    """
    ship_library(versions_df.sparkSession)
    group_struct = struct(*map(column, group_cols))
    # Non-null strings round-trip through pandas unchanged, and timestamps still sort correctly.
    serialised_df = versions_df.where(column(key_col).isNotNull()).select(
        column(key_col).alias("key"),
        coalesce(column(time_col).cast("string"), lit("")).alias("time"),
        column(sequence_col).alias("serial"),
        to_json(group_struct).alias("group"),
    )
    state_entry = struct("seen", struct("time", "serial", "group").alias("version"))
    prior_entries = F.filter(
        "sightings", lambda entry: entry["seen"] != current_timestamp()
    )
    deltas_df = (
        serialised_df.mapInPandas(_keep_latest_per_key, serialised_df.schema)
        .withColumn("seen", current_timestamp())
        .groupBy("key")
        .agg(collect_list(state_entry).alias("sightings"))
        .select(
            array_max(prior_entries["version"]).alias("old"),
            array_max("sightings.version").alias("new"),
        )
        .where("old.group IS DISTINCT FROM new.group")
        .selectExpr(f"stack(2, old.group, -1L, new.group, 1L) AS (group, {CHANGE})")
        .where("group IS NOT NULL")
    )
    group_schema = versions_df.select(*map(column, group_cols)).schema
    return deltas_df.withColumn("group", from_json("group", group_schema)).select(
        "group.*", CHANGE
    )


def _keep_latest_per_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest version per key in each pandas batch to reduce hot-key skew before the shuffle."""
    for batch in batches:
        yield batch.sort_values(["time", "serial"]).drop_duplicates("key", keep="last")
