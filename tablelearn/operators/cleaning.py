"""Operators to rename, select, cast and clean columns. None of them shuffles or triggers a job.

Spark silently ignores a misspelt name in ``drop`` and ``withColumnsRenamed``, which can leak an
identifier or a target into a model. These operators raise an error instead.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnan

from tablelearn.functions.cells import (
    SENTINELS,
    is_float_field,
    is_numeric_field,
    is_string_field,
    is_complete,
    is_missing,
)
from tablelearn.functions.sql import column, quoted


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the named columns is missing from ``df``."""
    missing_cols = sorted(set(names) - set(df.columns))
    if missing_cols:
        raise ValueError(f"Unknown columns {missing_cols}; the table has {df.columns}")


def assign_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position, replacing spaces with underscores and preserving other characters."""
    normalised_names = [name.replace(" ", "_") for name in names]
    if len(normalised_names) != len(df.columns) or len(set(normalised_names)) != len(
        normalised_names
    ):
        raise ValueError(
            f"Expected {len(df.columns)} distinct names, got {normalised_names}"
        )
    return df.toDF(*normalised_names)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, allowing swaps but rejecting duplicate names."""
    require_columns(df, renames)
    new_names = [renames.get(name, name) for name in df.columns]
    if len(set(new_names)) != len(new_names):
        raise ValueError(f"Renaming {dict(renames)} would repeat a name in {new_names}")
    return df.toDF(*new_names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, for example a year to a string so that it is treated as categorical."""
    require_columns(df, types)
    return df.withColumns(
        {name: column(name).cast(data_type) for name, data_type in types.items()}
    )


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the numeric columns in schema order."""
    return df.select(
        *(column(field.name) for field in df.schema if is_numeric_field(field))
    )


def nullify_sentinels(df: DataFrame, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Replace string values that exactly match a sentinel with null, leaving other values unchanged."""
    return df.withColumns(
        {
            field.name: expr(
                f"if({is_missing(field, sentinels)}, NULL, {quoted(field.name)})"
            )
            for field in df.schema
            if is_string_field(field)
        }
    )


def drop_incomplete(
    df: DataFrame,
    names: Sequence[str] | None = None,
    sentinels: Sequence[str] = SENTINELS,
) -> DataFrame:
    """Drop rows with a null, sentinel, NaN or infinity in any of the named columns (all columns by default)."""
    names = df.columns if names is None else names
    require_columns(df, names)
    return df.where(is_complete(df.schema, names, sentinels))


def filter_rows(df: DataFrame, name: str, value: Any, equal: bool = True) -> DataFrame:
    """Keep rows where the column equals ``value``, or differs if ``equal`` is false. Null and NaN never match."""
    require_columns(df, [name])
    col = column(name)
    filtered_df = df.where(col == value if equal else col != value)
    return (
        filtered_df.where(~isnan(col))
        if is_float_field(df.schema[name])
        else filtered_df
    )
