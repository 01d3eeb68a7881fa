"""Predicates for missing, finite and usable values."""

from collections.abc import Iterable, Sequence

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tablelearn.functions.sql import Sql, all_of, is_in, literal, quoted

# Strings that represent a missing value when matched exactly.
SENTINELS = ("?",)


def is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def is_numeric_field(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def is_float_field(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_finite(value: Sql) -> Sql:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: Sql) -> Sql:
    """Cast a value to double, replacing NaN and infinities with null."""
    return f"if({is_finite(value)}, double({value}), NULL)"


def is_binary(value: Sql) -> Sql:
    """Check whether a value is 0 or 1, propagating nulls."""
    return is_in(value, (0, 1))


def is_missing(field: StructField, sentinels: Sequence[str] = SENTINELS) -> Sql:
    """Check whether a value is null or equals a sentinel string. NaN does not count as missing. Never null."""
    col = quoted(field.name)
    return (
        f"({col} IS NULL OR {is_in(col, sentinels)})"
        if is_string_field(field)
        else f"({col} IS NULL)"
    )


def is_usable(field: StructField, sentinels: Sequence[str] = SENTINELS) -> Sql:
    """Check whether a value is valid model input: not null, a sentinel, NaN or infinite. Never null."""
    is_present = f"(NOT {is_missing(field, sentinels)})"
    return (
        all_of([is_present, is_finite(quoted(field.name))])
        if is_float_field(field)
        else is_present
    )


def is_complete(
    schema: StructType, columns: Iterable[str], sentinels: Sequence[str] = SENTINELS
) -> Sql:
    """Check whether a row has usable values in all of ``columns``. Never null."""
    return all_of(is_usable(schema[name], sentinels) for name in columns)


def first_unusable_column(schema: StructType, columns: Iterable[str]) -> Sql:
    """Return the name of the first of ``columns`` with an unusable value, or null for a complete row."""
    return f"CASE {' '.join(f'WHEN NOT {is_usable(schema[name])} THEN {literal(name)}' for name in columns)} END"
