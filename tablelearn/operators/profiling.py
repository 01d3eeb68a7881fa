"""Column profiling. Each profile takes one pass and shuffles only partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField

from tablelearn.execution import coalesce_scan
from tablelearn.functions.cells import (
    SENTINELS,
    is_float_field,
    is_string_field,
    is_binary,
    is_missing,
    is_usable,
)
from tablelearn.functions.sql import Sql, array, column, is_in, literal, quoted
from tablelearn.operators.cleaning import require_columns, select_numeric
from tablelearn.operators.reshaping import (
    COLUMN_NAME,
    aggregate_per_column,
    aggregate_unpivoted,
    unpivot_numeric,
)

# 2**14 registers per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14

_SUMMARY_AGGREGATES = {
    "n_values": "count(value)",
    "mean_value": "avg(value)",
    "stddev_value": "stddev_samp(value)",
    "min_value": "min(value)",
    "max_value": "max(value)",
}


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row per column with its index, name and type, plus the table's row and column counts."""
    shape = {
        field.name: {
            "column_index": literal(position),
            "type_name": literal(field.dataType.simpleString()),
            "n_rows": "count(*)",
            "n_cols": literal(len(df.columns)),
        }
        for position, field in enumerate(df.schema)
    }
    return aggregate_per_column(df, shape).select(
        "column_index", COLUMN_NAME, "type_name", "n_rows", "n_cols"
    )


def profile_missing_values(
    df: DataFrame, by: Sequence[str] = (), sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """Count nulls and sentinels in each column outside ``by``, with their sum and its fraction of all rows.

    NaN and infinite values do not count as missing. Also supports streaming DataFrames.
    """
    counts = {
        field.name: {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({quoted(field.name)})",
            "n_sentinel": (
                f"count_if({is_in(quoted(field.name), sentinels)})"
                if is_string_field(field)
                else "0L"
            ),
        }
        for field in df.schema
        if field.name not in by
    }
    return aggregate_per_column(df, counts, by).selectExpr(
        "*",
        "n_null + n_sentinel AS n_missing",
        "try_divide(n_null + n_sentinel, n_rows) AS missing_share",
    )


def profile_row_loss(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Report the row loss due to each column when rows that are incomplete in ``required`` are dropped.

    ``n_missing`` counts the column's unusable values, and ``n_lost`` those in rows where every other
    required column is usable. This is the number of rows recovered by making a required column optional,
    or lost by making an optional column required. ``n_clean`` counts the complete rows.
    """
    require_columns(df, required)
    missing_flags = df.selectExpr(
        *(f"NOT {is_usable(field)} AS {quoted(field.name)}" for field in df.schema)
    )
    n_missing_required = (
        " + ".join(f"int({quoted(name)})" for name in dict.fromkeys(required)) or "0"
    )
    counts = {
        name: {
            "is_required": literal(name in required),
            "n_missing": f"count_if({quoted(name)})",
            "n_lost": f"count_if({quoted(name)} AND _n_gaps = {int(name in required)})",
            "n_clean": "count_if(_n_gaps = 0)",
        }
        for name in df.columns
    }
    return aggregate_per_column(
        missing_flags.selectExpr("*", f"{n_missing_required} AS _n_gaps"), counts
    )


def describe_columns(
    df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each numeric column's finite values."""
    if cols is None:
        cols = [name for name in select_numeric(df).columns if name not in by]
    return aggregate_unpivoted(
        unpivot_numeric(df, cols, by), cols, by, **_SUMMARY_AGGREGATES
    )


def describe_by_class(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and the ``describe_columns`` statistics for each class of a 0/1 label, even if absent."""
    labelled_df = df.where(is_binary(quoted(label))).withColumn(
        label, (column(label) == 1).cast("double")
    )
    placeholders = df.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("double").alias(label)
    )
    padded_df = labelled_df.withColumn("_is_row", lit(True)).unionByName(
        placeholders, allowMissingColumns=True
    )
    long_df = unpivot_numeric(padded_df, cols, [label], _is_row="_is_row")
    report = aggregate_unpivoted(
        long_df, cols, [label], n_rows="count(_is_row)", **_SUMMARY_AGGREGATES
    )
    return report.select(COLUMN_NAME, column(label), "n_rows", *_SUMMARY_AGGREGATES)


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact value count, ``n_values``, and HyperLogLog cardinality estimate, ``n_levels``.

    Nulls, sentinels and NaN are excluded from both.
    """

    def hash_expr(field: StructField) -> Sql:
        # Hash first because the sketch rejects doubles and skips empty strings. Adding 0 normalizes -0.0.
        col_sql = quoted(field.name)
        if is_float_field(field):
            return f"if({col_sql} IS NULL OR isnan({col_sql}), NULL, xxhash64({col_sql} + 0D))"
        return f"if({is_missing(field)}, NULL, xxhash64({col_sql}))"

    def count_exprs(value: Sql) -> dict[str, Sql]:
        estimate = f"hll_sketch_estimate(hll_sketch_agg({value}, {_SKETCH_BITS}))"
        return {
            "n_values": f"count({value})",
            "n_levels": f"least({estimate}, count({value}))",
        }

    hashed = df.selectExpr(
        *(f"{hash_expr(field)} AS {quoted(field.name)}" for field in df.schema)
    )
    return aggregate_per_column(
        coalesce_scan(hashed), {name: count_exprs(quoted(name)) for name in df.columns}
    )


def quantile_boundaries(
    df: DataFrame, cols: Sequence[str], n_bins: int, rank_error: float = 0.0005
) -> DataFrame:
    """Compute the boundaries that split each column's finite values into ``n_bins`` equal-frequency bins.

    Returns one row per non-empty column and 1-based ``cut_no``, with ``n_values`` and ``boundary``. Each
    boundary is a value from the column, with a relative rank error of at most ``rank_error``.
    """
    probabilities = array((literal(i / n_bins) for i in range(1, n_bins)), "double")
    sketches = aggregate_unpivoted(
        unpivot_numeric(coalesce_scan(df), cols),
        cols,
        n_values="count(value)",
        boundaries=f"percentile_approx(value, {probabilities}, {int(1 / rank_error)})",
    )
    quantiles = sketches.selectExpr(
        COLUMN_NAME, "n_values", "posexplode(boundaries) AS (position, boundary)"
    )
    return quantiles.selectExpr(
        COLUMN_NAME, "position + 1 AS cut_no", "n_values", "boundary"
    )


def class_balance(
    df: DataFrame, label: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each class's ``n_rows`` and ``class_share``, its fraction of the ``by`` group.

    ``weight`` names a column of row counts, for input that is already aggregated.
    """
    keys = [column(key) for key in by]
    n_rows = count("*") if weight is None else F.sum(column(weight))
    counts = (
        df.groupBy(*keys, column(label)).agg(n_rows.alias("n_rows")).where("n_rows > 0")
    )
    return counts.withColumn(
        "class_share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*keys))
    )
