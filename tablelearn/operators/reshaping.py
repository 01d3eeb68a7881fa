"""Reshaping from wide format (one column per measure) to long format (one row per measure)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from tablelearn.functions.cells import finite_or_null
from tablelearn.functions.sql import Sql, array, column, literal, quoted

COLUMN_NAME = "column_name"
LEVEL_NAME = "level_name"


def aggregate_per_column(
    df: DataFrame,
    aggregates: Mapping[str, Mapping[str, Sql]],
    by: Sequence[str] = (),
    name: str = COLUMN_NAME,
) -> DataFrame:
    """Compute the same named aggregates for many columns in one pass, returning a row for each.

    ``aggregates`` maps each key, usually a column name, to its aggregate expressions. The result has
    the ``by`` columns, the key in column ``name``, and the aggregates. Rows are only exploded after
    aggregation, and without ``by`` an empty table still returns one row per key.
    """
    if not aggregates:
        raise ValueError("There are no columns to report on")
    structs = ", ".join(
        f"struct({', '.join(_alias_expressions({name: literal(key), **exprs}))})"
        for key, exprs in aggregates.items()
    )
    keys = [column(key) for key in by]
    return (
        df.groupBy(*keys)
        .agg(expr(f"array({structs}) AS _subjects"))
        .select(*keys, inline("_subjects"))
    )


def unpivot_numeric(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), **passthrough: Sql
) -> DataFrame:
    """Unpivot ``cols`` to one row per ``cell``, with its ``position``, ``by`` and the ``passthrough`` expressions.

    ``value`` is the cell if it is finite, and otherwise null. Aggregating these rows by position keeps
    the generated code small enough for the JVM to compile, which for moments is two to three times
    faster than an aggregate per column. For batch input without ``by``, a row of nulls is added so that
    an empty table still produces every position.
    """
    values = array((quoted(name) for name in cols), "double")
    array_df = df.selectExpr(
        *map(quoted, by), *_alias_expressions({**passthrough, "_values": values})
    )
    if not by and not df.isStreaming:
        null_row = df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
            f"array_repeat(double(NULL), {len(cols)}) AS _values"
        )
        array_df = array_df.unionByName(null_row, allowMissingColumns=True)
    id_cols = [quoted(name) for name in (*by, *passthrough)]
    long_df = array_df.selectExpr(
        *id_cols, "posexplode_outer(_values) AS (position, cell)"
    )
    return long_df.selectExpr("*", f"{finite_or_null('cell')} AS value")


def aggregate_unpivoted(
    long_df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), **aggregates: Sql
) -> DataFrame:
    """Aggregate the output of ``unpivot_numeric`` to one row per ``by`` group and ``column_name``."""
    if not cols:
        raise ValueError("There are no columns to report on")
    column_name = f"{array(map(literal, cols), 'string')}[position] AS {COLUMN_NAME}"
    return (
        long_df.groupBy(*map(column, by), "position")
        .agg(*map(expr, _alias_expressions(aggregates)))
        .selectExpr(*map(quoted, by), column_name, *map(quoted, aggregates))
    )


def unpivot_categorical(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``cols`` to one row per non-null value, with ``keep``, ``column_name`` and ``level_name``."""
    cast_df = df.selectExpr(
        *map(quoted, keep),
        *_alias_expressions({name: f"string({quoted(name)})" for name in cols}),
    )
    long_df = cast_df.unpivot(
        list(map(column, keep)), list(map(column, cols)), COLUMN_NAME, LEVEL_NAME
    )
    return long_df.where(f"{LEVEL_NAME} IS NOT NULL")


def _alias_expressions(expressions: Mapping[str, Sql]) -> list[Sql]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]
