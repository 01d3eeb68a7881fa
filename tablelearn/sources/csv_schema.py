"""Schema inference for CSV files without a declared schema."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    struct,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructField, StructType

from tablelearn.execution import checkpoint_to_shared_dir
from tablelearn.functions.numbers import SHORT_FORMS, TYPE_NAMES, narrowest_type
from tablelearn.functions.sql import array, literal
from tablelearn.sources.csv_files import (
    FILE_NAME,
    ORIGIN,
    RAW_LINE,
    CsvLayout,
    parse_lines,
    read_lines,
)
from tablelearn.sources.tables import create_local_df

_INFERENCE_SAMPLE_LINES = 100


def column_names(
    lines_df: DataFrame, layout: CsvLayout, order_by: str = FILE_NAME
) -> list[str]:
    """Return the column names from the first header by ``order_by``, or an empty list if no header is found.

    Headerless files get ``_c0``, ``_c1``, ... based on the most common field count, so a
    malformed first line does not affect the result.
    """
    line = col(RAW_LINE)
    if layout.header_field is None:
        width_counts_df = (
            lines_df.where(line != "")
            .groupBy(layout.count_fields(line).alias("width"))
            .count()
        )
        most_common = width_counts_df.orderBy(desc("count"), desc("width")).first()
        return _positional_names(most_common.width if most_common else 0)
    header = (
        lines_df.where(layout.is_header(line))
        .orderBy(order_by, line)
        .select(line)
        .first()
    )
    if header is None:
        return []
    quoting = csv.QUOTE_MINIMAL if layout.quoted else csv.QUOTE_NONE
    return next(csv.reader(header, delimiter=layout.separator, quoting=quoting))


def infer_columns(
    lines_df: DataFrame, names: Sequence[str], layout: CsvLayout
) -> DataFrame:
    """Infer each column's type as a row of ``column_index``, ``column_name``, ``type_name``, ``n_rows``, ``n_cols``.

    Every data line with the expected field count is scanned. Each column gets the narrowest of int, bigint,
    double and string that fits all its non-empty values, or string if there are none.

    Initial types are inferred from the first lines and can only be widened. A single regex match per line
    skips the majority that already fit those types, and only the rest are parsed field by field.
    """
    data_df = lines_df.select(RAW_LINE).where(~layout.is_header(col(RAW_LINE)))
    sample_df = create_local_df(
        lines_df.sparkSession,
        map(Row.asDict, data_df.take(_INFERENCE_SAMPLE_LINES)),
        data_df.schema,
    )
    initial_types = [
        row.type
        for row in sorted(
            _widen_types(sample_df, layout, [None] * max(len(names), 1)).collect()
        )
    ]
    return (
        _widen_types(data_df, layout, initial_types)
        .where(col("column_index") < len(names))
        .selectExpr(
            "column_index",
            f"{array(map(literal, names), 'string')}[column_index] AS column_name",
            f"coalesce({array(map(literal, TYPE_NAMES), 'string')}[type], 'string') AS type_name",
            "max(n_cells) OVER () AS n_rows",
            f"{len(names)} AS n_cols",
        )
    )


def _widen_types(
    data_df: DataFrame, layout: CsvLayout, types: Sequence[int | None]
) -> DataFrame:
    """Widen ``types`` to fit the lines in ``data_df``. Each column's ``type`` is an index into ``TYPE_NAMES``.

    None means a column has no values so far. For column 0, ``n_cells`` counts all lines with the expected field count.
    """
    line = col(RAW_LINE)
    patterns = [
        "" if type_index is None else SHORT_FORMS.get(TYPE_NAMES[type_index])
        for type_index in types
    ]
    needs_parsing = ~col("fits") & layout.has_width(line, len(types))
    string_schema = dict.fromkeys(_positional_names(len(types)), "string")
    fields_expr = (
        "CASE WHEN fits THEN array(NULL) WHEN texts IS NOT NULL THEN array(texts.*) END"
    )
    field_types_df = (
        data_df.withColumn("fits", layout.matches(line, patterns))
        .withColumn("texts", when(needs_parsing, layout.split(line, string_schema)))
        .selectExpr(f"posexplode({fields_expr}) AS (column_index, text)")
        .selectExpr("column_index", f"{narrowest_type('text')} AS type", "1 AS n_cells")
    )
    initial_rows = (
        {"column_index": position, "type": type_index, "n_cells": 0}
        for position, type_index in enumerate(types)
    )
    return (
        field_types_df.unionByName(
            create_local_df(
                data_df.sparkSession,
                initial_rows,
                "column_index int, type int, n_cells int",
            )
        )
        .groupBy("column_index")
        .agg(F.max("type").alias("type"), F.sum("n_cells").alias("n_cells"))
    )


def infer_schema(
    lines_df: DataFrame, layout: CsvLayout, names: Sequence[str] | None = None
) -> StructType:
    """Infer a schema from CSV lines. Column names are also inferred unless ``names`` is given."""
    names = column_names(lines_df, layout) if names is None else names
    columns = infer_columns(lines_df, names, layout).orderBy("column_index").collect()
    if not columns:
        raise ValueError(
            "No columns can be inferred: the files hold no header or no lines"
        )
    return StructType(
        [
            StructField(row.column_name, DataType.fromDDL(row.type_name))
            for row in columns
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout = CsvLayout(),
    schema: StructType | None = None,
) -> DataFrame:
    """Read CSV files, with or without headers. See ``parse_lines`` for the parsing rules.

    If ``schema`` is omitted it is inferred, which costs two extra passes over the files.
    """
    lines_df = read_lines(spark, path, layout)
    if schema is None and layout.header:
        csv_options = {
            "sep": layout.separator,
            "quote": '"' if layout.quoted else "",
            "escape": '"',
        }
        names = spark.read.csv(
            path, header=True, recursiveFileLookup=True, **csv_options
        ).columns
        schema = infer_schema(lines_df, layout, names)
    return parse_lines(
        lines_df, schema or infer_schema(read_lines(spark, path), layout), layout
    )


def audit_files(
    lines_df: DataFrame, layout: CsvLayout = CsvLayout(), order_by: str = ORIGIN
) -> DataFrame:
    """Check the field counts in each file against its header, which is its first non-blank line.

    Returns one row per file: the header's ``column_names``, the number of files with that header, and counts of lines
    that are blank or have the same number of fields as the header, fewer or more. Lines are aggregated by field
    count in one pass, so each task shuffles only a few rows per file, regardless of file size.
    """
    line = col(RAW_LINE)
    width = col("width")
    line_count = col("n")
    width_counts_df = lines_df.groupBy(
        FILE_NAME, when(trim(line) != "", layout.count_fields(line)).alias("width")
    ).agg(count("*").alias("n"), F.min(struct(order_by, RAW_LINE)).alias("first"))
    header = F.min(when(width.isNotNull(), struct("first", "width"))).over(
        Window.partitionBy(FILE_NAME)
    )
    expected_width = col("header.width")
    count_exprs = {
        "n_lines": line_count,
        "n_blank": when(width.isNull(), line_count),
        "n_fitting": when(width == expected_width, line_count - 1),
        "n_short": when(width < expected_width, line_count),
        "n_long": when(width > expected_width, line_count),
    }
    names = coalesce(layout.fields(F.max(f"header.first.{RAW_LINE}")), F.array()).alias(
        "column_names"
    )
    file_stats_df = checkpoint_to_shared_dir(
        width_counts_df.withColumn("header", header)
        .groupBy(FILE_NAME)
        .agg(
            names,
            *(
                zeroifnull(F.sum(expr)).alias(name)
                for name, expr in count_exprs.items()
            ),
        )
    )
    # Most files share one header, so the join key is skewed. Checkpointing both sides lets Spark split that partition.
    header_counts_df = checkpoint_to_shared_dir(
        file_stats_df.groupBy("column_names").agg(count("*").alias("n_same_header"))
    )
    return file_stats_df.join(header_counts_df, "column_names").select(
        FILE_NAME, "column_names", "n_same_header", *count_exprs
    )


def _positional_names(n_cols: int) -> list[str]:
    return [f"_c{position}" for position in range(n_cols)]
