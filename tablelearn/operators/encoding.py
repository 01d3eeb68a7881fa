"""Feature encoding for categorical and numeric columns.

A categorical column's levels are its exact string values, indexed from 0 by descending frequency with ties
in code point order. With k levels, any other value gets index k and an all-zero one-hot encoding.

An ``Encoder`` stores a model's levels, up to an enforced limit. ``index_categories``,
``one_hot_categories`` and ``sparse_features`` encode DataFrame columns of any cardinality. Levels are looked
up with native SQL expressions, which support code generation and accept the empty string as a level.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import Literal

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, lit
from pyspark.sql.types import ArrayType

from tablelearn.execution import checkpoint_to_shared_dir
from tablelearn.functions.sql import Sql, all_of, array, literal, quoted
from tablelearn.operators.ordering import running_totals
from tablelearn.operators.reshaping import COLUMN_NAME, LEVEL_NAME, unpivot_categorical

# A model's levels are serialised with every task. A column above this cardinality is an identifier, not a category.
MAX_LEVELS = 200_000

# A level index up to this size is ranked by one task per column and broadcast.
SMALL_INDEX_BYTES = 32 * 2**20

# Spark map lookups are linear scans, so long level lists are hash-bucketed into maps of about this size.
_LEVELS_PER_MAP = 32

Unseen = Literal["keep", "error"]

_N_LEVELS = "n_levels"


def level_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and ``level_name`` in one pass, excluding nulls."""
    return (
        unpivot_categorical(df, names)
        .groupBy(COLUMN_NAME, LEVEL_NAME)
        .agg(count("*").alias("n_rows"))
    )


def level_index(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``level_counts`` with each ``level_index`` and its column's ``n_levels``, for any cardinality."""
    return _build_level_index(df, names)[0]


def _build_level_index(df: DataFrame, names: Sequence[str]) -> tuple[DataFrame, bool]:
    """Return the ``level_index`` DataFrame and whether it is small enough to broadcast."""
    counts_df = checkpoint_to_shared_dir(level_counts(df, names))
    [is_small] = counts_df.selectExpr(
        f"zeroifnull(sum(octet_length({LEVEL_NAME}) + 64)) <= {SMALL_INDEX_BYTES}"
    ).first()
    order = [desc("n_rows"), F.col(LEVEL_NAME)]
    if is_small:
        window = Window.partitionBy(COLUMN_NAME)
        row_number = F.row_number().over(window.orderBy(*order))
        ranked_df = counts_df.withColumns(
            {"levels_so_far": row_number, "levels_total": count("*").over(window)}
        )
    else:
        ranked_df = checkpoint_to_shared_dir(
            running_totals(
                counts_df.withColumn("levels", lit(1)), ["levels"], order, [COLUMN_NAME]
            )
        )
    index_exprs = (
        "int(levels_so_far - 1) AS level_index",
        f"int(levels_total) AS {_N_LEVELS}",
    )
    return (
        ranked_df.selectExpr(COLUMN_NAME, LEVEL_NAME, "n_rows", *index_exprs),
        is_small,
    )


def fit_levels(
    train_df: DataFrame, names: Sequence[str], max_levels: int = MAX_LEVELS
) -> dict[str, list[str]]:
    """Collect each column's levels in index order. Raises ``ValueError`` if the total exceeds ``max_levels``."""
    levels: dict[str, list[str]] = {name: [] for name in names}
    counts = level_counts(train_df, names).take(max_levels + 1) if names else []
    if len(counts) > max_levels:
        largest_col, _ = Counter(row[COLUMN_NAME] for row in counts).most_common(1)[0]
        raise ValueError(
            f"The categories have over {max_levels} levels; screen out wide ones such as {largest_col!r}"
        )
    for row in sorted(counts, key=lambda row: (-row.n_rows, row[LEVEL_NAME])):
        levels[row[COLUMN_NAME]].append(row[LEVEL_NAME])
    return levels


@dataclass(frozen=True)
class Encoder:
    """Encodes a model's features: categorical columns with their fitted ``levels``, then ``numeric`` columns.

    Numeric nulls are encoded as NaN. With ``unseen="error"``, an unseen level fails the job.
    """

    levels: Mapping[str, Sequence[str]]
    numeric: Sequence[str] = ()
    unseen: Unseen = "keep"

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        categorical: Sequence[str],
        numeric: Sequence[str] = (),
        unseen: Unseen = "keep",
    ) -> Encoder:
        return cls(fit_levels(train_df, categorical), list(numeric), unseen)

    @property
    def names(self) -> list[str]:
        return [*self.levels, *self.numeric]

    def index(self, name: str) -> Sql:
        """Build the SQL expression that maps a categorical column to its level index."""
        if self.unseen == "error":
            fallback = f"raise_error(concat_ws(' ', {literal(f'Unseen level in {name}:')}, string({quoted(name)})))"
        else:
            fallback = literal(len(self.levels[name]))
        return f"coalesce({_position(name, self.levels[name])}, {fallback})"

    @property
    def n_inputs(self) -> int:
        """The size of the linear feature vector: one indicator per level plus the numeric columns."""
        return sum(map(len, self.levels.values())) + len(self.numeric)

    def with_linear_inputs(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the linear features as an MLlib vector, stored as sparse when that is smaller."""
        index_cols, ohe_cols = (
            [f"_{kind}_{n}" for n in range(len(self.levels))]
            for kind in ("index", "indicators")
        )
        numeric_cols = {
            f"_number_{n}": F.expr(expr) for n, expr in enumerate(self._numbers())
        }
        # Cardinality metadata lets OneHotEncoder fit without a scan. It drops the last index, used for unseen levels.
        index_exprs = (
            F.expr(self.index(name)).alias(
                index,
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(vocab) + 1}},
            )
            for index, (name, vocab) in zip(
                index_cols, self.levels.items(), strict=True
            )
        )
        encoded_df = df.select("*", *index_exprs).withColumns(numeric_cols)
        if index_cols:
            encoded_df = (
                OneHotEncoder(inputCols=index_cols, outputCols=ohe_cols)
                .fit(encoded_df)
                .transform(encoded_df)
            )
        assembler = VectorAssembler(
            inputCols=[*ohe_cols, *numeric_cols],
            outputCol=output_col,
            handleInvalid="keep",
        )
        return assembler.transform(encoded_df).drop(
            *index_cols, *ohe_cols, *numeric_cols
        )

    def linear_slots(self) -> list[tuple[Sql, Sql]]:
        """Return SQL expressions for each column's index and value in the linear feature vector."""
        return _sparse_entries(
            {self.index(name): len(vocab) for name, vocab in self.levels.items()},
            self._numbers(),
        )

    def tree_inputs(self) -> Sql:
        """Build an array expression of the level indices followed by the numeric values."""
        return array([*map(self.index, self.levels), *self._numbers()], "double")

    def _numbers(self) -> list[Sql]:
        return [
            f"coalesce(double({quoted(name)}), double('nan'))" for name in self.numeric
        ]


def index_categories(
    df: DataFrame, train_df: DataFrame, names: Sequence[str], inline: int = 256
) -> DataFrame:
    """Add ``<name>_index`` for categorical columns of any cardinality, using the levels in ``train_df``.

    The ``inline`` most frequent levels of a column are looked up in map literals, which handles low-cardinality
    columns and the hot keys of high-cardinality ones without a shuffle. The remaining levels use a broadcast
    join if the index is small enough. Otherwise they are joined from a checkpoint, which lets Spark split the
    skewed partitions of a level that is rare in ``train_df`` but frequent in ``df``.
    """
    index_df, is_small = _build_level_index(train_df, names)
    is_inline = F.col("level_index") < inline
    frequent_levels = sorted(
        index_df.where(is_inline).collect(), key=lambda row: row.level_index
    )
    salt = f"string(xxhash64({', '.join(map(quoted, df.columns))}))"

    joined_df, index_cols = df, []
    for name in names:
        inline_levels = [row for row in frequent_levels if row[COLUMN_NAME] == name]
        n_levels = inline_levels[0][_N_LEVELS] if inline_levels else 0
        lookup_sql = _position(name, [row[LEVEL_NAME] for row in inline_levels])
        if n_levels > inline:
            rare_index_col = f"_rare_{len(index_cols)}"
            rare_df = index_df.where((F.col(COLUMN_NAME) == name) & ~is_inline)
            # To avoid skew, rows that need no lookup get a salted join key that never matches.
            join_key = f"coalesce(if({lookup_sql} IS NULL, concat('=', string({quoted(name)})), NULL), {salt})"
            rare_df = rare_df.selectExpr(
                f"concat('=', {LEVEL_NAME}) AS _key", f"level_index AS {rare_index_col}"
            )
            keyed_df = joined_df.withColumn("_key", F.expr(join_key))
            joined_df = keyed_df.join(
                broadcast(rare_df) if is_small else rare_df, "_key", "left"
            )
            lookup_sql = f"{lookup_sql}, {rare_index_col}"
        index_col = F.expr(f"coalesce({lookup_sql}, {n_levels})")
        index_cols.append(
            index_col.alias(f"{name}_index", metadata={_N_LEVELS: n_levels})
        )
    return joined_df.select(*map(quoted, df.columns), *index_cols)


def one_hot_categories(
    indexed_df: DataFrame, names: Sequence[str], drop_last: bool = False
) -> DataFrame:
    """Add ``<name>_ohe``, an array with a 0/1 indicator per level, to the result of ``index_categories``.

    ``drop_last`` omits the least frequent level's indicator to avoid perfect collinearity.
    """

    def encode(index_col: str) -> Sql:
        return _one_hot_array(
            quoted(index_col),
            max(indexed_df.schema[index_col].metadata[_N_LEVELS] - drop_last, 0),
        )

    return indexed_df.select(
        "*", *(F.expr(encode(f"{name}_index")).alias(f"{name}_ohe") for name in names)
    )


def sparse_features(
    indexed_df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Add the nonzero entries of each row's linear feature vector to the result of ``index_categories``.

    The columns form a sparse vector: size (``n_slots``), ascending indices (``slots``) and values (``slot_values``).
    """
    index_cols = [f"{name}_index" for name in categorical]
    cardinalities = {
        quoted(index_col): indexed_df.schema[index_col].metadata[_N_LEVELS]
        for index_col in index_cols
    }
    entries = _sparse_entries(
        cardinalities, [f"double({quoted(name)})" for name in numeric]
    )
    entries_sql = ", ".join(
        f"({slot} AS slot, {value} AS value)" for slot, value in entries
    )
    entries_df = indexed_df.withColumn(
        "_entries", F.expr(f"filter(array({entries_sql}), entry -> entry.value != 0)")
    )
    n_slots = sum(cardinalities.values()) + len(numeric)
    vector_exprs = (
        f"{n_slots} AS n_slots",
        "_entries.slot AS slots",
        "_entries.value AS slot_values",
    )
    return entries_df.selectExpr("*", *vector_exprs).drop("_entries")


def assemble_features(
    df: DataFrame, names: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Concatenate numeric and array columns, in order, into one array of doubles. A null input fails the job."""
    parts = []
    for is_array, group in groupby(
        names, key=lambda name: isinstance(df.schema[name].dataType, ArrayType)
    ):
        cols = list(map(quoted, group))
        parts += (
            [f"CAST({col} AS array<double>)" for col in cols]
            if is_array
            else [array(cols, "double")]
        )
    features = parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"
    all_not_null = all_of(f"{quoted(name)} IS NOT NULL" for name in names)
    return df.withColumn(
        output_col,
        F.expr(f"if({all_not_null}, {features}, raise_error('A feature is null'))"),
    )


def _sparse_entries(
    cardinalities: Mapping[Sql, int], numeric_exprs: Sequence[Sql]
) -> list[tuple[Sql, Sql]]:
    """Build a (vector index, value) pair per level index and numeric expression. Unseen levels get the value 0."""
    *offsets, numeric_offset = accumulate(cardinalities.values(), initial=0)
    indicators = (
        (f"{offset} + {index}", f"double({index} < {n_levels})")
        for offset, (index, n_levels) in zip(
            offsets, cardinalities.items(), strict=True
        )
    )
    return [
        *indicators,
        *(
            (literal(slot), expr)
            for slot, expr in enumerate(numeric_exprs, start=numeric_offset)
        ),
    ]


def _one_hot_array(index: Sql, size: int) -> Sql:
    """Build a one-hot array of length ``size``, which is all zeros if ``index`` is out of range."""
    # Every one-hot array is a slice of this constant, so each row costs one lookup and one copy.
    template = f"concat(array_repeat(0D, {size}), array(1D), array_repeat(0D, {size}))"
    return f"slice({template}, greatest({size + 1} - {index}, 1), {size})"


def _position(name: str, levels: Sequence[str]) -> Sql:
    """Build an expression for the index of the column's string value in ``levels``, or null if it is absent."""
    key = f"string({quoted(name)})"
    n_maps = max(1, math.ceil(len(levels) / _LEVELS_PER_MAP))
    buckets: list[list[Sql]] = [[] for _ in range(n_maps)]
    for index, level in enumerate(levels):
        buckets[zlib.crc32(level.encode()) % n_maps].append(
            f"{literal(level)}, {index}"
        )
    maps = [f"CAST(map({', '.join(bucket)}) AS map<string, int>)" for bucket in buckets]
    bucket_map = (
        maps[0]
        if n_maps == 1
        else f"get(array({', '.join(maps)}), int(crc32(binary({key})) % {n_maps}))"
    )
    return f"try_element_at({bucket_map}, {key})"
