"""Rule-based feature selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tablelearn.functions.cells import is_float_field, is_string_field
from tablelearn.functions.moments import pearson
from tablelearn.functions.sql import quoted
from tablelearn.operators.cleaning import nullify_sentinels, require_columns
from tablelearn.operators.correlation import stack_finite_pairs
from tablelearn.operators.encoding import level_counts
from tablelearn.operators.reshaping import (
    COLUMN_NAME,
    aggregate_per_column,
    aggregate_unpivoted,
)

MAX_MISSING_SHARE = 0.35
KEEP = "keep"


@dataclass(frozen=True)
class ScreeningRules:
    identifiers: Sequence[str] = ()
    max_missing_share: float = MAX_MISSING_SHARE
    max_levels: int = 32
    min_abs_correlation: float = 0.01


def screen_columns(
    df: DataFrame, target: str, rules: ScreeningRules = ScreeningRules()
) -> DataFrame:
    """Return a ``verdict`` and supporting statistics for each column other than ``target``.

    ``missing_share`` counts nulls and sentinels. ``n_levels`` is exact and for string columns only, and
    ``correlation`` with the target is for floating-point columns only. The verdict is the first match
    among ``identifier``, ``sparse`` (too many missing values), ``wide`` (high cardinality), ``weak``
    (low or undefined correlation) and ``keep``.
    """
    require_columns(df, [target, *rules.identifiers])
    candidates = df.drop(target).schema
    string_cols = [field.name for field in candidates if is_string_field(field)]
    float_cols = [field.name for field in candidates if is_float_field(field)]

    name = col(COLUMN_NAME)
    correlation = col("correlation")
    is_weak = correlation.isNull() | (F.abs(correlation) < rules.min_abs_correlation)
    verdict = (
        when(name.isin(*rules.identifiers), "identifier")
        .when(col("missing_share") > rules.max_missing_share, "sparse")
        .when(col("n_levels") > rules.max_levels, "wide")
        .when(name.isin(*float_cols) & is_weak, "weak")
        .otherwise(KEEP)
    )
    return _compute_column_stats(df, target, string_cols, float_cols).withColumn(
        "verdict", verdict
    )


def _compute_column_stats(
    df: DataFrame, target: str, string_cols: Sequence[str], float_cols: Sequence[str]
) -> DataFrame:
    """Aggregate string, floating-point and other columns separately, so that each column is read only once."""
    base_aggregates = {
        name: {
            "n_rows": "count(*)",
            "n_present": (
                "0L"
                if name in string_cols or name in float_cols
                else f"count({quoted(name)})"
            ),
            "n_levels": "0L" if name in string_cols else "bigint(NULL)",
            "correlation": "double(NULL)",
        }
        for name in df.columns
        if name != target
    }
    stats = aggregate_per_column(df, base_aggregates)
    if string_cols:
        levels = level_counts(nullify_sentinels(df), string_cols).groupBy(COLUMN_NAME)
        string_stats = levels.agg(
            F.sum("n_rows").alias("n_present"), count("*").alias("n_levels")
        )
        stats = stats.unionByName(string_stats, allowMissingColumns=True)
    if float_cols:
        pairs = stack_finite_pairs(df, target, float_cols)
        float_stats = aggregate_unpivoted(
            pairs, float_cols, n_present="count(cell)", correlation=pearson("x", "y")
        )
        stats = stats.unionByName(float_stats, allowMissingColumns=True)
    return stats.groupBy(COLUMN_NAME).agg(
        expr("try_divide(max(n_rows) - max(n_present), max(n_rows)) AS missing_share"),
        F.max("n_levels").alias("n_levels"),
        F.max("correlation").alias("correlation"),
    )
