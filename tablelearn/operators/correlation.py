"""Single-pass Pearson correlation reports. An undefined correlation is null, never NaN."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tablelearn.functions.cells import finite_or_null
from tablelearn.functions.moments import (
    correlation_from_moments,
    pearson,
    stddev_or_null,
)
from tablelearn.functions.sql import array, literal, quoted
from tablelearn.operators.cleaning import drop_incomplete, select_numeric
from tablelearn.operators.ordering import rank_report
from tablelearn.operators.reshaping import (
    COLUMN_NAME,
    aggregate_unpivoted,
    unpivot_numeric,
)

# Round correlations to this many decimals for ranking, so summation order cannot change the ranks.
_RANK_DECIMALS = 9


def stack_finite_pairs(
    df: DataFrame, target: str, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``unpivot_numeric`` and add each value as ``x`` and its target as ``y``, null unless both are finite."""
    return unpivot_numeric(
        df, names, by, target=finite_or_null(quoted(target))
    ).selectExpr(
        "*",
        "if(target IS NULL, NULL, value) AS x",
        "if(value IS NULL, NULL, target) AS y",
    )


def target_correlations(
    df: DataFrame,
    target: str,
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each column's ``correlation`` with ``target`` over the ``n_pairs`` rows where both are finite.

    Defaults to all numeric columns, including the target. Supports streaming DataFrames.
    """
    if names is None:
        names = [name for name in select_numeric(df).columns if name not in by]
    pairs_df = stack_finite_pairs(df, target, names, by)
    return aggregate_unpivoted(
        pairs_df, names, by, n_pairs="count(x)", correlation=pearson("x", "y")
    )


def rank_correlations(
    df: DataFrame, target: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return ``target_correlations`` with ``corr_rank``: descending signed value, nulls last, ties broken by name."""
    order = [F.round("correlation", _RANK_DECIMALS).desc_nulls_last(), col(COLUMN_NAME)]
    return rank_report(target_correlations(df, target, names), order, "corr_rank")


def correlation_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per ordered pair of columns, with its correlation over the same ``n_rows`` complete rows.

    Each column is paired with the next ``len(names) // 2`` columns, wrapping around at the end. This
    covers every pair at half the cost and makes the matrix exactly symmetric.
    """
    n, max_offset = len(names), len(names) // 2
    unpivoted_df = unpivot_numeric(
        drop_incomplete(df, names), names, ring=array(map(quoted, names), "double")
    )
    covariances = array(
        (
            f"covar_pop(value, ring[(position + {i}) % {n}])"
            for i in range(1, max_offset + 1)
        ),
        "double",
    )
    stats_df = unpivoted_df.groupBy("position").agg(
        expr("count(value) AS n_rows"),
        expr(f"{stddev_or_null('value')} AS spread"),
        expr(f"{covariances} AS ahead"),
    )
    moments_df = stats_df.selectExpr(
        "max(n_rows) AS n_rows", "array_sort(collect_list(struct(*))) AS moments"
    )

    explode_names = f"posexplode({array(map(literal, names), 'string')})"
    pairs_df = (
        moments_df.selectExpr("*", f"{explode_names} AS (a, column_a)")
        .selectExpr("*", f"{explode_names} AS (b, column_b)")
        .selectExpr(
            "*",
            "abs(a - b) AS apart",
            "moments[least(a, b)] AS low",
            "moments[greatest(a, b)] AS high",
        )
    )
    covariance = f"if(apart <= {max_offset}, get(low.ahead, apart - 1), get(high.ahead, {n} - apart - 1))"
    correlation = f"""CASE
        WHEN apart > 0 THEN {correlation_from_moments(covariance, "low.spread", "high.spread")}
        WHEN low.spread IS NOT NULL THEN 1D
    END"""
    return pairs_df.selectExpr(
        "column_a", "column_b", "n_rows", f"{correlation} AS correlation"
    )
