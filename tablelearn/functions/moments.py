"""Expressions for Pearson's correlation.

Spark's ``corr`` raises on a constant column in ANSI mode, so the correlation is computed here from
Spark's central moments, which are numerically stable for values far from zero.
"""

from tablelearn.functions.sql import Sql


def stddev_or_null(value: Sql) -> Sql:
    """Return an aggregate for the population standard deviation, which is null for a constant column.

    Constants are detected by comparing min and max, since merging partial moments can introduce rounding error.
    """
    return f"if(min({value}) < max({value}), stddev_pop({value}), NULL)"


def correlation_from_moments(covariance: Sql, stddev_a: Sql, stddev_b: Sql) -> Sql:
    """Return the correlation for the given moments, clamped to [-1, 1], or null if it is undefined."""
    ratio = f"try_divide(try_divide({covariance}, {stddev_a}), {stddev_b})"
    return f"CASE WHEN abs({ratio}) <= 1 THEN {ratio} WHEN NOT isnan({ratio}) THEN signum({ratio}) END"


def pearson(a: Sql, b: Sql) -> Sql:
    """Return an aggregate for the correlation of two columns, which must be null in the same rows."""
    return correlation_from_moments(
        f"covar_pop({a}, {b})", stddev_or_null(a), stddev_or_null(b)
    )
