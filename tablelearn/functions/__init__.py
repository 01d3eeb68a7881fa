"""Builders for Spark SQL expression strings, for use with ``where``, ``selectExpr`` and ``expr``.

A report on a wide table needs thousands of small expressions. Spark parses a SQL string in one call, while
building the same tree from ``Column`` objects costs milliseconds per node. All expressions use Spark's
built-in functions, so they run entirely in the JVM.
"""
