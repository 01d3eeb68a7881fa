"""Helpers for safely embedding identifiers and literals in SQL strings."""

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A Spark SQL expression. Functions that return one make it safe to use as an operand.
Sql = str

_PLAIN_TEXT = re.compile(r"[\w ?=:.+-]*", re.ASCII)


def quoted(name: str) -> Sql:
    """Quote a column name so that dots, hyphens and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a ``Column`` for the quoted column name."""
    return expr(quoted(name))


def literal(value: str | float | bool | None) -> Sql:
    """Build a SQL literal. Unsafe strings are hex-encoded so escaping and substitution settings cannot alter them."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return f"({value})"
    raise TypeError(f"Expected text, a number, a boolean or None, not {value!r}")


def array(items: Iterable[Sql], element_type: str) -> Sql:
    """Build an array of ``element_type`` that keeps its type even when empty."""
    return f"CAST(array({', '.join(items)}) AS array<{element_type}>)"


def is_in(value: Sql, choices: Iterable[str | float]) -> Sql:
    """Check whether ``value`` is in ``choices``. Always false if ``choices`` is empty; otherwise propagates nulls."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def all_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return f"({' AND '.join(conditions) or 'true'})"
