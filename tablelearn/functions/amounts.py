"""Expressions for zero-inflated amounts."""

from tablelearn.functions.sql import Sql, literal


def nonzero_label(amount: Sql) -> Sql:
    """Return a binary label: 0.0 for a zero amount, 1.0 for a nonzero amount, and null for null or NaN."""
    return f"if(isnan({amount}), NULL, double({amount} != 0))"


def gate_prediction(gate: Sql, value: Sql) -> Sql:
    """Return exactly 0.0 where ``gate`` is 0, regardless of ``value``. Otherwise return ``value`` unchanged."""
    return f"if({gate} = 0, 0D, {value})"


def correct_for_undersampling(probability: Sql, zero_sample_rate: float) -> Sql:
    """Recalibrate the probability of a nonzero amount after training with zeros sampled at ``zero_sample_rate``."""
    scaled = f"{literal(zero_sample_rate)} * {probability}"
    return f"({scaled} / ({scaled} + 1 - {probability}))"
