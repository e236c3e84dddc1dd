"""Null handling, range checks, rounding and formatting for measurements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, format_string, when

from rotorwatch.schema import SENSOR_RANGES


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null so they do not propagate through aggregates."""
    return expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")


def in_range(sensor: str) -> Column:
    """Check that a sensor value is in its allowed range (inclusive); false for null and NaN."""
    low, high = SENSOR_RANGES[sensor]
    return expr(f"{sensor} IS NOT NULL AND {sensor} >= {low} AND {sensor} <= {high}")


def round_half_up(value: str, scale: int = 2) -> Column:
    """Round half away from zero, first to six decimal places and then to `scale`.

    The first step absorbs floating-point summation error, so a reported mean does not depend
    on how its rows were partitioned or batched.
    """
    return expr(f"round(round({value}, 6), {scale})")


def format_fixed_point(value: str, scale: int) -> Column:
    """Format the rounded value with exactly `scale` decimal places; null if it is not finite."""
    formatted = format_string(f"%.{scale}f", round_half_up(value, scale))
    return when(finite_or_null(value).isNotNull(), formatted)


def mapped(
    key: str, mapping: Mapping[int, float | str], default: str | None = None
) -> Column:
    """Look up `key` in a small static mapping using a CASE expression; null keys yield null."""
    cases = " ".join(
        f"WHEN {key} = {k} THEN {_sql_literal(mapping[k])}" for k in mapping
    )
    return expr(f"CASE {cases} WHEN {key} IS NOT NULL THEN {_sql_literal(default)} END")


def concat_flag_names(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true flags, in order; an empty string if none."""
    return concat_ws(",", *[when(flag, name) for name, flag in flags.items()])


def _sql_literal(value: float | str | None) -> str:
    if value is None:
        return "NULL"
    return f"{value!r}D" if isinstance(value, float) else repr(value)
