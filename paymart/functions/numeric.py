"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, to_type: str = "bigint") -> Column:
    """Round a decimal to a whole number, ties away from zero (256.5 -> 257,
    -12.5 -> -13), then cast.  ``F.round`` on decimals uses HALF_UP, which is
    exactly half-away-from-zero; ``bround`` would round ties to even."""
    return F.round(c, 0).cast(to_type)


def ratio_half_away(numerator: Column, denominator: Column) -> Column:
    """The quotient of two counts rounded half up, in whole numbers only."""
    return F.call_function("div", numerator * 2 + denominator, denominator * 2).cast("bigint")


def wall_clock_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of the
    session and Python time zones (a datetime literal would pass through
    both)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
