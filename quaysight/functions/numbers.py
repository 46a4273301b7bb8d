"""Exact rounding of means and ratios.

Reported means and percentages are rounded half away from zero. Computing them
from integer sums (cents, counts) with integer division keeps ties exact at any
row count, where a floating-point mean could land just under a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unscaled(col: Column, scale: int) -> Column:
    """A value with `scale` decimals as a LONG count of its smallest unit (e.g. cents)."""
    return F.round(col.cast("double") * F.lit(10.0**scale)).cast("long")


def _half_up(num: str, den: str, places: int) -> Column:
    return F.expr(
        f"CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN CAST(NULL AS DOUBLE) ELSE "
        f"CAST(sign({num}) * ((2 * abs({num}) + {den}) div (2 * {den})) AS DOUBLE) / {10**places} END"
    )


def ratio_half_up(num: str, den: str, places: int, factor: int = 1) -> Column:
    """factor * num / den rounded half away from zero to `places`; num, den are LONG column names."""
    return _half_up(f"(CAST({num} AS DECIMAL(38,0)) * {factor * 10**places})", den, places)


def mean_half_up(units_sum: str, count: str, scale: int, places: int) -> Column:
    """Mean of values given by the sum of their units of 10^-scale, rounded to `places`."""
    up = 10 ** max(places - scale, 0)
    down = 10 ** max(scale - places, 0)
    return _half_up(f"(CAST({units_sum} AS DECIMAL(38,0)) * {up})", f"({count} * {down})", places)
