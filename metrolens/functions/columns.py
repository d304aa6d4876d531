"""Column expressions shared by the scorecards: guarded ratios, labels and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_null(numerator: Column, divisor: Column) -> Column:
    """numerator / divisor as a double; NULL when either is NULL or the divisor is 0."""
    return F.when(divisor != 0, numerator.cast("double") / divisor.cast("double"))


def smoothed_ratio(numerator: Column, divisor: Column, smoothing: float, smooth_numerator: bool) -> Column:
    """(numerator [+ s]) / (divisor + s): finite whenever the divisor is not negative."""
    num = numerator.cast("double") + F.lit(float(smoothing)) if smooth_numerator else numerator.cast("double")
    return num / (divisor.cast("double") + F.lit(float(smoothing)))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def labelled_by_cuts(value: Column, cuts: list[tuple[str, str, float]], otherwise: str) -> Column:
    """First matching strict cut wins; a NULL value falls through to ``otherwise``.

    ``cuts`` holds (label, '>' or '<', threshold) in priority order.
    """
    expr = None
    for label, op, threshold in cuts:
        cond = value > F.lit(threshold) if op == ">" else value < F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def rescale(value: Column, lo: Column, hi: Column) -> Column:
    """(value - lo) / (hi - lo), and 0.5 when the range is empty (all values equal)."""
    v, lo_d, hi_d = value.cast("double"), lo.cast("double"), hi.cast("double")
    return F.when(hi_d == lo_d, F.lit(0.5)).otherwise((v - lo_d) / (hi_d - lo_d))


def percent_text(share: Column, decimals: int = 1) -> Column:
    """A share such as 0.4301 as '43.0%'."""
    return F.format_string(f"%.{decimals}f%%", share * F.lit(100.0))
