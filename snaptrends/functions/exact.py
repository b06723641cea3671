"""Exact rounding of means and differences of means.

Means of gauges are rounded to the nearest integer with halves away from zero.  A
double ``avg`` gets ties wrong (4/3 - 5/6 is 0.5 exactly but 0.49999... in floating
point), so the jobs carry integer sums and counts and round ``p / q`` in
``decimal(38,0)``, where integral division is exact and 64-bit sums cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _name(col: str) -> str:
    return "`" + col.replace("`", "``") + "`"


def _ratio_sql(p: str, q: str) -> str:
    # q > 0: round(p / q) = sign(p) * ((2|p| + q) div 2q)
    return (f"CASE WHEN {q} IS NULL OR {q} = 0 OR {p} IS NULL THEN NULL "
            f"WHEN {p} >= 0 THEN CAST((2 * {p} + {q}) div (2 * {q}) AS BIGINT) "
            f"ELSE -CAST((2 * (-{p}) + {q}) div (2 * {q}) AS BIGINT) END")


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """``round(numerator / denominator)`` exactly, halves away from zero (column names)."""
    p = f"CAST({_name(numerator)} AS {_DEC})"
    q = f"CAST({_name(denominator)} AS {_DEC})"
    return F.expr(_ratio_sql(p, q))


def rounded_mean(total: str, count: str) -> Column:
    """The rounded mean of values whose sum is ``total`` over ``count`` rows."""
    return rounded_ratio(total, count)


def rounded_mean_difference(sum_a: str, n_a: str, sum_b: str, n_b: str) -> Column:
    """``round(sum_a / n_a - sum_b / n_b)`` exactly: the difference is rounded once."""
    sa, na = f"CAST({_name(sum_a)} AS {_DEC})", f"CAST({_name(n_a)} AS {_DEC})"
    sb, nb = f"CAST({_name(sum_b)} AS {_DEC})", f"CAST({_name(n_b)} AS {_DEC})"
    p = f"({sa} * {nb} - {sb} * {na})"
    q = f"({na} * {nb})"
    return F.expr(_ratio_sql(p, q))
