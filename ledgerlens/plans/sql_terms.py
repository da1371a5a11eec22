"""Expression templates for the DuckDB reference SQL of the reports.

The reference SQL states each report as the plain relational query (joins as
written, no pre-aggregation), so comparing it with the Spark plan checks that the
plan's rewrites keep the answer. DuckDB divides decimals as doubles, so exact
percentages are written with integer division on ``HUGEINT``.
"""

from __future__ import annotations


def pct(num: str, den: str, digits: int = 2, times: int = 100) -> str:
    """SQL for ``round(num * times / den, digits)`` exactly, half away from zero, as DOUBLE.

    ``num`` and ``den`` must be integral; the value is NULL when ``den`` is 0 or NULL.
    """
    a = f"CAST(({num}) AS HUGEINT)"
    b = f"CAST(({den}) AS HUGEINT)"
    quotient = f"((2 * abs({a}) * {times * 10 ** digits} + abs({b})) // (2 * abs({b})))"
    return (f"(CASE WHEN {b} <> 0 THEN CAST(sign({a}) * sign({b}) * {quotient} AS DOUBLE) "
            f"/ {10 ** digits} END)")


def cents(expr: str) -> str:
    """SQL for a two-decimal money value as an integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def mean(total: str, count: str) -> str:
    """SQL for a mean of money values from their sum and count, rounded exactly to cents."""
    return pct(cents(total), f"({count}) * 100", digits=2, times=1)


LINE = "(i.quantity * i.unit_price)"
