"""Column expressions shared by the reports: money totals, exact percentages, names.

All arithmetic stays in decimals and integers inside Spark's generated code. A ratio
is rounded exactly, half away from zero: the numerator and denominator are taken as
integers and the quotient is computed by integer division, so a value such as
0.124999999 never turns into 0.13 through an intermediate rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output types of rounded money totals: card and scheme amounts, and shop line values.
AMOUNT_TOTAL = "decimal(22,2)"
LINE_TOTAL = "decimal(32,2)"
_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_total(c, dtype: str = AMOUNT_TOTAL) -> Column:
    """Aggregate: sum of non-NULL money values rounded to cents; NULL if there are none."""
    return F.round(F.sum(_col(c)), 2).cast(dtype)


def line_value(quantity="quantity", unit_price="unit_price") -> Column:
    """Value of one order line, quantity times the price paid; NULL if either is NULL."""
    return _col(quantity) * _col(unit_price)


def cents(c) -> Column:
    """A money value with two decimals as an exact integer number of cents."""
    return (_col(c) * F.lit(100)).cast(_WIDE)


def round_ratio(num, den, digits: int = 2, times: int = 100) -> Column:
    """``round(num * times / den, digits)``, exact and half away from zero, as a double.

    ``num`` and ``den`` must be integral (counts, or money in cents). The result is
    NULL when ``den`` is 0 or NULL.
    """
    num, den = _col(num), _col(den)
    a = F.abs(num).cast(_WIDE)
    b = F.abs(den).cast(_WIDE)
    top = a * F.lit(2 * times * 10 ** digits) + b
    bottom = b * F.lit(2)
    quotient = ((top - top % bottom) / bottom).cast(_WIDE)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    return F.when(den != 0, (signed / F.lit(10 ** digits)).cast("double"))


def exact_mean(total, count, digits: int = 2) -> Column:
    """Mean of money values from their sum (two decimals) and non-NULL count, rounded exactly."""
    return round_ratio(cents(total), _col(count) * F.lit(100), digits=digits, times=1)


def full_name(first="first_name", last="last_name") -> Column:
    """``first || ' ' || last`` exactly as stored; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def count_when(cond: Column) -> Column:
    """Aggregate: number of rows where ``cond`` is true (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))
