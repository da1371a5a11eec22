"""Column expressions used across the reports."""

from ledgerlens.functions.measures import (
    AMOUNT_TOTAL,
    LINE_TOTAL,
    cents,
    count_when,
    exact_mean,
    full_name,
    line_value,
    money_total,
    round_ratio,
)

__all__ = [
    "AMOUNT_TOTAL",
    "LINE_TOTAL",
    "cents",
    "count_when",
    "exact_mean",
    "full_name",
    "line_value",
    "money_total",
    "round_ratio",
]
