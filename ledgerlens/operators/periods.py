"""Calendar-period operators: previous-period change, hour grids and retention.

Period tables (one row per hour or month) are bounded by the calendar span of the
data, not by its volume, so a window over all of them is cheap even at full scale.
Per-user work is always aggregated to one row per user and month before any window
or set operation, which bounds each user's group by the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH = "1970-01-01"


def with_previous(periods: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the preceding row in ``order`` (a bounded period table)."""
    return periods.withColumn(name, F.lag(value).over(Window.orderBy(*order)))


def hour_index(day: Column, hour: Column) -> Column:
    """Hours since the epoch for a calendar date and an hour 0 to 23."""
    return F.datediff(day, F.lit(EPOCH).cast("date")).cast("long") * F.lit(24) + hour.cast("long")


def fill_hours(counts: DataFrame, day: str, hour: str, value: str) -> DataFrame:
    """Every clock hour from the first to the last in ``counts``, ``value`` 0 where absent.

    ``counts`` has one row per (``day``, ``hour``). The grid is generated from the
    span's two ends, so it grows with the calendar span only.
    """
    idx = counts.select(hour_index(F.col(day), F.col(hour)).alias("_h"), F.col(value))
    grid = idx.agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("_h"))
    filled = grid.join(idx, "_h", "left")
    return filled.select(
        F.date_add(F.lit(EPOCH).cast("date"), F.floor(F.col("_h") / 24).cast("int")).alias(day),
        F.pmod("_h", F.lit(24)).cast("int").alias(hour),
        F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value),
    )


def consecutive_month_counts(events: DataFrame, user: str, ts: str) -> DataFrame:
    """Per month start ``month``: distinct users active in that month and in the next one.

    One shuffle: each user's set of active month starts is built with a partial
    aggregation (at most one entry per calendar month), then every month whose
    successor is in the set counts the user once. NULL users never count.
    """
    months = (events.filter(F.col(user).isNotNull())
              .groupBy(user)
              .agg(F.collect_set(F.trunc(F.col(ts).cast("date"), "month")).alias("_months")))
    kept = months.select(
        F.explode(F.filter("_months", lambda m: F.array_contains("_months", F.add_months(m, 1)))).alias("month"))
    return kept.groupBy("month").agg(F.count(F.lit(1)).alias("retained_users"))
