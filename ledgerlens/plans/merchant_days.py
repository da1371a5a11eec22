"""Daily card totals per merchant that grow with each month's arrivals, and stored summaries of amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.versions import publish, remove_version, table_root, versions, write_version

#: Items of a daily summary; about 0.3% of the ranks it gives are off, and its size stays bounded.
SUMMARY_ITEMS = 1024

FRACTIONS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

#: What the daily totals are once every month is applied.
MERCHANT_DAY_TOTALS_SQL = """
SELECT CAST(transaction_time AS DATE) AS txn_date, merchant_id, count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM (SELECT DISTINCT * FROM card_payments) GROUP BY ALL
"""


def _month(version: str) -> str:
    return version.rsplit("-", 1)[1]


def add_month(payments: DataFrame, table: str, month: str) -> None:
    """Apply the payments that arrived in ``month`` (such as ``202403``) to the totals in ``table``.

    What a month's arrivals add to each day is a version of its own, in place of an earlier one
    for the same month, so applying it again changes nothing. Payments that come late correct
    the days they were made on; no other day, and no other month's payments, are touched.
    """
    spark = payments.sparkSession
    first = F.to_date(F.lit(f"{month}01"), "yyyyMMdd").cast("timestamp_ntz")
    arrived = payments.where((F.col("received_at") >= first) & (F.col("received_at") < first + F.expr("interval 1 month")))
    added = (arrived.dropDuplicates(["transaction_id"])
             .groupBy(F.col("transaction_time").cast("date").alias("txn_date"), "merchant_id")
             .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("total_amount")))
    write_version(added, table_root(spark, table), month)


def merchant_day_totals(spark: SparkSession, table: str) -> DataFrame:
    """Payments and their total amount per day and merchant, from all months applied to ``table``."""
    newest = {_month(path): path for path in versions(spark, table_root(spark, table))}  # later versions come last
    if not newest:
        return spark.createDataFrame([], "txn_date date, merchant_id bigint, payment_count bigint, total_amount decimal(22,2)")
    return (spark.read.parquet(*newest.values()).groupBy("txn_date", "merchant_id")
            .agg(F.sum("payment_count").alias("payment_count"), F.sum("total_amount").cast("decimal(22,2)").alias("total_amount")))


def _arrival_month() -> Column:
    return F.date_format("received_at", "yyyyMM").alias("month")


def arrival_months(payments: DataFrame) -> list[str]:
    """Months in which payments arrived, oldest first."""
    months = payments.select(_arrival_month()).distinct()
    return sorted(row["month"] for row in months.collect())  # bounded by the calendar


def refresh_merchant_day_totals(payments: DataFrame, table: str) -> DataFrame:
    """Apply every month of arrivals to ``table``, oldest first, each in a run of its own; returns the totals.

    Spark skips no Parquet pages by a timestamp without zone, so runs read a copy with the month as text:
    where payments are stored roughly as they came, a run skips most of the other months' pages.
    """
    spark = payments.sparkSession
    months = arrival_months(payments)
    dated = payments.select("transaction_id", "merchant_id", "transaction_time", "amount", "received_at", _arrival_month())
    copy = write_version(dated, f"{table_root(spark, table)}_arrivals")
    try:
        arrivals = spark.read.schema(dated.schema).parquet(copy)
        for month in months:
            add_month(arrivals.where(F.col("month") == month), table, month)
    finally:
        remove_version(spark, copy)
    return merchant_day_totals(spark, table)


def daily_amount_summaries(payments: DataFrame) -> DataFrame:
    """One sketch of the payment amounts per merchant and day; its size doesn't grow with their number."""
    once = payments.where("amount is not null").dropDuplicates(["transaction_id"])
    cents = (F.col("amount") * 100).cast("bigint")
    return (once.groupBy("merchant_id", F.col("transaction_time").cast("date").alias("txn_date"))
            .agg(F.count(F.lit(1)).alias("payment_count"), F.kll_sketch_agg_bigint(cents, F.lit(SUMMARY_ITEMS)).alias("amounts")))


def merchant_amount_percentiles(summaries: DataFrame) -> DataFrame:
    """Amounts at the fractions 0.5, 0.9 and 0.99 per merchant and month, from daily summaries alone."""
    months = (summaries.groupBy("merchant_id", F.trunc("txn_date", "month").alias("month"))
              .agg(F.sum("payment_count").alias("payment_count"), F.kll_merge_agg_bigint("amounts", F.lit(SUMMARY_ITEMS)).alias("amounts")))
    found = [(F.kll_sketch_get_quantile_bigint("amounts", F.lit(fraction)) / F.lit(100)).cast("decimal(12,2)").alias(name)
             for name, fraction in FRACTIONS.items()]
    return months.select("merchant_id", "month", "payment_count", *found)


def merchant_amount_percentiles_job(payments: DataFrame, table: str) -> DataFrame:
    """Write the daily summaries to ``table``, in place of earlier ones, and answer the months from it."""
    return merchant_amount_percentiles(publish(daily_amount_summaries(payments), table))
