"""One clean row per payment attempt from raw scheme messages."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.streaming.jobs import latest_per_key

STATUSES = ("Success", "Failed", "Pending")


def plain(text: str | Column) -> Column:
    """``text`` without outer spaces and with A to Z as a to z; texts alike in this are variants of one."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def clean_scheme_payments(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each attempt's latest message, with status, currency and merchant in their usual spelling.

    A merchant that the list lacks becomes the only one there that it is a variant of. Unknown
    merchants, other statuses and NULLs stay. Cleaning the result again changes nothing.
    """
    latest = latest_per_key(payments)
    listed = merchants.select(F.col("merchant_id").alias("_listed")).distinct()
    exact = broadcast_if_small(listed)
    alike = broadcast_if_small(listed.groupBy(plain("_listed").alias("_plain")).agg(F.min("_listed").alias("_only"), F.count(F.lit(1)).alias("_n"))
                               .where("_n = 1").drop("_n"))
    status = F.coalesce(*(F.when(plain("status") == word.lower(), word) for word in STATUSES), "status")
    cleaned = (latest.join(exact, F.col("merchant_id") == F.col("_listed"), "left")
               .join(alike, plain("merchant_id") == F.col("_plain"), "left")
               .withColumns({"merchant_id": F.coalesce("_listed", "_only", "merchant_id"), "status": status,
                             "currency": F.translate(F.trim("currency"), ascii_lowercase, ascii_uppercase)}))
    return cleaned.select(*payments.columns)
