"""Payment-scheme reliability reports over ``scheme_payments`` and ``scheme_merchants``.

Every function takes DataFrames with the declared schemas and returns a DataFrame.
Building one runs at most a small job (a size check before a broadcast); the report
itself runs when the caller acts on it. Text is compared exactly: ``'SUCCESS'`` or
``'success '`` are not successes, and lower-case currency codes are not ``'AED'``.
Repeated messages and resends count each time they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.measures import AMOUNT_TOTAL, count_when, round_ratio
from ledgerlens.operators.joins import broadcast_if_small, rollup_by_dimension
from ledgerlens.operators.periods import fill_hours, with_previous
from ledgerlens.operators.ranking import ascending, descending, first_per_group

SUCCESS = "Success"
TIMEOUT = 91
SYSTEM_ERROR = 96
# Response codes reported per scheme, with their output column names.
FAILURE_CODES = {51: "insufficient_fund", 96: "system_error"}


def scheme_success_rate(payments: DataFrame) -> DataFrame:
    """Share of each scheme's messages with status ``Success``; NULL status counts in the total."""
    per_scheme = payments.groupBy("scheme").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        count_when(F.col("status") == SUCCESS).alias("successful_transaction"),
    )
    return per_scheme.select(
        "scheme", "total_transactions", "successful_transaction",
        round_ratio("successful_transaction", "total_transactions").alias("success_rate_percentage"),
    )


def scheme_failure_codes(payments: DataFrame, codes: dict[int, str] | None = None) -> DataFrame:
    """Per scheme, the number of messages with each response code in ``codes``; zeros kept."""
    codes = FAILURE_CODES if codes is None else codes
    return payments.groupBy("scheme").agg(
        *[count_when(F.col("iso_response_code") == code).alias(name) for code, name in codes.items()])


def _hourly_counts(payments: DataFrame, code: int) -> DataFrame:
    return (payments.filter(F.col("iso_response_code") == code)
            .groupBy(F.to_date("timestamp").alias("txn_date"), F.hour("timestamp").alias("txn_hour"))
            .agg(F.count(F.lit(1)).alias("timeout_count")))


def hourly_timeout_surge(payments: DataFrame, code: int = TIMEOUT, fill_gaps: bool = False) -> DataFrame:
    """Timeouts per clock hour and the change from the previous hour.

    By default the previous hour is the previous hour *that had a timeout*, across
    days. With ``fill_gaps`` every hour between the first and last timeout is listed,
    empty ones with 0, and the previous hour is the clock hour just before.
    """
    counts = _hourly_counts(payments, code)
    if fill_gaps:
        counts = fill_hours(counts, "txn_date", "txn_hour", "timeout_count")
    ordered = with_previous(counts, ["txn_date", "txn_hour"], "timeout_count", "prev_hour_timeout")
    return ordered.select(
        "txn_date", "txn_hour", "timeout_count", "prev_hour_timeout",
        (F.col("timeout_count") - F.col("prev_hour_timeout")).alias("surge_difference"),
    )


def hourly_timeout_counts(payments: DataFrame, code: int = TIMEOUT) -> DataFrame:
    """Timeouts per clock hour that has any: txn_date, txn_hour, timeout_count."""
    return _hourly_counts(payments, code)


def high_value_system_errors(payments: DataFrame, code: int = SYSTEM_ERROR,
                             currencies: tuple[str, ...] = ("AED", "SAR"), above: float = 2000,
                             merchants_only: bool = False) -> DataFrame:
    """Each system-error payment above ``above`` in one of ``currencies``, unconverted.

    With ``merchants_only`` the distinct merchants among them instead.
    """
    hits = payments.filter(
        (F.col("iso_response_code") == code)
        & F.col("currency").isin(list(currencies))
        & (F.col("amount") > F.lit(above)))
    if merchants_only:
        return hits.select("merchant_id").distinct()
    return hits.select("merchant_id", "amount", "currency", "iso_response_code")


def _merchant_success(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per known merchant: successes, non-NULL ids, rows; joined to the merchant master."""
    per_merchant = payments.groupBy("merchant_id").agg(
        count_when(F.col("status") == SUCCESS).alias("_ok"),
        F.count("transaction_id").alias("_ids"),
        F.count(F.lit(1)).alias("_rows"),
    )
    master = broadcast_if_small(merchants.select("merchant_id", "country", "sla_target"))
    joined = per_merchant.join(master, "merchant_id")
    return joined.withColumn("success_rate", round_ratio("_ok", "_ids"))


def merchant_sla_breaches(payments: DataFrame, merchants: DataFrame, below: float | None = None,
                          min_transactions: int | None = None) -> DataFrame:
    """Merchants whose rounded success rate is under their own SLA target.

    With ``below`` a fixed threshold replaces the target, and ``min_transactions``
    requires that many matched payments.
    """
    rated = _merchant_success(payments, merchants)
    if below is None:
        cond = F.col("success_rate") < F.col("sla_target").cast("double")
    else:
        cond = F.col("success_rate") < F.lit(float(below))
    if min_transactions is not None:
        cond = cond & (F.col("_rows") >= min_transactions)
    return rated.filter(cond).select("merchant_id", "country", "sla_target", "success_rate")


def top_currency_per_country(payments: DataFrame, merchants: DataFrame, by: str = "amount") -> DataFrame:
    """Per merchant country, the currency with the largest total amount (or count with ``by="count"``).

    Ties go to the smaller currency code; amounts are summed unconverted over all statuses.
    """
    sums = rollup_by_dimension(payments, merchants, "merchant_id", ["country"], ["currency"],
                               {"tot_txn": F.lit(1), "_amount": F.col("amount")})
    per_country = sums.withColumn("tot_amount", F.round("_amount", 2))
    lead = descending("tot_amount") if by == "amount" else descending("tot_txn")
    best = first_per_group(per_country, ["country"], lead + ascending("currency"),
                           ["currency", "tot_txn", "tot_amount"])
    return best.select(
        "country", "currency", F.col("tot_txn").cast("long").alias("tot_txn"),
        F.col("tot_amount").cast(AMOUNT_TOTAL).alias("tot_amount"), F.lit(1).alias("c_rank"),
    )
