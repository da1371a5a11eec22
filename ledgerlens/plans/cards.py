"""Card activity, fraud and chargeback reports.

Inputs are ``card_payments``, ``card_merchants``, ``cardholders``,
``card_fraud_flags`` and ``card_chargebacks`` with their declared schemas. Only the
approval and chargeback rates read ``status``; every other count and amount includes
declined payments. Repeated payment, flag and chargeback rows multiply exactly as a
relational join would, but no report materialises those pairs: the smaller side is
first reduced to one row per key with its counts and sums, then joined, so a key
repeated a million times costs one row.

Reports that only count and sum payments also take rows of ``payment_totals`` for them, so
several reports can share one pass over the payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.measures import (
    AMOUNT_TOTAL,
    cents,
    count_when,
    exact_mean,
    money_total,
    round_ratio,
)
from ledgerlens.operators.joins import broadcast_if_small, rollup_by_dimension, small_sorted
from ledgerlens.operators.periods import consecutive_month_counts
from ledgerlens.operators.ranking import top_rows

APPROVED = "approved"
DECLINED = "declined"


def payment_totals(payments: DataFrame, *by: str | Column) -> DataFrame:
    """One row for all payments alike in ``by``, for reports that need no more than that to tell them apart.

    ``amount`` is their sum; ``payment_count`` and ``amount_count`` are the payments and non-NULL amounts in it.
    """
    return payments.groupBy(*by).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payment_count"), F.count("amount").alias("amount_count"))


def disputed_payments(payments: DataFrame, flags: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Payment rows that have a fraud flag or a chargeback; reports on either need no others."""
    disputes = flags.select("transaction_id").unionByName(chargebacks.select("transaction_id"))
    return payments.join(disputes, "transaction_id", "left_semi")


def _payments_in(payments: DataFrame) -> Column:
    """How many payments a row stands for: one, unless it is a total."""
    return F.col("payment_count") if "payment_count" in payments.columns else F.lit(1).cast("long")


def _amounts_in(payments: DataFrame) -> Column:
    """How many non-NULL amounts a row stands for."""
    return F.col("amount_count") if "amount_count" in payments.columns else F.when(F.col("amount").isNotNull(), 1).otherwise(0)


def _merchant_dim(merchants: DataFrame, *columns: str) -> DataFrame:
    return broadcast_if_small(merchants.select("merchant_id", *columns))


def _flags_per_payment(flags: DataFrame) -> DataFrame:
    """Per transaction_id: flag rows and flags with a value (0 included)."""
    return flags.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_flag_rows"), F.count("fraud_flag").alias("_flags"))


def _chargebacks_per_payment(chargebacks: DataFrame) -> DataFrame:
    """Per transaction_id: chargeback rows, their summed amount and non-NULL amounts."""
    return chargebacks.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_cb_rows"),
        F.sum("chargeback_amount").alias("_cb_amount"),
        F.count("chargeback_amount").alias("_cb_amounts"),
    )


def daily_volume_and_value(payments: DataFrame, by_date: bool = False) -> DataFrame:
    """Payment count and rounded value per day of month (all months merged), or per date."""
    day = F.to_date("transaction_time") if by_date else F.dayofmonth("transaction_time")
    return payments.groupBy(day.alias("day")).agg(
        F.sum(_payments_in(payments)).alias("transaction_count"), money_total("amount").alias("transaction_value"))


def approval_rate(payments: DataFrame) -> DataFrame:
    """One row: approved and declined counts, and approved as a percentage of all rows."""
    totals = payments.agg(
        F.sum(F.when(F.col("status") == APPROVED, _payments_in(payments)).otherwise(0)).alias("approved"),
        F.sum(F.when(F.col("status") == DECLINED, _payments_in(payments)).otherwise(0)).alias("declined"),
        F.sum(_payments_in(payments)).alias("_rows"),
    )
    return totals.select("approved", "declined", round_ratio("approved", "_rows").alias("approval_rate"))


def top_merchants_by_value(payments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the largest rounded payment value; ties to the smaller id."""
    totals = payments.groupBy("merchant_id").agg(money_total("amount").alias("total_transaction"))
    return top_rows(totals, [F.desc_nulls_last("total_transaction"), F.asc_nulls_first("merchant_id")], n)


def avg_value_by_category(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Mean payment amount per merchant category; payments of unknown merchants drop."""
    per_category = rollup_by_dimension(
        payments, merchants, "merchant_id", ["category"], [],
        {"_amount": F.col("amount"), "_amounts": _amounts_in(payments)})
    return small_sorted(per_category.select("category", exact_mean("_amount", "_amounts").alias("avg_value")),
                        F.desc_nulls_last("avg_value"), "category")


def recent_daily_counts(payments: DataFrame, days: int = 30, calendar: bool = False,
                        as_of=None) -> DataFrame:
    """Payment counts per date: the ``days`` latest dates with data, or with ``calendar``
    the dates within the ``days`` calendar days ending at ``as_of``.

    ``as_of`` defaults to the latest date in the data, never the clock. A given
    ``as_of`` filters the payments before aggregating, so the scan can skip the rest.
    """
    source = payments
    if calendar and as_of is not None:
        end = F.lit(as_of).cast("date")
        source = payments.filter(
            (F.col("transaction_time") >= F.date_sub(end, days - 1).cast("timestamp_ntz"))
            & (F.col("transaction_time") < F.date_add(end, 1).cast("timestamp_ntz")))
    daily = source.groupBy(F.to_date("transaction_time").alias("day")).agg(
        F.sum(_payments_in(payments)).alias("num_of_transactions"))
    if not calendar:
        return top_rows(daily, [F.desc("day")], days)
    if as_of is None:
        # One row per date: a window over all of them is bounded by the calendar span.
        daily = daily.withColumn("_end", F.max("day").over(Window.partitionBy()))
    else:
        daily = daily.withColumn("_end", F.lit(as_of).cast("date"))
    window = F.datediff(F.col("_end"), F.col("day")).between(0, days - 1)
    return small_sorted(daily.filter(window).select("day", "num_of_transactions"), F.desc("day"))


def top_users_by_amount(payments: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users (NULL user one group) with the largest rounded payment amount."""
    totals = payments.groupBy("user_id").agg(money_total("amount").alias("total_amount"))
    return top_rows(totals, [F.desc_nulls_last("total_amount"), F.asc_nulls_first("user_id")], n)


def user_monthly_avg_value(payments: DataFrame, by_year: bool = False) -> DataFrame:
    """Mean payment amount per user and month number (years merged), or per calendar month."""
    keys = [F.col("user_id")]
    if by_year:
        keys.append(F.year("transaction_time").alias("year"))
    keys.append(F.month("transaction_time").alias("month"))
    grouped = payments.groupBy(*keys).agg(
        F.sum("amount").alias("_amount"), F.sum(_amounts_in(payments)).alias("_amounts"))
    names = ["user_id", "year", "month"] if by_year else ["user_id", "month"]
    return grouped.select(*names, exact_mean("_amount", "_amounts").alias("avg_value"))


def multi_category_users(payments: DataFrame, merchants: DataFrame, more_than: int = 5) -> DataFrame:
    """Users who paid merchants in more than ``more_than`` distinct categories."""
    joined = payments.select("user_id", "merchant_id").join(_merchant_dim(merchants, "category"), "merchant_id")
    counted = joined.groupBy("user_id").agg(F.countDistinct("category").alias("categories"))
    return counted.filter(F.col("categories") > more_than)


def early_activated_users(cardholders: DataFrame, payments: DataFrame, within_days: int = 7) -> DataFrame:
    """Cardholders whose first payment at or after signup came within ``within_days`` days.

    Payments are first reduced to each user's earliest time per date, so a heavy user
    contributes one row per active day to the join.
    """
    first_per_day = (payments.filter(F.col("user_id").isNotNull())
                     .groupBy("user_id", F.to_date("transaction_time").alias("_day"))
                     .agg(F.min("transaction_time").alias("_first")))
    holders = cardholders.select("user_id", "signup_date").filter(F.col("signup_date").isNotNull())
    after = first_per_day.join(holders, "user_id").filter(F.col("_day") >= F.col("signup_date"))
    first = after.groupBy("user_id", "signup_date").agg(F.min("_first").alias("transaction_date"))
    return (first.withColumn("days_to_transaction",
                             F.datediff(F.to_date("transaction_date"), F.col("signup_date")))
            .filter(F.col("days_to_transaction") <= within_days)
            .select("user_id", "signup_date", "transaction_date", "days_to_transaction"))


def fraud_rate(payments: DataFrame, flags: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Flags with a value as a percentage of payment rows left-joined to the flags (4 decimals).

    ``flagged`` has at least the payments with flags; without it they are looked up in ``payments``.
    """
    flagged = payments if flagged is None else flagged
    # Each payment is a row of its own, and one flagged n times is n - 1 rows more.
    more = (flagged.select("transaction_id").join(_flags_per_payment(flags), "transaction_id")
            .select((F.col("_flag_rows") - 1).alias("_rows"), "_flags"))
    totals = (payments.select(_payments_in(payments).alias("_rows"), F.lit(0).cast("long").alias("_flags")).unionByName(more)
              .agg(F.sum("_rows").alias("_rows"), F.sum("_flags").alias("_flags")))
    return totals.select(round_ratio("_flags", "_rows", digits=4).alias("fraud_rate"))


def _flagged_payments(payments: DataFrame, flags: DataFrame) -> DataFrame:
    """Payment rows that carry a flag with a value, with how many such flags they carry."""
    flagged = _flags_per_payment(flags).filter(F.col("_flags") > 0)
    return payments.select("transaction_id", "merchant_id", "amount").join(flagged, "transaction_id")


def merchant_fraud_counts(merchants: DataFrame, payments: DataFrame, flags: DataFrame) -> DataFrame:
    """Number of fraud flags on each merchant's payments, for every merchant (zeros kept)."""
    counts = _flagged_payments(payments, flags).groupBy("merchant_id").agg(F.sum("_flags").alias("_flags"))
    return (merchants.select("merchant_id", "merchant_name")
            .join(counts, "merchant_id", "left")
            .select("merchant_id", "merchant_name",
                    F.coalesce(F.col("_flags"), F.lit(0)).cast("long").alias("fraud_count")))


def fraud_value_by_category(merchants: DataFrame, payments: DataFrame, flags: DataFrame) -> DataFrame:
    """Total amount of flagged payments per category; a payment flagged twice counts twice."""
    per_category = rollup_by_dimension(_flagged_payments(payments, flags), merchants, "merchant_id", ["category"],
                                       [], {"_amount": F.col("amount") * F.col("_flags")})
    return small_sorted(
        per_category.select("category", F.round("_amount", 2).cast(AMOUNT_TOTAL).alias("fraud_amount")),
        F.desc_nulls_last("fraud_amount"), "category")


def repeat_fraud_users(cardholders: DataFrame, payments: DataFrame, flags: DataFrame,
                       min_count: int = 3) -> DataFrame:
    """Cardholders with at least ``min_count`` fraud flags on their payments."""
    flagged = _flags_per_payment(flags).filter(F.col("_flags") > 0)
    per_user = (payments.select("transaction_id", "user_id")
                .join(flagged, "transaction_id")
                .groupBy("user_id")
                .agg(F.sum("_flags").alias("fraud_count")))
    holders = cardholders.select("user_id")
    return (per_user.join(holders, "user_id")
            .select("user_id", F.col("fraud_count").cast("long").alias("fraud_count"))
            .filter(F.col("fraud_count") >= min_count))


def chargeback_rate(chargebacks: DataFrame, payments: DataFrame) -> DataFrame:
    """Chargeback rows left-joined to payments, per 100 joined rows on approved payments.

    This is the original form of the metric and is at least 100 whenever defined;
    ``chargeback_rate_of_approved`` gives chargebacks per 100 approved payments.
    """
    per_tx = _chargebacks_per_payment(chargebacks).select("transaction_id", "_cb_rows")
    payments_hit = (payments.select("transaction_id", "status")
                    .join(per_tx.select("transaction_id"), "transaction_id", "left_semi")
                    .groupBy("transaction_id")
                    .agg(F.count(F.lit(1)).alias("_pay_rows"),
                         count_when(F.col("status") == APPROVED).alias("_approved")))
    joined = per_tx.join(payments_hit, "transaction_id", "left")
    totals = joined.agg(
        F.sum(F.col("_cb_rows") * F.coalesce(F.col("_pay_rows"), F.lit(1))).alias("_rows"),
        F.sum(F.col("_cb_rows") * F.coalesce(F.col("_approved"), F.lit(0))).alias("_approved"),
    )
    return totals.select(round_ratio("_rows", "_approved", digits=4).alias("chargeback_rate"))


def chargeback_rate_of_approved(chargebacks: DataFrame, payments: DataFrame) -> DataFrame:
    """All chargeback rows per 100 approved payment rows (4 decimals)."""
    tallies = chargebacks.select(F.lit(1).alias("_cb"), F.lit(0).alias("_ok")).unionByName(
        payments.select(F.lit(0).alias("_cb"), (F.col("status") == APPROVED).cast("int").alias("_ok")))
    totals = tallies.agg(F.sum("_cb").alias("_cb"), F.sum(F.coalesce(F.col("_ok"), F.lit(0))).alias("_ok"))
    return totals.select(round_ratio("_cb", "_ok", digits=4).alias("chargeback_rate"))


def _charged_payments(chargebacks: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows with chargebacks, each with the summed amount of its transaction's chargebacks."""
    per_tx = _chargebacks_per_payment(chargebacks)
    return payments.select("transaction_id", "merchant_id").join(per_tx, "transaction_id")


def merchant_chargeback_totals(chargebacks: DataFrame, payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Total chargeback amount per merchant (by id; two merchants sharing a name stay apart)."""
    per_merchant = (_charged_payments(chargebacks, payments)
                    .groupBy("merchant_id").agg(F.sum("_cb_amount").alias("_cb_amount")))
    return (per_merchant.join(_merchant_dim(merchants, "merchant_name"), "merchant_id")
            .select("merchant_name", F.round("_cb_amount", 2).cast(AMOUNT_TOTAL).alias("total_chargeback")))


def category_chargeback_rate(chargebacks: DataFrame, payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each category's share of all chargeback money, from totals rounded to cents."""
    per_category = rollup_by_dimension(_charged_payments(chargebacks, payments), merchants, "merchant_id",
                                       ["category"], [], {"_amount": F.col("_cb_amount")})
    totals = per_category.withColumn("_total", F.round("_amount", 2))
    # One row per category: the window over all of them is small.
    shares = totals.withColumn("_all", F.sum("_total").over(Window.partitionBy()))
    return (shares.sortWithinPartitions(F.desc_nulls_last("_total"), "category")
            .select("category", round_ratio(cents("_total"), cents("_all")).alias("chargeback_rate")))


def category_chargeback_rate_of_approved(chargebacks: DataFrame, payments: DataFrame,
                                         merchants: DataFrame) -> DataFrame:
    """Chargebacks per 100 approved payments within each merchant category."""
    per_tx = _chargebacks_per_payment(chargebacks).select("transaction_id", "_cb_rows")
    # Only payments with chargebacks are joined; all approved ones are counted beside them.
    charged = payments.select("transaction_id", "merchant_id").join(per_tx, "transaction_id")
    rows = (payments.select("merchant_id", "status", F.lit(0).cast("long").alias("_cb_rows"))
            .unionByName(charged.select("merchant_id", F.lit(None).cast("string").alias("status"), "_cb_rows")))
    per_category = rollup_by_dimension(
        rows, merchants, "merchant_id", ["category"], [],
        {"_cb": F.col("_cb_rows"),
         "_ok": F.when(F.col("status") == APPROVED, 1).otherwise(0)})
    return small_sorted(per_category.select("category", round_ratio("_cb", "_ok").alias("chargeback_rate")),
                        F.desc_nulls_last("chargeback_rate"), "category")


def monthly_active_users(payments: DataFrame) -> DataFrame:
    """Exact distinct non-NULL users per calendar month."""
    return (payments.groupBy(F.year("transaction_time").alias("year"),
                             F.month("transaction_time").alias("month"))
            .agg(F.countDistinct("user_id").alias("active_users")))


def monthly_active_users_approx(payments: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct users per calendar month estimated with HyperLogLog++ sketches.

    Each task keeps a fixed-size sketch per month instead of the set of users, so
    memory and shuffle stay constant however many users there are.
    """
    return (payments.groupBy(F.year("transaction_time").alias("year"),
                             F.month("transaction_time").alias("month"))
            .agg(F.approx_count_distinct("user_id", relative_error).cast("double")
                 .alias("active_users_estimate")))


def monthly_retention(payments: DataFrame) -> DataFrame:
    """Users active in a calendar month and again in the next, labelled by the first month."""
    counts = consecutive_month_counts(payments, "user_id", "transaction_time")
    return small_sorted(
        counts.select("retained_users", F.month("month").alias("month"), F.year("month").alias("year")),
        "year", "month")


def monthly_retention_by_start(payments: DataFrame) -> DataFrame:
    """As ``monthly_retention``, with the first month's start date as ``yyyy-MM-01`` text."""
    counts = consecutive_month_counts(payments, "user_id", "transaction_time")
    return small_sorted(counts, "month").select(
        "retained_users", F.date_format("month", "yyyy-MM-dd").alias("month"))


def user_spend_spikes(payments: DataFrame, above_pct: float = 200, adjacent: bool = False) -> DataFrame:
    """User-months after which the user's next active month's spend rose by over ``above_pct`` percent.

    With ``adjacent`` the next active month must be the very next calendar month.
    Payments are summed per user and month before the per-user window, so each
    user's window holds at most one row per month.
    """
    monthly = payments.groupBy(
        "user_id", F.year("transaction_time").alias("year"), F.month("transaction_time").alias("month")
    ).agg(money_total("amount").alias("total_transaction"))
    per_user = Window.partitionBy("user_id").orderBy("year", "month")
    stepped = (monthly
               .withColumn("next_month_spend", F.lead("total_transaction").over(per_user))
               .withColumn("_next_index", F.lead(F.col("year") * 12 + F.col("month")).over(per_user)))
    rated = stepped.withColumn(
        "percentage_increase",
        round_ratio(cents(F.col("next_month_spend") - F.col("total_transaction")), cents("total_transaction")))
    cond = F.col("percentage_increase") > F.lit(float(above_pct))
    if adjacent:
        cond = cond & (F.col("_next_index") == F.col("year") * 12 + F.col("month") + 1)
    return rated.filter(cond).select(
        "user_id", "year", "month", "total_transaction",
        F.col("next_month_spend").cast(AMOUNT_TOTAL).alias("next_month_spend"), "percentage_increase")


def category_revenue_share(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Payment value per category and its percentage of the total, from unrounded sums."""
    per_category = rollup_by_dimension(payments, merchants, "merchant_id", ["category"], [],
                                       {"_amount": F.col("amount")})
    # One row per category: the window over all of them is small.
    shares = per_category.withColumn("_all", F.sum("_amount").over(Window.partitionBy()))
    return shares.select(
        "category",
        F.round("_amount", 2).cast(AMOUNT_TOTAL).alias("revenue"),
        round_ratio(cents("_amount"), cents("_all")).alias("category_contribution"),
    )


def signup_cohort_retention(cardholders: DataFrame, payments: DataFrame) -> DataFrame:
    """Cardholders of each signup month who pay in the same month and in each later one.

    Payments before the signup date don't count. They are first reduced to each user's
    latest payment per month, which is after signup if any of the month's is.
    """
    holders = cardholders.where(F.col("signup_date").isNotNull()).select(
        "user_id", "signup_date", F.trunc("signup_date", "month").alias("signup_month"))
    months = payments.where(F.col("user_id").isNotNull()).groupBy(
        "user_id", F.trunc(F.to_date("transaction_time"), "month").alias("_month")).agg(F.max("transaction_time").alias("_last"))
    since = (F.year("_month") - F.year("signup_month")) * 12 + F.month("_month") - F.month("signup_month")
    active = (holders.join(months, "user_id").where(F.col("_last") >= F.col("signup_date").cast("timestamp_ntz"))
              .groupBy("signup_month", since.alias("months_since_signup")).agg(F.count(F.lit(1)).alias("active_users")))
    sizes = holders.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "signup_month").select(
        "signup_month", "months_since_signup", "cohort_size", "active_users",
        round_ratio("active_users", "cohort_size").alias("retention_rate"))


def card_payment_facts(payments: DataFrame, cardholders: DataFrame, merchants: DataFrame, flags: DataFrame,
                       chargebacks: DataFrame) -> DataFrame:
    """Every card payment once, with its cardholder, merchant, fraud flags and chargebacks.

    Payments of unknown users or merchants stay; repeated flags and chargebacks are
    counted but never multiply a payment.
    """
    flagged = _flags_per_payment(flags).select("transaction_id", "_flags")
    return (payments.dropDuplicates(["transaction_id"])
            .join(flagged, "transaction_id", "left")
            .join(_chargebacks_per_payment(chargebacks), "transaction_id", "left")
            .join(cardholders.select("user_id", "signup_date"), "user_id", "left")
            .join(_merchant_dim(merchants, "merchant_name", "category", "country"), "merchant_id", "left")
            .select("transaction_id", "user_id", "merchant_id", "transaction_time", "amount", "status",
                    "signup_date", "merchant_name", "category", "country",
                    F.coalesce("_flags", F.lit(0).cast("long")).alias("fraud_flags"),
                    F.coalesce("_cb_rows", F.lit(0).cast("long")).alias("chargebacks"),
                    F.col("_cb_amount").cast(AMOUNT_TOTAL).alias("chargeback_amount")))


def merchant_statements(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Approved payments, chargebacks and net amount per merchant and calendar month.

    A repeated payment counts once, every chargeback counts, and chargebacks without a
    known payment stand under a NULL merchant.
    """
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    nothing = F.lit(0).cast("decimal(12,2)")
    month = F.trunc(F.to_date("transaction_time"), "month").alias("month")
    approved = (payments.where(F.col("status") == APPROVED).dropDuplicates(["transaction_id"])
                .select("merchant_id", month, one.alias("_ok"), F.coalesce("amount", nothing).alias("_in"),
                        none.alias("_cb"), nothing.alias("_out")))
    owners = (payments.select("transaction_id", "merchant_id")
              .join(chargebacks.select("transaction_id"), "transaction_id", "left_semi").dropDuplicates(["transaction_id"]))
    charged = chargebacks.join(owners, "transaction_id", "left").select(
        "merchant_id", F.trunc("chargeback_date", "month").alias("month"), none.alias("_ok"), nothing.alias("_in"),
        one.alias("_cb"), F.coalesce("chargeback_amount", nothing).alias("_out"))
    totals = approved.unionByName(charged).groupBy("merchant_id", "month").agg(
        F.sum("_ok").alias("approved_count"), F.sum("_in").cast(AMOUNT_TOTAL).alias("approved_amount"),
        F.sum("_cb").alias("chargeback_count"), F.sum("_out").cast(AMOUNT_TOTAL).alias("chargeback_amount"))
    return totals.withColumn("net_amount", (F.col("approved_amount") - F.col("chargeback_amount")).cast("decimal(23,2)"))
