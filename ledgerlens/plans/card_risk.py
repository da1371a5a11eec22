"""Signs of card fraud: quick successions of payments, points of breach, and a learned risk score.

A payment whose row is repeated counts once throughout; repeated rows are exact copies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.sequences import before_each, micros, with_runs

MINUTE = 60_000_000  # microseconds

#: Flags count for training from this many days before the cutoff on; earlier ones are history.
TRAINING_DAYS = 120


def card_payment_bursts(payments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of two or more payments of a user, each at most ``gap_minutes`` after the one before."""
    once = payments.where("user_id is not null").dropDuplicates(["transaction_id"]).withColumn("_at", micros("transaction_time"))
    runs = with_runs(once, "user_id", "_at", gap_minutes * MINUTE)
    return (runs.groupBy("user_id", "run")
            .agg(F.min("transaction_time").alias("burst_start"), F.max("transaction_time").alias("burst_end"),
                 F.count(F.lit(1)).alias("payment_count"), F.countDistinct("merchant_id").alias("merchant_count"),
                 F.sum("amount").cast("decimal(22,2)").alias("total_amount"))
            .where("payment_count > 1").drop("run"))


def card_velocity(payments: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Every payment with the number and amount of its user's payments in the minutes before.

    Payments at the very same time aren't earlier. Where the user is unknown, both are NULL.
    """
    once = payments.dropDuplicates(["transaction_id"]).select("transaction_id", "user_id", "transaction_time", "amount")
    known = before_each(once.where("user_id is not null").withColumn("_at", micros("transaction_time")), "user_id", "_at", window_minutes * MINUTE,
                        {"earlier_count": F.count(F.lit(1)), "earlier_amount": F.sum("amount")})
    columns = ["transaction_id", "user_id", "transaction_time"]
    unknown = once.where("user_id is null").select(*columns, F.lit(None).cast("bigint").alias("earlier_count"), F.lit(None).cast("decimal(22,2)").alias("earlier_amount"))
    return known.select(*columns, "earlier_count", F.coalesce("earlier_amount", F.lit(0)).cast("decimal(22,2)").alias("earlier_amount")).union(unknown)


def _flagged(flags: DataFrame) -> DataFrame:
    return flags.where("fraud_flag is not null").select("transaction_id").distinct()


def breach_point_merchants(payments: DataFrame, flags: DataFrame, window_days: int = 30) -> DataFrame:
    """Per merchant, the users who paid there in the ``window_days`` before their first fraud, and their share."""
    known = payments.where("user_id is not null")
    first = known.join(_flagged(flags), "transaction_id").groupBy("user_id").agg(F.min("transaction_time").alias("_fraud"))
    soon = (F.col("transaction_time") < F.col("_fraud")) & (F.col("transaction_time") >= F.col("_fraud") - F.expr(f"interval {window_days * 24} hours"))
    visits = (known.join(broadcast_if_small(first), "user_id", "left")
              .groupBy("merchant_id", "user_id").agg(F.max(F.when(soon, 1).otherwise(0)).alias("_exposed")))
    return (visits.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("user_count"), F.sum("_exposed").alias("exposed_count"))
            .withColumn("exposed_share", F.col("exposed_count") / F.col("user_count")))


def _history(before: DataFrame, key: str, usual: Column) -> DataFrame:
    """Per ``key``, what its payments show so far: their fraud rate, drawn towards the usual one, and number."""
    seen = before.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum("flagged").alias("_flags"), F.avg("amount").cast("double").alias("_mean"))
    return seen.select(key, F.log((F.col("_flags") + usual * 20) / (F.col("_n") + 20)).alias(f"{key}_rate"),
                       F.log1p("_n").alias(f"{key}_count"), F.log1p(F.greatest("_mean", F.lit(0.0))).alias(f"{key}_amount"))


FEATURES = ["user_id_rate", "user_id_count", "merchant_id_rate", "size", "size_for_user", "night"]


def _features(payments: DataFrame, before: DataFrame, usual: float) -> DataFrame:
    """What is known about each payment when it is made, from it and the payments ``before``."""
    rate = F.lit(usual)
    joined = (payments.join(_history(before, "user_id", rate), "user_id", "left")
              .join(broadcast_if_small(_history(before, "merchant_id", rate)), "merchant_id", "left"))
    size = F.log1p(F.greatest(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), F.lit(0.0)))
    unknown = {"user_id_rate": F.log(rate), "merchant_id_rate": F.log(rate), "user_id_count": F.lit(0.0), "user_id_amount": size}
    return (joined.withColumns({name: F.coalesce(name, other) for name, other in unknown.items()})
            .withColumns({"size": size, "size_for_user": size - F.col("user_id_amount"), "night": (F.hour("transaction_time") < 6).cast("double")}))


def fraud_risk_scores(payments: DataFrame, flags: DataFrame, cutoff: str = "2024-07-01 00:00:00", training_days: int = TRAINING_DAYS) -> DataFrame:
    """A risk from 0 to 1 for every payment from ``cutoff`` on, learned from earlier payments and their flags.

    A logistic regression learns from the ``training_days`` before the cutoff how flags follow
    from what was known by their start: the fraud rates of the user and the merchant, the
    amount, also against the user's usual one, and the hour. Payments at or after the cutoff,
    and their flags, teach nothing. If there is nothing to learn from, all scores are equal.
    """
    once = payments.dropDuplicates(["transaction_id"])
    end = F.lit(datetime.fromisoformat(cutoff)).cast("timestamp_ntz")
    start = end - F.expr(f"interval {training_days} days")
    earlier = (once.where(F.col("transaction_time") < end).join(_flagged(flags).withColumn("_flag", F.lit(1)), "transaction_id", "left")
               .withColumn("flagged", F.coalesce("_flag", F.lit(0))).drop("_flag"))
    new = once.where(F.col("transaction_time") >= end)
    history, taught = earlier.where(F.col("transaction_time") < start), earlier.where(F.col("transaction_time") >= start)
    counts = earlier.agg(F.count(F.lit(1)).alias("n"), F.sum("flagged").alias("flags"),
                         F.count_distinct(F.when(F.col("transaction_time") >= start, F.col("flagged"))).alias("kinds")).first()
    usual = ((counts["flags"] or 0) + 1) / (counts["n"] + 100)
    if counts["kinds"] < 2:
        return new.select("transaction_id", F.lit(usual).alias("fraud_score"))
    examples = _features(taught, history, usual).select(array_to_vector(F.array(*FEATURES)).alias("features"), F.col("flagged").cast("double").alias("label"))
    model = LogisticRegression(maxIter=30, regParam=1e-4).fit(examples)
    margin = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return _features(new, earlier, usual).select("transaction_id", (1 / (1 + F.exp(-margin))).alias("fraud_score"))
