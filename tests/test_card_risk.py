"""Velocity and bursts with a hot user against plain loops; what the fraud score may and may not learn from."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.plans import card_risk
from ledgerlens.sources import read_named
from tests.tables import table

NOON = dt.datetime(2024, 2, 28, 12)


def payments(n=600):
    draw = random.Random(5)
    rows = []
    for at in range(n):
        # A third of all payments are one user's; many fall on a full minute, so that gaps of exactly 30 and 60 occur.
        minutes = draw.randrange(0, 6000) + draw.choice([0, 0, 0, 0.5])
        rows.append({"transaction_id": at, "user_id": 1 if at % 3 == 0 else draw.choice([2, 3, 4, None]), "merchant_id": draw.randrange(3),
                     "transaction_time": str(NOON + dt.timedelta(minutes=minutes)), "amount": draw.choice([None, "1.50", "20"]), "received_at": str(NOON)})
    return rows + rows[:50]


def by_user(rows):
    users = {}
    for row in {row["transaction_id"]: row for row in rows}.values():
        users.setdefault(row["user_id"], []).append((dt.datetime.fromisoformat(row["transaction_time"]), row["transaction_id"], row))
    return {user: sorted(found, key=lambda x: x[:2]) for user, found in users.items()}


def total(rows):
    return sum((Decimal(row["amount"]) for row in rows if row["amount"] is not None), Decimal("0.00"))


def test_velocity_equals_a_loop(spark):
    rows = payments()
    expected = {}
    for user, found in by_user(rows).items():
        for at, name, _ in found:
            before = [row for other, _, row in found if dt.timedelta(0) < at - other <= dt.timedelta(hours=1)]
            expected[name] = (user, at, *((None, None) if user is None else (len(before), total(before))))
    got = card_risk.card_velocity(table(spark, "card_payments", rows)).collect()
    assert len(got) == len(expected) and {row[0]: tuple(row[1:]) for row in got} == expected


def test_bursts_equal_a_loop(spark):
    rows = payments()
    expected = []
    for user, found in by_user(rows).items():
        runs = []
        for at, _, row in found if user is not None else []:
            if not runs or at - runs[-1][-1][0] > dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append((at, row))
        for run in runs:
            inside = [row for _, row in run]
            amount = total(inside) if any(row["amount"] for row in inside) else None
            if len(run) > 1:
                expected.append((user, run[0][0], run[-1][0], len(run), len({row["merchant_id"] for row in inside}), amount))
    got = card_risk.card_payment_bursts(table(spark, "card_payments", rows).repartition(7))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert card_risk.card_payment_bursts(table(spark, "card_payments", [])).collect() == []


def test_flags_of_later_payments_have_no_influence(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    paid, flags = read_named(spark, root, "card_payments"), read_named(spark, root, "card_fraud_flags")
    scores = card_risk.fraud_risk_scores(paid, flags).cache()
    later = paid.where("transaction_time >= timestamp_ntz'2024-07-01'")
    assert scores.count() == later.select("transaction_id").distinct().count()
    assert scores.where("fraud_score is null or fraud_score < 0 or fraud_score > 1").count() == 0

    flagged = scores.join(flags.where("fraud_flag is not null").select("transaction_id", F.lit(1).alias("flag")).distinct(), "transaction_id", "left").toPandas()
    ranks, hit = flagged["fraud_score"].rank(), flagged["flag"] == 1
    chance = (ranks[hit].sum() - hit.sum() * (hit.sum() + 1) / 2) / (hit.sum() * (~hit).sum())
    assert chance >= 0.62  # a flagged payment outscores another one

    known = flags.join(later.select("transaction_id"), "transaction_id", "left_anti")
    again = card_risk.fraud_risk_scores(paid, known).withColumnRenamed("fraud_score", "again")
    assert scores.join(again, "transaction_id").where("abs(fraud_score - again) > 1e-9").count() == 0


def test_scores_without_any_flag(spark):
    paid = table(spark, "card_payments", [{"transaction_id": 1, "transaction_time": "2024-08-01"}, {"transaction_id": 2, "transaction_time": "2024-01-01"}])
    found = card_risk.fraud_risk_scores(paid, table(spark, "card_fraud_flags", [])).collect()
    assert [row.transaction_id for row in found] == [1] and 0 <= found[0].fraud_score <= 1
