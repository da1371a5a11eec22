"""Daily totals that grow month by month, and percentiles from stored summaries."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.versions import table_root, versions
from ledgerlens.plans import jobs, merchant_days
from ledgerlens.sources import read_named
from tests.compare import duckdb_answer, normalized
from tests.tables import table


def database(spark, folder):
    """A new name for the database in ``folder``, as in a new process whose catalog knows nothing."""
    name = f"days_{uuid.uuid4().hex}"
    jobs.ensure_database(spark, name, folder)
    return name


def test_late_payments_correct_earlier_days(spark, scratch):
    rows = [{"transaction_id": 1, "merchant_id": 5, "transaction_time": "2024-01-31 10:00", "amount": "2", "received_at": "2024-01-31 10:01"},
            {"transaction_id": 2, "merchant_id": 5, "transaction_time": "2024-01-31 11:00", "amount": "3", "received_at": "2024-02-01 00:00"},
            {"transaction_id": 3, "merchant_id": 6, "transaction_time": "2024-02-02 11:00", "amount": None, "received_at": "2024-02-02 11:00"}]
    paid, name = table(spark, "card_payments", [*rows, rows[0]]), f"{database(spark, scratch)}.totals"

    def totals(where):
        return {(str(row.txn_date), row.merchant_id): (row.payment_count, row.total_amount) for row in merchant_days.merchant_day_totals(spark, where).collect()}

    assert totals(name) == {}
    merchant_days.add_month(paid, name, "202401")
    assert totals(name) == {("2024-01-31", 5): (1, Decimal(2))}
    merchant_days.add_month(paid, name, "202402")
    whole = {("2024-01-31", 5): (2, Decimal(5)), ("2024-02-02", 6): (1, None)}
    assert totals(name) == whole
    merchant_days.add_month(paid, name, "202401")
    assert totals(name) == whole
    later = f"{database(spark, scratch)}.totals"
    assert totals(later) == whole
    merchant_days.refresh_merchant_day_totals(paid, later)
    assert totals(later) == totals(name) == whole


def test_totals_equal_those_of_all_payments(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    got = merchant_days.refresh_merchant_day_totals(read_named(spark, root, "card_payments"), f"{database(spark, scratch)}.totals")
    columns, _, expected = duckdb_answer(root, merchant_days.MERCHANT_DAY_TOTALS_SQL)
    assert got.columns == columns and normalized(got.collect()) == normalized(expected)


def test_each_month_is_given_its_own_payments_alone(spark, data_dir, scratch, monkeypatch):
    paid = read_named(spark, os.path.join(data_dir, "odd"), "card_payments")
    name, read, add_month = f"{database(spark, scratch)}.totals", {}, merchant_days.add_month

    def noted(payments, table, month):
        read[month] = payments.count()
        add_month(payments, table, month)

    monkeypatch.setattr(merchant_days, "add_month", noted)
    merchant_days.refresh_merchant_day_totals(paid, name)
    assert list(read) == merchant_days.arrival_months(paid) and sum(read.values()) == paid.count()
    assert versions(spark, f"{table_root(spark, name)}_arrivals", finished=False) == []


def test_percentiles_from_summaries_are_within_a_hundredth(spark, data_dir, scratch):
    paid = read_named(spark, os.path.join(data_dir, "sf0.1"), "card_payments")
    paid = paid.withColumn("merchant_id", F.when(F.col("merchant_id") % 2 == 0, 0).otherwise(F.col("merchant_id")))  # one merchant with half of all
    name = f"{database(spark, scratch)}.summaries"
    found = merchant_days.merchant_amount_percentiles_job(paid, name)
    assert spark.table(name).agg(F.max(F.length("amounts"))).first()[0] < 50_000
    once = paid.where("amount is not null").dropDuplicates(["transaction_id"]).withColumn("month", F.trunc(F.col("transaction_time").cast("date"), "month"))
    below = [F.avg((F.col("amount") < F.col(p)).cast("int")).alias(f"{p}_less") for p in merchant_days.FRACTIONS]
    below += [F.avg((F.col("amount") <= F.col(p)).cast("int")).alias(f"{p}_most") for p in merchant_days.FRACTIONS]
    below += [F.max((F.col("amount") == F.col(p)).cast("int")).alias(f"{p}_real") for p in merchant_days.FRACTIONS]
    groups = once.join(found, ["merchant_id", "month"]).groupBy("merchant_id", "month").agg(F.first("payment_count").alias("n"), F.count(F.lit(1)).alias("rows"), *below).collect()
    assert len(groups) == found.count() > 0
    for row in groups:
        assert row["n"] == row["rows"]
        for name, share in merchant_days.FRACTIONS.items():
            assert row[f"{name}_less"] <= share + 0.01 and row[f"{name}_most"] >= share - 0.01 and row[f"{name}_real"] == 1
