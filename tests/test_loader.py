"""Typed reads: schema checks, CSV round trips and failure before writing."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import jobs
from ledgerlens.sources.loader import SchemaMismatch, read_named, read_table, table_path
from ledgerlens.sources.schemas import ALL_TABLES
from tests.compare import normalized


@pytest.mark.parametrize("name", sorted(ALL_TABLES))
def test_csv_round_trip(spark, data_dir, scratch, name):
    typed = read_named(spark, os.path.join(data_dir, "odd"), name)
    path = table_path(scratch, name, "csv")
    (typed.write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(path))
    back = read_table(spark, path, ALL_TABLES[name], "csv", table=name)
    assert back.schema == ALL_TABLES[name]
    assert normalized(back.collect()) == normalized(typed.collect())


def test_missing_column_fails(spark, data_dir, scratch):
    raw = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "card_payments")).drop("amount")
    raw.write.parquet(table_path(scratch, "card_payments"))
    with pytest.raises(SchemaMismatch, match="missing column amount"):
        read_named(spark, scratch, "card_payments")


def test_mistyped_column_fails(spark, data_dir, scratch):
    raw = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "shop_orders"))
    raw.withColumn("order_date", raw.order_date.cast("string")).write.parquet(table_path(scratch, "shop_orders"))
    with pytest.raises(SchemaMismatch, match="order_date is string"):
        read_named(spark, scratch, "shop_orders")


def test_safe_widening_is_accepted(spark, data_dir, scratch):
    raw = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "card_fraud_flags"))
    raw.withColumn("fraud_flag", raw.fraud_flag.cast("short")).write.parquet(table_path(scratch, "card_fraud_flags"))
    assert read_named(spark, scratch, "card_fraud_flags").schema == ALL_TABLES["card_fraud_flags"]


def test_load_writes_nothing_when_a_table_is_bad(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    for name in ("cardholders", "card_merchants", "card_payments", "card_fraud_flags"):
        spark.read.parquet(table_path(src, name)).write.parquet(table_path(scratch, name))
    spark.read.parquet(table_path(src, "card_chargebacks")).drop("chargeback_date").write.parquet(
        table_path(scratch, "card_chargebacks"))
    with pytest.raises(SchemaMismatch):
        jobs.load_card_tables(spark, scratch, "bad_card_load")
    assert not spark.catalog.databaseExists("bad_card_load") or spark.catalog.listTables("bad_card_load") == []


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_load_fails_if_any_file_lacks_a_column(spark, data_dir, scratch, order):
    src = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(table_path(src, "scheme_merchants")).write.parquet(table_path(scratch, "scheme_merchants"))
    raw = spark.read.parquet(table_path(src, "scheme_payments")).limit(20).coalesce(1)
    folder = table_path(scratch, "scheme_payments")
    os.makedirs(folder)
    for place, part in zip(order, (raw, raw.drop("amount"))):
        part.write.parquet(os.path.join(scratch, f"made-{place}"))
        (file,) = [f for f in os.listdir(os.path.join(scratch, f"made-{place}")) if f.endswith(".parquet")]
        os.link(os.path.join(scratch, f"made-{place}", file), os.path.join(folder, f"part-{place}.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column amount"):
        jobs.load_scheme_tables(spark, scratch, f"bad_file_{order[0]}")
    assert not spark.catalog.databaseExists(f"bad_file_{order[0]}")


def test_json_without_a_declared_field_fails(spark, scratch):
    path = table_path(scratch, "scheme_merchants", "json")
    spark.createDataFrame([("A",)], "merchant_id string").write.json(path)
    with pytest.raises(SchemaMismatch, match="missing column country"):
        read_table(spark, path, ALL_TABLES["scheme_merchants"], "json")


def test_standard_csv_quoting(spark, scratch):
    # Made up for the test, as other tools write it: doubled quotes, a comma, a line break.
    path = os.path.join(scratch, "merchants.csv")
    with open(path, "w", newline="") as file:
        file.write('merchant_id,country,sla_target\n"Joe ""Big"" Co",UAE,95.00\n"A, B\\",KSA,\n"two\nlines",,90.50\n')
    rows = read_table(spark, path, ALL_TABLES["scheme_merchants"], "csv", multi_line=True).collect()
    assert [(row[0], row[1], row[2] and float(row[2])) for row in rows] == [
        ('Joe "Big" Co', "UAE", 95.0), ("A, B\\", "KSA", None), ("two\nlines", None, 90.5)]
