"""Reports stay exact when one key holds a third of all rows.

The skewed tables are derived from the odd sample set by the test: a third of the
card payments get one merchant, one user and one transaction id, and a third of the
order lines get one product and one order. Flags and chargebacks on the hot
transaction multiply through the joins exactly as the SQL says.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import card_sql, commerce_sql, folder_reports
from ledgerlens.sources.loader import read_named, table_path
from ledgerlens.sources.schemas import ALL_TABLES
from tests.compare import duckdb_answer, normalized

CARD_REPORTS = ["merchant_fraud_counts", "fraud_rate", "fraud_value_by_category", "repeat_fraud_users",
                "chargeback_rate", "merchant_chargeback_totals", "category_chargeback_rate_of_approved",
                "user_spend_spikes", "monthly_retention", "multi_category_users", "top_users_by_amount",
                "avg_value_by_category", "early_activated_users"]
SHOP_REPORTS = ["product_revenue", "top_product_per_category", "product_return_rate", "monthly_revenue",
                "customer_spending", "top_customer_per_city", "average_order_value", "top_percent_customers"]

# Reports that the library has no SQL for.
MORE_SQL = {"monthly_retention": """
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', transaction_time) AS m FROM card_payments WHERE user_id IS NOT NULL)
SELECT count(*) AS retained_users, CAST(month(a.m) AS INTEGER) AS month, CAST(year(a.m) AS INTEGER) AS year
FROM active a JOIN active b ON a.user_id = b.user_id AND b.m = a.m + INTERVAL 1 MONTH GROUP BY a.m
"""}


@pytest.fixture(scope="module")
def skewed_root(spark, data_dir, tmp_path_factory):
    src = os.path.join(data_dir, "odd")
    root = str(tmp_path_factory.mktemp("skewed"))
    hot = F.abs(F.hash(F.monotonically_increasing_id())) % 3 == 0
    tables = {name: read_named(spark, src, name) for name in ALL_TABLES}
    pay = tables["card_payments"].withColumn("_hot", hot)
    tables["card_payments"] = pay.select(
        F.when(F.col("_hot"), F.lit(20000001)).otherwise(F.col("transaction_id")).alias("transaction_id"),
        F.when(F.col("_hot"), F.lit(100631)).otherwise(F.col("user_id")).alias("user_id"),
        F.when(F.col("_hot"), F.lit(7)).otherwise(F.col("merchant_id")).alias("merchant_id"),
        "transaction_time", "amount", "status", "received_at")
    hot_flags = spark.createDataFrame([(20000001, 1), (20000001, 0)], "transaction_id long, fraud_flag int")
    tables["card_fraud_flags"] = tables["card_fraud_flags"].unionByName(hot_flags)
    lines = tables["shop_order_lines"].withColumn("_hot", hot)
    tables["shop_order_lines"] = lines.select(
        "order_item_id",
        F.when(F.col("_hot"), F.lit(1)).otherwise(F.col("order_id")).alias("order_id"),
        F.when(F.col("_hot"), F.lit(11)).otherwise(F.col("product_id")).alias("product_id"),
        "quantity", "unit_price")
    for name, df in tables.items():
        df.write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("name", CARD_REPORTS + SHOP_REPORTS)
def test_skewed_report_matches_sql(spark, skewed_root, name):
    module = card_sql if name in CARD_REPORTS else commerce_sql
    sql = MORE_SQL[name] if name in MORE_SQL else getattr(module, f"{name.upper()}_SQL")
    got = getattr(folder_reports, name)(spark, skewed_root).collect()
    _, _, want = duckdb_answer(skewed_root, sql)
    assert normalized(got) == normalized(want)
