"""Ranks with ties and a hot value, and the quality of the demand forecast."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from ledgerlens.plans import shop_planning
from ledgerlens.sources import read_named
from tests.compare import normalized
from tests.tables import table


def test_forecast_beats_the_last_month_and_ignores_later_orders(spark, data_dir):
    tables = [read_named(spark, os.path.join(data_dir, "sf0.1"), name) for name in ("shop_products", "shop_orders", "shop_order_lines")]
    products, orders, lines = tables
    forecast = shop_planning.product_demand_forecast(*tables).cache()
    assert forecast.count() == 3 * products.count() and forecast.where("expected_units is null or expected_units < 0").count() == 0
    known = shop_planning.product_demand_forecast(products, orders.where("order_date < date'2024-10-01'"), lines)
    assert forecast.exceptAll(known).count() == 0

    sold = (lines.where("quantity > 0").dropDuplicates(["order_item_id"]).join(orders.dropDuplicates(["order_id"]), "order_id")
            .groupBy("product_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").alias("units")))
    last = sold.where("month = date'2024-09-01'").select("product_id", F.col("units").alias("last"))
    off = forecast.join(sold, ["product_id", "month"], "left").join(last, "product_id", "left").fillna(0, ["units", "last"]).agg(
        F.sum(F.abs(F.col("expected_units") - F.col("units"))), F.sum(F.abs(F.col("last") - F.col("units")))).first()
    assert off[0] <= 0.85 * off[1]


def test_sales_cube_equals_distinct_counts_and_copies_no_ids(spark):
    draw = random.Random(5)
    some = lambda most: draw.choice([None, *range(most)])
    cities, kinds, days = [None, "", "Bern", "Oslo"], [None, "", "toys", "books"], [None, "2024-01-31", "2024-02-01", "2024-02-29"]
    people = table(spark, "shoppers", [{"customer_id": some(9), "city": draw.choice(cities)} for _ in range(14)])  # some have two cities
    orders = table(spark, "shop_orders", 2 * [{"order_id": at, "customer_id": some(12), "order_date": draw.choice(days)} for at in [None, *range(50)]])
    products = table(spark, "shop_products", [{"product_id": some(8), "category": draw.choice(kinds)} for _ in range(12)])
    lines = table(spark, "shop_order_lines", 2 * [{"order_item_id": at, "order_id": some(60), "product_id": some(10), "quantity": some(4), "unit_price": some(9)}
                                                  for at in range(200)])
    sold = (lines.distinct().join(orders.distinct(), "order_id", "left").join(people, "customer_id", "left").join(products, "product_id", "left")
            .withColumn("month", F.trunc("order_date", "month")))
    keys = ["month", "city", "category"]
    expected = sold.cube(*keys).agg(
        *((F.grouping(key) == 0).alias(f"by_{key}") for key in keys), F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).alias("revenue"),
        F.count_distinct("order_id").alias("order_count"), F.count_distinct("customer_id").alias("customer_count")).where("order_count > 0")
    cube = shop_planning.shop_sales_cube(lines, orders, people, products)
    assert normalized(cube.collect()) == normalized(expected.select(*cube.columns).collect())
    assert shop_planning.shop_sales_cube(lines.limit(0), orders, people, products).count() == 0
    assert "Expand" not in cube._jdf.queryExecution().toString()
