"""Customer scores, refund checks, a sales cube and a demand forecast for the shop.

An order or order line whose row is repeated counts once throughout; repeated rows are exact
copies.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.lineage import reliable_checkpoint
from ledgerlens.operators.sequences import with_rows_below

#: Months before the cutoff that the demand forecast looks at.
FORECAST_MONTHS = 12


def _lines(lines: DataFrame) -> DataFrame:
    """Every order line once, with its value; NULL if a part of it is."""
    return lines.dropDuplicates(["order_item_id"]).withColumn("_value", F.col("quantity") * F.col("unit_price"))


def customer_rfm_scores(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer with a dated order, each scored from 1 to 5.

    A score tells which fifth of the customers does strictly worse; equal values share it.
    """
    dated = orders.where("order_date is not null").dropDuplicates(["order_id"]).select("order_id", "customer_id", "order_date")
    newest = dated.agg(F.max("order_date")).first()[0]
    spent = _lines(lines).groupBy("order_id").agg(F.sum("_value").alias("_spent"))
    customers = (dated.join(spent, "order_id", "left").groupBy("customer_id")
                 .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("order_count"), F.sum("_spent").alias("spending"))
                 .join(shoppers.select("customer_id"), "customer_id", "left_semi")
                 .select("customer_id", (-F.datediff(F.lit(newest), "_last")).alias("_fresh"), "order_count",
                         F.coalesce("spending", F.lit(0)).cast("decimal(32,2)").alias("spending")))
    scored = customers = reliable_checkpoint(customers)  # each score sorts its values anew
    for value, below in (("_fresh", "recency_score"), ("order_count", "frequency_score"), ("spending", "spending_score")):
        scored = with_rows_below(scored, value, below)
    total = customers.count()
    scores = [F.expr(f"cast(1 + 5 * {name} div {max(1, total)} as int)").alias(name) for name in ("recency_score", "frequency_score", "spending_score")]
    return scored.select("customer_id", (-F.col("_fresh")).alias("recency_days"), "order_count", "spending", *scores)


def overpaid_refunds(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Order lines for which more was refunded than was paid."""
    refunds = returns.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("return_count"), F.sum("refund_amount").cast("decimal(22,2)").alias("refunded_amount"))
    return (_lines(lines).withColumn("paid_amount", F.col("_value").cast("decimal(23,2)")).join(refunds, "order_item_id")
            .where(F.col("refunded_amount") > F.col("paid_amount"))
            .select("order_item_id", "order_id", "product_id", "paid_amount", "return_count", "refunded_amount",
                    (F.col("refunded_amount") - F.col("paid_amount")).cast("decimal(24,2)").alias("excess_amount")))


def _first_of(member: str, order: str) -> Column:
    """True in the first row of each ``member`` by ``order``, and false in its others."""
    return F.row_number().over(Window.partitionBy(member).orderBy(order)) == 1


def _first_with(member: str, value: str) -> Column:
    """True in one row for each ``value`` that a ``member`` has, and false in its other rows with it."""
    rows = Window.partitionBy(member).orderBy(value)
    return F.row_number().over(rows) == F.rank().over(rows)


def shop_sales_cube(lines: DataFrame, orders: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, orders and customers for every choice of month, city and category, subtotals included.

    ``by_month``, ``by_city`` and ``by_category`` tell which columns a row is broken down by. Lines
    whose month, city or category is unknown form a group of their own.

    Of an order's or customer's rows in a group, one is marked to count for it. Sums of the marks
    are the distinct counts, and tasks hold one total per group instead of all its ids.
    """
    placed = orders.dropDuplicates(["order_id"]).select("order_id", "customer_id", F.trunc("order_date", "month").alias("month"))
    sold = (_lines(lines).join(broadcast_if_small(products.select("product_id", "category")), "product_id", "left")
            .groupBy("order_id", "category").agg(F.sum("_value").alias("_value"))
            .join(placed, "order_id", "left")
            .withColumn("_order", F.when(_first_of("order_id", "category"), F.col("order_id"))))
    # An order has one month and one customer, so from here on numbers of orders add up.
    bought = (sold.groupBy("customer_id", "month", "category")
              .agg(F.sum("_value").alias("_value"), F.count("_order").alias("_orders"), F.count("order_id").alias("_category_orders"))
              .withColumns({"_customer": _first_of("customer_id", "month"), "_month_customer": _first_with("customer_id", "month"),
                            "_category_customer": _first_with("customer_id", "category")}))
    homes = shoppers.select("customer_id", "city", _first_of("customer_id", "city").alias("_home"), _first_with("customer_id", "city").alias("_city_home"))
    cells = bought.join(homes, "customer_id", "left")
    keys = ["month", "city", "category"]
    for key in keys:
        cells = cells.withColumn(f"by_{key}", F.explode(F.array(F.lit(True), F.lit(False))))
    by_month, by_city, by_category = (F.col(f"by_{key}") for key in keys)
    home = F.coalesce(F.when(by_city, F.col("_city_home")).otherwise(F.col("_home")), F.lit(True))
    customer = (F.when(by_month & by_category, True).when(by_month, F.col("_month_customer"))
                .when(by_category, F.col("_category_customer")).otherwise(F.col("_customer")))
    cube = (cells.groupBy(*(f"by_{key}" for key in keys), *(F.when(F.col(f"by_{key}"), F.col(key)).alias(key) for key in keys))
            .agg(F.coalesce(F.sum("_value"), F.lit(0)).cast("decimal(32,2)").alias("revenue"),
                 F.sum(F.when(home, F.when(by_category, F.col("_category_orders")).otherwise(F.col("_orders"))).otherwise(0)).alias("order_count"),
                 F.count(F.when(home & customer, F.col("customer_id"))).alias("customer_count")))
    return cube.where("order_count > 0")


def product_demand_forecast(products: DataFrame, orders: DataFrame, lines: DataFrame, cutoff: str = "2024-10-01") -> DataFrame:
    """Units of every product that are expected to sell in each of the three months from ``cutoff`` on.

    A product keeps its share of the sales of the last ``FORECAST_MONTHS`` months, and total sales
    keep the level of the last three of them. Only orders before the cutoff are looked at.
    """
    end = date.fromisoformat(cutoff)
    first = F.add_months(F.lit(end), -FORECAST_MONTHS)
    recent = orders.where((F.col("order_date") >= first) & (F.col("order_date") < F.lit(end))).dropDuplicates(["order_id"]).select("order_id", "order_date")
    late = F.col("order_date") >= F.add_months(F.lit(end), -3)
    sold = (lines.where("quantity > 0").dropDuplicates(["order_item_id"]).join(recent, "order_id").groupBy("product_id")
            .agg(F.sum("quantity").alias("_units"), F.sum(F.when(late, F.col("quantity"))).alias("_late")))
    level = sold.agg(F.sum("_late") / F.sum("_units") / 3).first()[0] or 0.0
    months = F.explode(F.array(*(F.add_months(F.lit(end), at) for at in range(3)))).alias("month")
    return (products.select("product_id", months).join(sold, "product_id", "left")
            .select("product_id", "month", F.coalesce(F.col("_units") * F.lit(level), F.lit(0.0)).alias("expected_units")))
