"""Online-shop revenue, customer, product and return reports.

Inputs are ``shoppers``, ``shop_orders``, ``shop_order_lines``, ``shop_products``
and ``shop_returns`` with their declared schemas. A line's value is ``quantity *
unit_price`` (the price paid, never the list price); a line with a NULL part adds
nothing. Only the completed-order and cancellation reports read ``order_status``,
so revenue includes cancelled orders and is not net of refunds.

Order lines are reduced to one row per order (or product) before any join, and
orders to one row per (order_id, attribute) with a copy count, so repeated orders
multiply values exactly as a relational join would without emitting the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.measures import (
    LINE_TOTAL,
    cents,
    exact_mean,
    full_name,
    line_value,
    money_total,
    round_ratio,
)
from ledgerlens.operators.joins import broadcast_if_small, small_sorted
from ledgerlens.operators.periods import with_previous
from ledgerlens.operators.ranking import (
    ascending,
    descending,
    first_per_group,
    leading_tiles,
    top_rows,
)

COMPLETED = "Completed"
CANCELLED = "Cancelled"


def _revenue(c) -> Column:
    return money_total(c, LINE_TOTAL)


def _value_per_order(lines: DataFrame) -> DataFrame:
    """Per order_id in the lines: summed line value (NULL if no line has one)."""
    return lines.groupBy("order_id").agg(F.sum(line_value()).alias("_value"))


def _value_per_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.sum(line_value()).alias("_value"))


def _order_copies(orders: DataFrame, *columns: str) -> DataFrame:
    """Per (order_id, columns): how many order rows carry them.

    Orders are dealt by order_id first, so the join that follows needs no second shuffle.
    """
    dealt = orders.select("order_id", *columns).repartition("order_id")
    return dealt.groupBy("order_id", *columns).agg(F.count(F.lit(1)).alias("_copies"))


def _dated_line_values(lines: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Order values with their order dates; ``how="left"`` keeps lines without an order."""
    joined = _value_per_order(lines).join(_order_copies(orders, "order_date"), "order_id", how)
    return joined.select(
        "order_date", (F.col("_value") * F.coalesce(F.col("_copies"), F.lit(1))).alias("_value"))


def monthly_revenue(lines: DataFrame, orders: DataFrame, by_year: bool = False) -> DataFrame:
    """Revenue per month number of the order date (years merged), or per calendar month.

    Lines without a matching order, or with a NULL order date, form the NULL month.
    """
    valued = _dated_line_values(lines, orders, "left")
    keys = ([F.year("order_date").alias("year")] if by_year else []) + [F.month("order_date").alias("month")]
    order = ["year", "month"] if by_year else ["month"]
    return small_sorted(valued.groupBy(*keys).agg(_revenue("_value").alias("revenue")), *order)


def yearly_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per year of the order date; lines without an order form the NULL year."""
    valued = _dated_line_values(lines, orders, "left")
    return small_sorted(
        valued.groupBy(F.year("order_date").alias("year")).agg(_revenue("_value").alias("revenue")), "year")


def _monthly(lines: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    valued = _dated_line_values(lines, orders, how)
    return valued.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        _revenue("_value").alias("revenue"))


def sales_growth(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly revenue and (previous - current) / previous in percent: growth shows negative.

    Lines without an order form a NULL month that sorts first and feeds the first real
    month. ``revenue_growth_mom`` has the usual sign.
    """
    monthly = with_previous(_monthly(lines, orders, "left"), ["year", "month"], "revenue", "prev_month_rev")
    return monthly.select(
        "year", "month", "revenue", "prev_month_rev",
        round_ratio(cents(F.col("prev_month_rev") - F.col("revenue")), cents("prev_month_rev")).alias("sales_growth"),
    ).orderBy("year", "month")


def revenue_growth_mom(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Month-over-month revenue growth in percent; lines without an order are dropped."""
    monthly = with_previous(_monthly(lines, orders, "inner"), ["year", "month"], "revenue", "prev_month_revenue")
    return monthly.select(
        "year", "month", "revenue", "prev_month_revenue",
        round_ratio(cents(F.col("revenue") - F.col("prev_month_revenue")), cents("prev_month_revenue")).alias("growth"),
    ).orderBy("year", "month")


def _spend_per_customer(orders: DataFrame, lines: DataFrame, how: str = "left") -> DataFrame:
    """Per customer_id of the orders: summed value of their order lines (NULL if none).

    ``how="left"`` keeps orders without lines (they add no value but keep the customer).
    """
    joined = _order_copies(orders, "customer_id").join(_value_per_order(lines), "order_id", how)
    return joined.groupBy("customer_id").agg(F.sum(F.col("_value") * F.col("_copies")).alias("_spend"))


def _named_customers(shoppers: DataFrame) -> DataFrame:
    return shoppers.select("customer_id", full_name().alias("_name"), "city", F.lit(True).alias("_known"))


def customer_spending(orders: DataFrame, lines: DataFrame, shoppers: DataFrame, by: str = "name") -> DataFrame:
    """Spend per customer full name (namesakes merge), or per customer with ``by="id"``.

    Every order row counts, with or without lines. Orders of unknown or NULL customers
    go to the NULL name (and, per customer, to one NULL customer_id row).
    """
    spend = _spend_per_customer(orders, lines).join(_named_customers(shoppers), "customer_id", "left")
    if by == "id":
        known = F.col("_known").isNotNull()
        return (spend.groupBy(F.when(known, F.col("customer_id")).alias("customer_id"),
                              F.when(known, F.col("_name")).alias("name"))
                .agg(_revenue("_spend").alias("spending")))
    return spend.groupBy(F.col("_name").alias("name")).agg(_revenue("_spend").alias("spending"))


def top_percent_customers(orders: DataFrame, lines: DataFrame, shoppers: DataFrame, percent: int = 5,
                          by: str = "name") -> DataFrame:
    """Rows of ``customer_spending`` in the first ``percent`` of 100 spend tiles.

    Ordered by spending (largest first, NULL last), ties by name or id (NULL first).
    For n rows that is ``percent * (n // 100) + min(percent, n % 100)`` rows.
    """
    spending = customer_spending(orders, lines, shoppers, by=by)
    tie = "customer_id" if by == "id" else "name"
    order = [F.desc_nulls_last("spending"), F.asc_nulls_first(tie)]
    if by == "id":
        order.append(F.asc_nulls_first("name"))
    return leading_tiles(spending, order, tiles=100, keep=percent, prune_on="spending")


def completed_orders_per_customer(shoppers: DataFrame, orders: DataFrame, status: str = COMPLETED,
                                  keep_zero: bool = False) -> DataFrame:
    """Completed orders per known customer; with ``keep_zero`` every customer, zeros included."""
    done = (orders.filter(F.col("order_status") == status)
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders")))
    people = shoppers.select("customer_id", full_name().alias("customer_name"))
    if keep_zero:
        joined = people.join(done, "customer_id", "left")
        return joined.select("customer_id", "customer_name",
                             F.coalesce(F.col("total_orders"), F.lit(0)).alias("total_orders"))
    return people.join(done, "customer_id").select("customer_id", "customer_name", "total_orders")


def city_revenue(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per customer city; a city without any line value has NULL, not 0."""
    spend = shoppers.select("customer_id", "city").join(_spend_per_customer(orders, lines), "customer_id", "left")
    return small_sorted(spend.groupBy("city").agg(_revenue("_spend").alias("revenue")),
                        F.desc_nulls_last("revenue"), "city")


def product_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product name (namesakes merge); lines of unknown products form the NULL name."""
    names = broadcast_if_small(products.select("product_id", "product_name"))
    joined = _value_per_product(lines).join(names, "product_id", "left")
    return joined.groupBy("product_name").agg(_revenue("_value").alias("revenue"))


def product_category_revenue(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per product category; a category with no sold line has NULL."""
    joined = products.select("product_id", "category").join(_value_per_product(lines), "product_id", "left")
    return small_sorted(joined.groupBy("category").agg(_revenue("_value").alias("revenue")),
                        F.desc_nulls_last("revenue"), "category")


def average_order_value(lines: DataFrame, overall: bool = False) -> DataFrame:
    """Mean line value within each order; with ``overall`` the mean order total, one row."""
    per_order = lines.groupBy("order_id").agg(
        F.sum(line_value()).alias("_total"), F.count(line_value()).alias("_lines"))
    if not overall:
        return per_order.select("order_id", exact_mean("_total", "_lines").alias("average"))
    totals = per_order.agg(F.sum("_total").alias("_sum"), F.count("_total").alias("_orders"))
    return totals.select(exact_mean("_sum", "_orders").alias("average"))


def top_payment_method(orders: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` most frequent payment methods (a NULL method counts 0); ties to the smaller name."""
    counts = orders.groupBy("payment_method").agg(F.count("payment_method").alias("num_of_payments"))
    return top_rows(counts, [F.desc("num_of_payments"), F.asc_nulls_first("payment_method")], n)


def cancelled_order_rate(orders: DataFrame) -> DataFrame:
    """Percentage of all order rows with status ``Cancelled``; NULL if no status is set."""
    totals = orders.agg(
        F.sum((F.col("order_status") == CANCELLED).cast("int")).alias("_cancelled"),
        F.count(F.lit(1)).alias("_rows"))
    return totals.select(round_ratio("_cancelled", "_rows").alias("cancel_order_rate"))


def _lines_with_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct (product_id, order_item_id) with their line count, left-joined to return ids."""
    dealt = lines.select("product_id", "order_item_id").repartition("order_item_id")  # serves the join too
    items = dealt.groupBy("product_id", "order_item_id").agg(F.count(F.lit(1)).alias("_lines"))
    return items.join(returns.select("order_item_id", "return_id"), "order_item_id", "left")


def product_return_rate(products: DataFrame, lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct returns per 100 joined order lines for each sold product (lines, not units)."""
    per_product = _lines_with_returns(lines, returns).groupBy("product_id").agg(
        F.countDistinct("return_id").alias("_returns"),
        F.sum(F.when(F.col("order_item_id").isNotNull(), F.col("_lines"))).alias("_joined"))
    names = broadcast_if_small(products.select("product_id", "product_name"))
    return per_product.join(names, "product_id").select(
        "product_id", "product_name", round_ratio("_returns", "_joined").alias("return_rate"))


def category_return_counts(products: DataFrame, lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct returns per product category with sales (zeros kept)."""
    categories = broadcast_if_small(products.select("product_id", "category"))
    joined = _lines_with_returns(lines, returns).join(categories, "product_id")
    return small_sorted(joined.groupBy("category").agg(F.countDistinct("return_id").alias("return_items")),
                        F.desc("return_items"), "category")


def refund_trend(returns: DataFrame) -> DataFrame:
    """Number of returns and refunded amount per calendar month of the return date."""
    trend = returns.groupBy(F.month("return_date").alias("month"), F.year("return_date").alias("year")).agg(
        F.count("return_id").alias("num_of_returns"), money_total("refund_amount").alias("return_amount"))
    return small_sorted(trend, "year", "month")


def top_product_per_category(products: DataFrame, lines: DataFrame) -> DataFrame:
    """The product name with the most revenue in each category; ties to the smaller name."""
    catalog = broadcast_if_small(products.select("product_id", "category", "product_name"))
    per_name = (_value_per_product(lines).join(catalog, "product_id")
                .groupBy("category", "product_name").agg(_revenue("_value").alias("revenue")))
    best = first_per_group(per_name, ["category"],
                           descending("revenue") + ascending("product_name"), ["product_name", "revenue"])
    return best.select("category", "product_name", "revenue", F.lit(1).alias("rank_category"))


def top_customer_per_city(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The highest-revenue customer in each city; namesakes stay apart, ties to the smaller id."""
    spend = _spend_per_customer(orders, lines, how="inner")
    people = shoppers.select("customer_id", full_name().alias("full_name"), "city")
    per_customer = spend.join(people, "customer_id").select(
        "customer_id", "full_name", "city", F.round("_spend", 2).cast(LINE_TOTAL).alias("revenue"))
    best = first_per_group(per_customer, ["city"],
                           descending("revenue") + ascending("customer_id"), ["full_name", "revenue"])
    return best.select("full_name", "city", "revenue", F.lit(1).alias("customer_rank"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products held by a common order, and how much more often than by chance.

    An order holds a product if it bought a positive quantity of it. Orders are baskets of
    a few products, so pairing them within an order stays in proportion to the lines.
    """
    held = lines.where(F.col("quantity") > 0).select("order_id", "product_id").distinct()
    sizes = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    first = held.withColumnRenamed("product_id", "product_a")
    second = held.withColumnRenamed("product_id", "product_b")
    together = (first.join(second, "order_id").where(F.col("product_a") < F.col("product_b"))
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = held.select("order_id").distinct().count()
    return (together.join(sizes.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("orders_a")), "product_a")
            .join(sizes.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * F.lit(orders) / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))
