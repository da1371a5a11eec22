"""DuckDB reference SQL for the shop reports, over tables named as the raw inputs."""

from ledgerlens.plans.sql_terms import LINE, cents, mean, pct

_REV = f"round(sum({LINE}), 2)"
_REVENUE = f"CAST({_REV} AS DECIMAL(32,2))"
_FROM_LINES = "FROM shop_order_lines i LEFT JOIN shop_orders o ON i.order_id = o.order_id"

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(month(o.order_date) AS INTEGER) AS month, {_REVENUE} AS revenue
{_FROM_LINES} GROUP BY 1
"""

MONTHLY_REVENUE_BY_YEAR_SQL = f"""
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       {_REVENUE} AS revenue
{_FROM_LINES} GROUP BY 1, 2
"""

YEARLY_REVENUE_SQL = f"""
SELECT CAST(year(o.order_date) AS INTEGER) AS year, {_REVENUE} AS revenue
{_FROM_LINES} GROUP BY 1
"""

SALES_GROWTH_SQL = f"""
WITH r AS (
  SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month, {_REV} AS revenue
  {_FROM_LINES} GROUP BY 1, 2
),
p AS (SELECT *, lag(revenue) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) AS prev FROM r)
SELECT year, month, CAST(revenue AS DECIMAL(32,2)) AS revenue, CAST(prev AS DECIMAL(32,2)) AS prev_month_rev,
       {pct(cents("prev - revenue"), cents("prev"))} AS sales_growth
FROM p
"""

REVENUE_GROWTH_MOM_SQL = f"""
WITH r AS (
  SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month, {_REV} AS revenue
  FROM shop_order_lines i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1, 2
),
p AS (SELECT *, lag(revenue) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) AS prev FROM r)
SELECT year, month, CAST(revenue AS DECIMAL(32,2)) AS revenue, CAST(prev AS DECIMAL(32,2)) AS prev_month_revenue,
       {pct(cents("revenue - prev"), cents("prev"))} AS growth
FROM p
"""

_SPEND_FROM = """
FROM shop_orders o
LEFT JOIN shop_order_lines i ON o.order_id = i.order_id
LEFT JOIN shoppers c ON o.customer_id = c.customer_id
"""

CUSTOMER_SPENDING_SQL = f"""
SELECT c.first_name || ' ' || c.last_name AS name, {_REVENUE} AS spending
{_SPEND_FROM} GROUP BY 1
"""

CUSTOMER_SPENDING_BY_ID_SQL = f"""
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, {_REVENUE} AS spending
{_SPEND_FROM} GROUP BY 1, 2
"""

TOP_PERCENT_CUSTOMERS_SQL = f"""
WITH s AS (
  SELECT c.first_name || ' ' || c.last_name AS name, {_REVENUE} AS spending
  {_SPEND_FROM} GROUP BY 1
),
t AS (SELECT *, ntile(100) OVER (ORDER BY spending DESC NULLS LAST, name ASC NULLS FIRST) AS tile FROM s)
SELECT name, spending FROM t WHERE tile <= 5
"""

TOP_PERCENT_CUSTOMERS_BY_ID_SQL = f"""
WITH s AS (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, {_REVENUE} AS spending
  {_SPEND_FROM} GROUP BY 1, 2
),
t AS (SELECT *, ntile(100) OVER (ORDER BY spending DESC NULLS LAST, customer_id ASC NULLS FIRST) AS tile FROM s)
SELECT customer_id, name, spending FROM t WHERE tile <= 5
"""

COMPLETED_ORDERS_PER_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, CAST(count(*) AS BIGINT) AS total_orders
FROM shoppers c JOIN shop_orders o ON c.customer_id = o.customer_id
WHERE o.order_status = 'Completed'
GROUP BY 1, 2
"""

COMPLETED_ORDERS_PER_CUSTOMER_WITH_ZEROS_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(count(o.order_id) AS BIGINT) AS total_orders
FROM shoppers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id AND o.order_status = 'Completed'
GROUP BY 1, 2
"""

CITY_REVENUE_SQL = f"""
SELECT c.city, {_REVENUE} AS revenue
FROM shoppers c
LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
LEFT JOIN shop_order_lines i ON o.order_id = i.order_id
GROUP BY 1
"""

PRODUCT_REVENUE_SQL = f"""
SELECT p.product_name, {_REVENUE} AS revenue
FROM shop_order_lines i LEFT JOIN shop_products p ON i.product_id = p.product_id
GROUP BY 1
"""

PRODUCT_CATEGORY_REVENUE_SQL = f"""
SELECT p.category, {_REVENUE} AS revenue
FROM shop_products p LEFT JOIN shop_order_lines i ON p.product_id = i.product_id
GROUP BY 1
"""

AVERAGE_ORDER_VALUE_SQL = f"""
SELECT i.order_id, {mean(f"sum({LINE})", f"count({LINE})")} AS average
FROM shop_order_lines i GROUP BY 1
"""

AVERAGE_ORDER_VALUE_OVERALL_SQL = f"""
WITH t AS (SELECT i.order_id, sum({LINE}) AS total FROM shop_order_lines i GROUP BY 1)
SELECT {mean("sum(total)", "count(total)")} AS average FROM t
"""

TOP_PAYMENT_METHOD_SQL = """
SELECT payment_method, CAST(count(payment_method) AS BIGINT) AS num_of_payments
FROM shop_orders GROUP BY 1
ORDER BY num_of_payments DESC, payment_method ASC NULLS FIRST LIMIT 1
"""

CANCELLED_ORDER_RATE_SQL = f"""
SELECT {pct("sum(CAST(order_status = 'Cancelled' AS INTEGER))", "count(*)")} AS cancel_order_rate
FROM shop_orders
"""

PRODUCT_RETURN_RATE_SQL = f"""
SELECT p.product_id, p.product_name,
       {pct("count(DISTINCT r.return_id)", "count(i.order_item_id)")} AS return_rate
FROM shop_products p
JOIN shop_order_lines i ON p.product_id = i.product_id
LEFT JOIN shop_returns r ON i.order_item_id = r.order_item_id
GROUP BY 1, 2
"""

CATEGORY_RETURN_COUNTS_SQL = """
SELECT p.category, CAST(count(DISTINCT r.return_id) AS BIGINT) AS return_items
FROM shop_products p
JOIN shop_order_lines i ON p.product_id = i.product_id
LEFT JOIN shop_returns r ON i.order_item_id = r.order_item_id
GROUP BY 1
"""

REFUND_TREND_SQL = """
SELECT CAST(month(return_date) AS INTEGER) AS month, CAST(year(return_date) AS INTEGER) AS year,
       CAST(count(return_id) AS BIGINT) AS num_of_returns,
       CAST(round(sum(refund_amount), 2) AS DECIMAL(22,2)) AS return_amount
FROM shop_returns GROUP BY 1, 2
"""

TOP_PRODUCT_PER_CATEGORY_SQL = f"""
WITH r AS (
  SELECT p.category, p.product_name, {_REV} AS revenue
  FROM shop_products p JOIN shop_order_lines i ON p.product_id = i.product_id
  GROUP BY 1, 2
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST,
                                product_name ASC NULLS FIRST) AS rn
  FROM r
)
SELECT category, product_name, CAST(revenue AS DECIMAL(32,2)) AS revenue, CAST(1 AS INTEGER) AS rank_category
FROM k WHERE rn = 1
"""

TOP_CUSTOMER_PER_CITY_SQL = f"""
WITH r AS (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.city, {_REV} AS revenue
  FROM shoppers c
  JOIN shop_orders o ON c.customer_id = o.customer_id
  JOIN shop_order_lines i ON o.order_id = i.order_id
  GROUP BY 1, 2, 3
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY revenue DESC NULLS LAST, customer_id) AS rn FROM r
)
SELECT full_name, city, CAST(revenue AS DECIMAL(32,2)) AS revenue, CAST(1 AS INTEGER) AS customer_rank
FROM k WHERE rn = 1
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM shop_order_lines WHERE quantity > 0),
popular AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(pa.n) AS orders_a, any_value(pb.n) AS orders_b,
       (count(*) * (SELECT count(DISTINCT order_id) FROM held))::DOUBLE / (any_value(pa.n) * any_value(pb.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN popular pa ON pa.product_id = a.product_id JOIN popular pb ON pb.product_id = b.product_id
GROUP BY 1, 2
"""

_ORDERS_ONCE = "(SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders)"
_LINES_ONCE = "(SELECT DISTINCT order_item_id, order_id, product_id, quantity * unit_price AS value FROM shop_order_lines)"

CUSTOMER_RFM_SCORES_SQL = f"""
WITH spent AS (SELECT order_id, sum(value) AS spent FROM {_LINES_ONCE} GROUP BY order_id),
customers AS (
  SELECT c.customer_id, CAST((SELECT max(order_date) FROM shop_orders) - max(order_date) AS INTEGER) AS recency_days,
         count(*) AS order_count, CAST(coalesce(sum(spent), 0) AS DECIMAL(32,2)) AS spending
  FROM shoppers c JOIN {_ORDERS_ONCE} o ON o.customer_id = c.customer_id AND order_date IS NOT NULL LEFT JOIN spent USING (order_id)
  GROUP BY c.customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spending) - 1) // count(*) OVER () AS INTEGER) AS spending_score
FROM customers
"""

OVERPAID_REFUNDS_SQL = f"""
SELECT order_item_id, order_id, product_id, CAST(value AS DECIMAL(23,2)) AS paid_amount, count(*) AS return_count,
       CAST(sum(refund_amount) AS DECIMAL(22,2)) AS refunded_amount, CAST(sum(refund_amount) - value AS DECIMAL(24,2)) AS excess_amount
FROM {_LINES_ONCE} JOIN shop_returns USING (order_item_id) GROUP BY order_item_id, order_id, product_id, value
HAVING sum(refund_amount) > value
"""

SHOP_SALES_CUBE_SQL = f"""
SELECT grouping(month) = 0 AS by_month, grouping(city) = 0 AS by_city, grouping(category) = 0 AS by_category, month, city, category,
       CAST(coalesce(sum(value), 0) AS DECIMAL(32,2)) AS revenue, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (
  SELECT l.order_id, o.customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, city, category, value
  FROM {_LINES_ONCE} l LEFT JOIN {_ORDERS_ONCE} o ON o.order_id = l.order_id
  LEFT JOIN shoppers s ON s.customer_id = o.customer_id LEFT JOIN shop_products p ON p.product_id = l.product_id
) GROUP BY CUBE (month, city, category)
"""
