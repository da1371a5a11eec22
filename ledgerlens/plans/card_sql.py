"""DuckDB reference SQL for the card reports, over tables named as the raw inputs."""

from ledgerlens.plans.sql_terms import cents, mean, pct

_MONEY = "CAST(round(sum({0}), 2) AS DECIMAL(22,2))"

DAILY_VOLUME_AND_VALUE_SQL = f"""
SELECT CAST(day(transaction_time) AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS transaction_count,
       {_MONEY.format("amount")} AS transaction_value
FROM card_payments GROUP BY 1
"""

DAILY_VOLUME_AND_VALUE_BY_DATE_SQL = f"""
SELECT CAST(transaction_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS transaction_count,
       {_MONEY.format("amount")} AS transaction_value
FROM card_payments GROUP BY 1
"""

_APPROVED = "sum(CASE WHEN status = 'approved' THEN 1 ELSE 0 END)"

APPROVAL_RATE_SQL = f"""
SELECT CAST({_APPROVED} AS BIGINT) AS approved,
       CAST(sum(CASE WHEN status = 'declined' THEN 1 ELSE 0 END) AS BIGINT) AS declined,
       {pct(_APPROVED, "count(*)")} AS approval_rate
FROM card_payments
"""

TOP_MERCHANTS_BY_VALUE_SQL = f"""
SELECT merchant_id, {_MONEY.format("amount")} AS total_transaction
FROM card_payments GROUP BY 1
ORDER BY total_transaction DESC NULLS LAST, merchant_id ASC NULLS FIRST LIMIT 10
"""

AVG_VALUE_BY_CATEGORY_SQL = f"""
SELECT m.category, {mean("sum(p.amount)", "count(p.amount)")} AS avg_value
FROM card_payments p JOIN card_merchants m ON p.merchant_id = m.merchant_id
GROUP BY 1
"""

RECENT_DAILY_COUNTS_SQL = """
SELECT CAST(transaction_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS num_of_transactions
FROM card_payments GROUP BY 1 ORDER BY 1 DESC LIMIT 30
"""

RECENT_DAILY_COUNTS_CALENDAR_SQL = """
WITH d AS (
  SELECT CAST(transaction_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS num_of_transactions
  FROM card_payments GROUP BY 1
)
SELECT day, num_of_transactions FROM d
WHERE day >= (SELECT max(day) FROM d) - 29 AND day <= (SELECT max(day) FROM d)
"""

TOP_USERS_BY_AMOUNT_SQL = f"""
SELECT user_id, {_MONEY.format("amount")} AS total_amount
FROM card_payments GROUP BY 1
ORDER BY total_amount DESC NULLS LAST, user_id ASC NULLS FIRST LIMIT 20
"""

USER_MONTHLY_AVG_VALUE_SQL = f"""
SELECT user_id, CAST(month(transaction_time) AS INTEGER) AS month,
       {mean("sum(amount)", "count(amount)")} AS avg_value
FROM card_payments GROUP BY 1, 2
"""

USER_MONTHLY_AVG_VALUE_BY_YEAR_SQL = f"""
SELECT user_id, CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       {mean("sum(amount)", "count(amount)")} AS avg_value
FROM card_payments GROUP BY 1, 2, 3
"""

MULTI_CATEGORY_USERS_SQL = """
SELECT p.user_id, CAST(count(DISTINCT m.category) AS BIGINT) AS categories
FROM card_payments p JOIN card_merchants m ON p.merchant_id = m.merchant_id
GROUP BY 1 HAVING count(DISTINCT m.category) > 5
"""

EARLY_ACTIVATED_USERS_SQL = """
WITH f AS (
  SELECT u.user_id, u.signup_date, min(p.transaction_time) AS transaction_date
  FROM cardholders u JOIN card_payments p
    ON u.user_id = p.user_id AND p.transaction_time >= CAST(u.signup_date AS TIMESTAMP)
  GROUP BY 1, 2
)
SELECT user_id, signup_date, transaction_date,
       CAST(datediff('day', signup_date, CAST(transaction_date AS DATE)) AS INTEGER) AS days_to_transaction
FROM f WHERE datediff('day', signup_date, CAST(transaction_date AS DATE)) <= 7
"""

FRAUD_RATE_SQL = f"""
SELECT {pct("count(f.fraud_flag)", "count(*)", digits=4)} AS fraud_rate
FROM card_payments p LEFT JOIN card_fraud_flags f ON p.transaction_id = f.transaction_id
"""

MERCHANT_FRAUD_COUNTS_SQL = """
SELECT m.merchant_id, m.merchant_name, CAST(count(f.fraud_flag) AS BIGINT) AS fraud_count
FROM card_merchants m
LEFT JOIN card_payments p ON m.merchant_id = p.merchant_id
LEFT JOIN card_fraud_flags f ON p.transaction_id = f.transaction_id
GROUP BY 1, 2
"""

FRAUD_VALUE_BY_CATEGORY_SQL = f"""
SELECT m.category, {_MONEY.format("p.amount")} AS fraud_amount
FROM card_merchants m
JOIN card_payments p ON m.merchant_id = p.merchant_id
JOIN card_fraud_flags f ON p.transaction_id = f.transaction_id
WHERE f.fraud_flag IS NOT NULL
GROUP BY 1
"""

_REPEAT = """
SELECT u.user_id, CAST(count(f.fraud_flag) AS BIGINT) AS fraud_count
FROM cardholders u
JOIN card_payments p ON u.user_id = p.user_id
JOIN card_fraud_flags f ON p.transaction_id = f.transaction_id
GROUP BY 1 HAVING count(f.fraud_flag) >= {0}
"""

REPEAT_FRAUD_USERS_SQL = _REPEAT.format(3)

REPEAT_FRAUD_USERS_STRICT_SQL = _REPEAT.format(4)

CHARGEBACK_RATE_SQL = f"""
SELECT {pct("count(*)", "count(CASE WHEN p.status = 'approved' THEN 1 END)", digits=4)} AS chargeback_rate
FROM card_chargebacks c LEFT JOIN card_payments p ON c.transaction_id = p.transaction_id
"""

CHARGEBACK_RATE_OF_APPROVED_SQL = f"""
SELECT {pct("(SELECT count(*) FROM card_chargebacks)",
            "(SELECT count(*) FROM card_payments WHERE status = 'approved')", digits=4)} AS chargeback_rate
"""

MERCHANT_CHARGEBACK_TOTALS_SQL = f"""
SELECT m.merchant_name, {_MONEY.format("c.chargeback_amount")} AS total_chargeback
FROM card_chargebacks c
JOIN card_payments p ON c.transaction_id = p.transaction_id
JOIN card_merchants m ON p.merchant_id = m.merchant_id
GROUP BY m.merchant_id, m.merchant_name
"""

CATEGORY_CHARGEBACK_RATE_SQL = f"""
WITH t AS (
  SELECT m.category, round(sum(c.chargeback_amount), 2) AS total
  FROM card_chargebacks c
  JOIN card_payments p ON c.transaction_id = p.transaction_id
  JOIN card_merchants m ON p.merchant_id = m.merchant_id
  GROUP BY 1
)
SELECT category, {pct(cents("total"), cents("sum(total) OVER ()"))} AS chargeback_rate FROM t
"""

CATEGORY_CHARGEBACK_RATE_OF_APPROVED_SQL = f"""
WITH cb AS (SELECT transaction_id, count(*) AS n FROM card_chargebacks GROUP BY 1)
SELECT m.category,
       {pct("coalesce(sum(cb.n), 0)", "count(*) FILTER (WHERE p.status = 'approved')")} AS chargeback_rate
FROM card_payments p
JOIN card_merchants m ON p.merchant_id = m.merchant_id
LEFT JOIN cb ON p.transaction_id = cb.transaction_id
GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM card_payments GROUP BY 1, 2
"""

_MONTH_THEN_NEXT = f"""
WITH spend AS (
  SELECT coalesce(user_id, -1) AS payer, date_trunc('month', transaction_time) AS month, round(sum(amount), 2) AS total
  FROM card_payments GROUP BY ALL
)
SELECT nullif(one.payer, -1) AS user_id, CAST(year(one.month) AS INTEGER) AS year, CAST(month(one.month) AS INTEGER) AS month,
       CAST(one.total AS DECIMAL(22,2)) AS total_transaction, CAST(later.total AS DECIMAL(22,2)) AS next_month_spend,
       {pct(cents("later.total - one.total"), cents("one.total"))} AS percentage_increase
FROM spend one ASOF JOIN spend later ON one.payer = later.payer AND one.month < later.month
WHERE percentage_increase > 200
"""

USER_SPEND_SPIKES_SQL = _MONTH_THEN_NEXT

USER_SPEND_SPIKES_ADJACENT_SQL = _MONTH_THEN_NEXT + "AND later.month = one.month + INTERVAL 1 MONTH\n"

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH s AS (
  SELECT m.category, sum(p.amount) AS s
  FROM card_payments p JOIN card_merchants m ON p.merchant_id = m.merchant_id
  GROUP BY 1
)
SELECT category, CAST(round(s, 2) AS DECIMAL(22,2)) AS revenue,
       {pct(cents("s"), cents("sum(s) OVER ()"))} AS category_contribution
FROM s
"""

SIGNUP_COHORT_RETENTION_SQL = f"""
SELECT date_trunc('month', signup_date)::DATE AS signup_month,
       datediff('month', signup_date, transaction_time::DATE)::INTEGER AS months_since_signup,
       any_value(size) AS cohort_size, count(DISTINCT user_id) AS active_users,
       {pct("count(DISTINCT user_id)", "any_value(size)")} AS retention_rate
FROM (SELECT *, count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS size FROM cardholders WHERE signup_date IS NOT NULL)
JOIN card_payments USING (user_id)
WHERE transaction_time >= signup_date
GROUP BY 1, 2
"""

CARD_PAYMENT_FACTS_SQL = """
SELECT p.transaction_id, p.user_id, p.merchant_id, transaction_time, amount, status, signup_date, merchant_name, category, country,
       (SELECT count(fraud_flag) FROM card_fraud_flags f WHERE f.transaction_id = p.transaction_id) AS fraud_flags,
       (SELECT count(*) FROM card_chargebacks c WHERE c.transaction_id = p.transaction_id) AS chargebacks,
       (SELECT sum(chargeback_amount) FROM card_chargebacks c WHERE c.transaction_id = p.transaction_id)::DECIMAL(22,2) AS chargeback_amount
FROM (SELECT DISTINCT * FROM card_payments) p LEFT JOIN cardholders USING (user_id) LEFT JOIN card_merchants USING (merchant_id)
"""

MERCHANT_STATEMENTS_SQL = """
WITH entry AS (
  SELECT DISTINCT transaction_id, merchant_id, date_trunc('month', transaction_time)::DATE AS month, 1 AS ok, amount AS paid, 0 AS cb, 0.00 AS back
  FROM card_payments WHERE status = 'approved'
  UNION ALL
  SELECT transaction_id, merchant_id, date_trunc('month', chargeback_date)::DATE, 0, 0, 1, chargeback_amount
  FROM card_chargebacks LEFT JOIN (SELECT DISTINCT transaction_id, merchant_id FROM card_payments) USING (transaction_id)
)
SELECT merchant_id, month, sum(ok)::BIGINT AS approved_count, coalesce(sum(paid), 0)::DECIMAL(22,2) AS approved_amount,
       sum(cb)::BIGINT AS chargeback_count, coalesce(sum(back), 0)::DECIMAL(22,2) AS chargeback_amount,
       (coalesce(sum(paid), 0) - coalesce(sum(back), 0))::DECIMAL(23,2) AS net_amount
FROM entry GROUP BY 1, 2
"""

CARD_PAYMENT_BURSTS_SQL = """
WITH once AS (SELECT DISTINCT * FROM card_payments WHERE user_id IS NOT NULL),
begun AS (
  SELECT *, coalesce(transaction_time > lag(transaction_time) OVER w + INTERVAL 30 MINUTE, true) AS begins
  FROM once WINDOW w AS (PARTITION BY user_id ORDER BY transaction_time, transaction_id)
),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY transaction_time, transaction_id) AS run FROM begun)
SELECT user_id, min(transaction_time) AS burst_start, max(transaction_time) AS burst_end, count(*) AS payment_count,
       count(DISTINCT merchant_id) AS merchant_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM numbered GROUP BY user_id, run HAVING count(*) > 1
"""

CARD_VELOCITY_SQL = """
WITH once AS (SELECT DISTINCT transaction_id, user_id, transaction_time, amount FROM card_payments)
SELECT a.transaction_id, a.user_id, a.transaction_time, CASE WHEN a.user_id IS NOT NULL THEN count(b.transaction_id) END AS earlier_count,
       CAST(CASE WHEN a.user_id IS NOT NULL THEN coalesce(sum(b.amount), 0) END AS DECIMAL(22,2)) AS earlier_amount
FROM once a LEFT JOIN once b
  ON b.user_id = a.user_id AND b.transaction_time < a.transaction_time AND b.transaction_time >= a.transaction_time - INTERVAL 60 MINUTE
GROUP BY a.transaction_id, a.user_id, a.transaction_time
"""

BREACH_POINT_MERCHANTS_SQL = """
WITH fraud AS (
  SELECT user_id, min(transaction_time) AS first_fraud FROM card_payments
  WHERE transaction_id IN (SELECT transaction_id FROM card_fraud_flags WHERE fraud_flag IS NOT NULL) GROUP BY user_id
)
SELECT merchant_id, count(DISTINCT p.user_id) AS user_count,
       count(DISTINCT p.user_id) FILTER (transaction_time < first_fraud AND transaction_time >= first_fraud - INTERVAL 720 HOUR) AS exposed_count,
       exposed_count / user_count AS exposed_share
FROM card_payments p LEFT JOIN fraud USING (user_id) WHERE p.user_id IS NOT NULL GROUP BY merchant_id
"""
