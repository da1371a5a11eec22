"""Every report as a function of ``(spark, root)``.

``root`` is a folder holding the raw tables as ``<table>.parquet``. Each function
reads only the tables its report needs, with their declared schemas, and returns the
report's DataFrame. The report runs when the caller acts on it; building it may run
small jobs first (dimension size checks, and the sorted checkpoint of the top-tiles
ranking).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import card_risk, cards, commerce, scheme_cleaning, schemes, shop_planning
from ledgerlens.sources.loader import read_named


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_named(spark, root, name)


# Payment-scheme reports.

def scheme_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of Success messages per scheme."""
    return schemes.scheme_success_rate(_t(spark, root, "scheme_payments"))


def scheme_failure_codes(spark: SparkSession, root: str) -> DataFrame:
    """Insufficient-funds and system-error responses per scheme."""
    return schemes.scheme_failure_codes(_t(spark, root, "scheme_payments"))


def hourly_timeout_surge(spark: SparkSession, root: str) -> DataFrame:
    """Timeouts per hour with timeouts, and the change from the previous such hour."""
    return schemes.hourly_timeout_surge(_t(spark, root, "scheme_payments"))


def hourly_timeout_surge_dense(spark: SparkSession, root: str) -> DataFrame:
    """Timeouts per clock hour, empty hours filled with 0, and the change from the hour before."""
    return schemes.hourly_timeout_surge(_t(spark, root, "scheme_payments"), fill_gaps=True)


def high_value_system_errors(spark: SparkSession, root: str) -> DataFrame:
    """System-error payments above 2000 AED or SAR."""
    return schemes.high_value_system_errors(_t(spark, root, "scheme_payments"))


def high_value_system_error_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants with a system-error payment above 2000 AED or SAR."""
    return schemes.high_value_system_errors(_t(spark, root, "scheme_payments"), merchants_only=True)


def merchant_sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Merchants whose rounded success rate is below their SLA target."""
    return schemes.merchant_sla_breaches(_t(spark, root, "scheme_payments"), _t(spark, root, "scheme_merchants"))


def merchant_sla_breaches_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Merchants under 90% success with at least 50 payments."""
    return schemes.merchant_sla_breaches(_t(spark, root, "scheme_payments"), _t(spark, root, "scheme_merchants"),
                                         below=90, min_transactions=50)


def top_currency_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant country, the currency with the largest total amount."""
    return schemes.top_currency_per_country(_t(spark, root, "scheme_payments"), _t(spark, root, "scheme_merchants"))


def top_currency_per_country_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant country, the currency used by the most payments."""
    return schemes.top_currency_per_country(_t(spark, root, "scheme_payments"), _t(spark, root, "scheme_merchants"),
                                            by="count")


# Card reports.

def daily_volume_and_value(spark: SparkSession, root: str) -> DataFrame:
    """Card payment count and value per day of month."""
    return cards.daily_volume_and_value(_t(spark, root, "card_payments"))


def daily_volume_and_value_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Card payment count and value per calendar date."""
    return cards.daily_volume_and_value(_t(spark, root, "card_payments"), by_date=True)


def approval_rate(spark: SparkSession, root: str) -> DataFrame:
    """Approved and declined counts and the approval percentage."""
    return cards.approval_rate(_t(spark, root, "card_payments"))


def top_merchants_by_value(spark: SparkSession, root: str) -> DataFrame:
    """The ten merchants with the largest payment value."""
    return cards.top_merchants_by_value(_t(spark, root, "card_payments"))


def avg_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean payment amount per merchant category."""
    return cards.avg_value_by_category(_t(spark, root, "card_payments"), _t(spark, root, "card_merchants"))


def recent_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payment counts for the 30 latest dates with payments."""
    return cards.recent_daily_counts(_t(spark, root, "card_payments"))


def recent_daily_counts_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Payment counts per date in the 30 calendar days ending at the latest date."""
    return cards.recent_daily_counts(_t(spark, root, "card_payments"), calendar=True)


def top_users_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """The twenty users with the largest payment amount."""
    return cards.top_users_by_amount(_t(spark, root, "card_payments"))


def user_monthly_avg_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean payment amount per user and month number."""
    return cards.user_monthly_avg_value(_t(spark, root, "card_payments"))


def user_monthly_avg_value_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean payment amount per user and calendar month."""
    return cards.user_monthly_avg_value(_t(spark, root, "card_payments"), by_year=True)


def multi_category_users(spark: SparkSession, root: str) -> DataFrame:
    """Users who paid in more than five merchant categories."""
    return cards.multi_category_users(_t(spark, root, "card_payments"), _t(spark, root, "card_merchants"))


def early_activated_users(spark: SparkSession, root: str) -> DataFrame:
    """Cardholders whose first payment after signup came within 7 days."""
    return cards.early_activated_users(_t(spark, root, "cardholders"), _t(spark, root, "card_payments"))


def fraud_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of payment rows carrying a fraud flag."""
    return cards.fraud_rate(_t(spark, root, "card_payments"), _t(spark, root, "card_fraud_flags"))


def merchant_fraud_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fraud flags per merchant, every merchant listed."""
    return cards.merchant_fraud_counts(_t(spark, root, "card_merchants"), _t(spark, root, "card_payments"),
                                       _t(spark, root, "card_fraud_flags"))


def fraud_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Amount of flagged payments per merchant category."""
    return cards.fraud_value_by_category(_t(spark, root, "card_merchants"), _t(spark, root, "card_payments"),
                                         _t(spark, root, "card_fraud_flags"))


def repeat_fraud_users(spark: SparkSession, root: str) -> DataFrame:
    """Cardholders with at least three fraud flags."""
    return cards.repeat_fraud_users(_t(spark, root, "cardholders"), _t(spark, root, "card_payments"),
                                    _t(spark, root, "card_fraud_flags"))


def repeat_fraud_users_strict(spark: SparkSession, root: str) -> DataFrame:
    """Cardholders with more than three fraud flags."""
    return cards.repeat_fraud_users(_t(spark, root, "cardholders"), _t(spark, root, "card_payments"),
                                    _t(spark, root, "card_fraud_flags"), min_count=4)


def chargeback_rate(spark: SparkSession, root: str) -> DataFrame:
    """Chargebacks per 100 chargebacks on approved payments (the original form)."""
    return cards.chargeback_rate(_t(spark, root, "card_chargebacks"), _t(spark, root, "card_payments"))


def chargeback_rate_of_approved(spark: SparkSession, root: str) -> DataFrame:
    """Chargebacks per 100 approved payments."""
    return cards.chargeback_rate_of_approved(_t(spark, root, "card_chargebacks"), _t(spark, root, "card_payments"))


def merchant_chargeback_totals(spark: SparkSession, root: str) -> DataFrame:
    """Chargeback amount per merchant."""
    return cards.merchant_chargeback_totals(_t(spark, root, "card_chargebacks"), _t(spark, root, "card_payments"),
                                            _t(spark, root, "card_merchants"))


def category_chargeback_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of chargeback money."""
    return cards.category_chargeback_rate(_t(spark, root, "card_chargebacks"), _t(spark, root, "card_payments"),
                                          _t(spark, root, "card_merchants"))


def category_chargeback_rate_of_approved(spark: SparkSession, root: str) -> DataFrame:
    """Chargebacks per 100 approved payments in each category."""
    return cards.category_chargeback_rate_of_approved(
        _t(spark, root, "card_chargebacks"), _t(spark, root, "card_payments"), _t(spark, root, "card_merchants"))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per calendar month."""
    return cards.monthly_active_users(_t(spark, root, "card_payments"))


def monthly_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per calendar month."""
    return cards.monthly_active_users_approx(_t(spark, root, "card_payments"))


def monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users active in a month and the next."""
    return cards.monthly_retention(_t(spark, root, "card_payments"))


def monthly_retention_by_start(spark: SparkSession, root: str) -> DataFrame:
    """Users active in consecutive months, labelled by the first month's start date."""
    return cards.monthly_retention_by_start(_t(spark, root, "card_payments"))


def user_spend_spikes(spark: SparkSession, root: str) -> DataFrame:
    """User-months followed by a spend rise of more than 200%."""
    return cards.user_spend_spikes(_t(spark, root, "card_payments"))


def user_spend_spikes_adjacent(spark: SparkSession, root: str) -> DataFrame:
    """Spend rises of more than 200% into the very next calendar month."""
    return cards.user_spend_spikes(_t(spark, root, "card_payments"), adjacent=True)


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Payment value per category and its share of the total."""
    return cards.category_revenue_share(_t(spark, root, "card_payments"), _t(spark, root, "card_merchants"))


# Shop reports.

def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month number."""
    return commerce.monthly_revenue(_t(spark, root, "shop_order_lines"), _t(spark, root, "shop_orders"))


def monthly_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month."""
    return commerce.monthly_revenue(_t(spark, root, "shop_order_lines"), _t(spark, root, "shop_orders"),
                                    by_year=True)


def yearly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per year."""
    return commerce.yearly_revenue(_t(spark, root, "shop_order_lines"), _t(spark, root, "shop_orders"))


def sales_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and its reversed-sign change from the previous month."""
    return commerce.sales_growth(_t(spark, root, "shop_order_lines"), _t(spark, root, "shop_orders"))


def revenue_growth_mom(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue growth."""
    return commerce.revenue_growth_mom(_t(spark, root, "shop_order_lines"), _t(spark, root, "shop_orders"))


def customer_spending(spark: SparkSession, root: str) -> DataFrame:
    """Spend per customer full name."""
    return commerce.customer_spending(_t(spark, root, "shop_orders"), _t(spark, root, "shop_order_lines"),
                                      _t(spark, root, "shoppers"))


def customer_spending_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Spend per customer id."""
    return commerce.customer_spending(_t(spark, root, "shop_orders"), _t(spark, root, "shop_order_lines"),
                                      _t(spark, root, "shoppers"), by="id")


def top_percent_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer names in the top five of 100 spend tiles."""
    return commerce.top_percent_customers(_t(spark, root, "shop_orders"), _t(spark, root, "shop_order_lines"),
                                          _t(spark, root, "shoppers"))


def top_percent_customers_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Customers by id in the top five of 100 spend tiles."""
    return commerce.top_percent_customers(_t(spark, root, "shop_orders"), _t(spark, root, "shop_order_lines"),
                                          _t(spark, root, "shoppers"), by="id")


def completed_orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders per customer."""
    return commerce.completed_orders_per_customer(_t(spark, root, "shoppers"), _t(spark, root, "shop_orders"))


def completed_orders_per_customer_with_zeros(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders for every customer, zeros included."""
    return commerce.completed_orders_per_customer(_t(spark, root, "shoppers"), _t(spark, root, "shop_orders"),
                                                  keep_zero=True)


def city_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer city."""
    return commerce.city_revenue(_t(spark, root, "shoppers"), _t(spark, root, "shop_orders"),
                                 _t(spark, root, "shop_order_lines"))


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product name."""
    return commerce.product_revenue(_t(spark, root, "shop_order_lines"), _t(spark, root, "shop_products"))


def product_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product category."""
    return commerce.product_category_revenue(_t(spark, root, "shop_products"), _t(spark, root, "shop_order_lines"))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean line value within each order."""
    return commerce.average_order_value(_t(spark, root, "shop_order_lines"))


def average_order_value_overall(spark: SparkSession, root: str) -> DataFrame:
    """Mean order total across orders with lines."""
    return commerce.average_order_value(_t(spark, root, "shop_order_lines"), overall=True)


def top_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent payment method."""
    return commerce.top_payment_method(_t(spark, root, "shop_orders"))


def cancelled_order_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of cancelled order rows."""
    return commerce.cancelled_order_rate(_t(spark, root, "shop_orders"))


def product_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Returns per 100 order lines for each sold product."""
    return commerce.product_return_rate(_t(spark, root, "shop_products"), _t(spark, root, "shop_order_lines"),
                                        _t(spark, root, "shop_returns"))


def category_return_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct returns per product category with sales."""
    return commerce.category_return_counts(_t(spark, root, "shop_products"), _t(spark, root, "shop_order_lines"),
                                           _t(spark, root, "shop_returns"))


def refund_trend(spark: SparkSession, root: str) -> DataFrame:
    """Returns and refunded amount per calendar month."""
    return commerce.refund_trend(_t(spark, root, "shop_returns"))


def top_product_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The highest-revenue product name per category."""
    return commerce.top_product_per_category(_t(spark, root, "shop_products"), _t(spark, root, "shop_order_lines"))


def top_customer_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The highest-revenue customer per city."""
    return commerce.top_customer_per_city(_t(spark, root, "shoppers"), _t(spark, root, "shop_orders"),
                                          _t(spark, root, "shop_order_lines"))


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cardholders of each signup month still paying n months later."""
    return cards.signup_cohort_retention(_t(spark, root, "cardholders"), _t(spark, root, "card_payments"))


def card_payment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every card payment once, with all that is known about it."""
    return cards.card_payment_facts(*(_t(spark, root, name) for name in (
        "card_payments", "cardholders", "card_merchants", "card_fraud_flags", "card_chargebacks")))


def merchant_statements(spark: SparkSession, root: str) -> DataFrame:
    """Approved payments, chargebacks and net amount per merchant and month."""
    return cards.merchant_statements(_t(spark, root, "card_payments"), _t(spark, root, "card_chargebacks"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    return commerce.products_bought_together(_t(spark, root, "shop_order_lines"))


# Cleaning, risk and planning.

def clean_scheme_payments(spark: SparkSession, root: str) -> DataFrame:
    """Each payment attempt's latest message, in its usual spelling."""
    return scheme_cleaning.clean_scheme_payments(_t(spark, root, "scheme_payments"), _t(spark, root, "scheme_merchants"))


def card_payment_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Runs of card payments of a user in quick succession."""
    return card_risk.card_payment_bursts(_t(spark, root, "card_payments"))


def card_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Every card payment with those of the same user in the hour before."""
    return card_risk.card_velocity(_t(spark, root, "card_payments"))


def breach_point_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants by the share of their users who paid there shortly before their first fraud."""
    return card_risk.breach_point_merchants(_t(spark, root, "card_payments"), _t(spark, root, "card_fraud_flags"))


def fraud_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fraud risk of every card payment from July 2024 on, learned from earlier ones."""
    return card_risk.fraud_risk_scores(_t(spark, root, "card_payments"), _t(spark, root, "card_fraud_flags"))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend of each shop customer, scored 1 to 5."""
    return shop_planning.customer_rfm_scores(_t(spark, root, "shoppers"), _t(spark, root, "shop_orders"), _t(spark, root, "shop_order_lines"))


def overpaid_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with more refunded than paid."""
    return shop_planning.overpaid_refunds(_t(spark, root, "shop_order_lines"), _t(spark, root, "shop_returns"))


def shop_sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and customers by month, city and category, with every subtotal."""
    return shop_planning.shop_sales_cube(
        _t(spark, root, "shop_order_lines"), _t(spark, root, "shop_orders"), _t(spark, root, "shoppers"), _t(spark, root, "shop_products"))


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected sales of every product in the last three months of 2024."""
    return shop_planning.product_demand_forecast(_t(spark, root, "shop_products"), _t(spark, root, "shop_orders"), _t(spark, root, "shop_order_lines"))
