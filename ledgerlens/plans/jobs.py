"""Batch jobs: load the raw tables into typed tables, and write every report of a domain.

Outputs are tables in a Spark catalog database. Every write makes a new version of its
table and then switches to it, so a rerun replaces the content, in this process or a
later one whose catalog has never seen the table. A job first checks every input file's
schema, so a missing or mistyped column fails the run before anything is written.
Loaded tables are read back from the catalog for the reports, which cuts the
lineage to the raw files and lets every report scan compact typed columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators.versions import publish, remove_version, table_root, write_version
from ledgerlens.plans import cards, commerce, schemes
from ledgerlens.sources.loader import read_named, read_table, table_path
from ledgerlens.sources.schemas import CARD_TABLES, COMMERCE_TABLES, SCHEME_TABLES

# Reports written at the same time; each is a separate Spark job sharing the cluster.
PARALLEL_WRITES = 4


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it does not exist, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _force_parse(df: DataFrame) -> None:
    """Read every column of a text source once, so malformed values fail before writing."""
    df.select(F.sum(F.hash(*df.columns).cast("long"))).collect()


def load_tables(spark: SparkSession, source_root: str, database: str, tables: dict[str, StructType],
                fmt: str = "parquet") -> DataFrame:
    """Write each raw table of ``tables`` from ``source_root`` into ``database`` unchanged.

    Returns ``table_name, row_count`` for the tables written.
    """
    frames = {name: read_table(spark, table_path(source_root, name, fmt), schema, fmt, table=name, every_file=True)
              for name, schema in tables.items()}
    if fmt in ("csv", "json"):
        for frame in frames.values():
            _force_parse(frame)
    ensure_database(spark, database)

    def write(name: str) -> tuple[str, int]:
        return name, publish(frames[name], f"{database}.{name}").count()

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        counts = list(pool.map(write, list(frames)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_csv_table(spark: SparkSession, path: str, schema: StructType, table: str) -> DataFrame:
    """Load headered CSV files, line breaks within fields included, as the new content of ``table``.

    If any file lacks a column or holds a value that doesn't fit its type, nothing is written.
    """
    rows = read_table(spark, path, schema, "csv", multi_line=True)
    _force_parse(rows)
    return publish(rows, table)


def load_scheme_tables(spark: SparkSession, source_root: str, database: str, fmt: str = "parquet") -> DataFrame:
    """Load ``scheme_merchants`` and ``scheme_payments`` into typed tables."""
    return load_tables(spark, source_root, database, SCHEME_TABLES, fmt)


def load_card_tables(spark: SparkSession, source_root: str, database: str, fmt: str = "parquet") -> DataFrame:
    """Load the five card tables into typed tables."""
    return load_tables(spark, source_root, database, CARD_TABLES, fmt)


def load_commerce_tables(spark: SparkSession, source_root: str, database: str, fmt: str = "parquet") -> DataFrame:
    """Load the five shop tables into typed tables."""
    return load_tables(spark, source_root, database, COMMERCE_TABLES, fmt)


def write_reports(spark: SparkSession, database: str, reports: dict[str, Callable[[], DataFrame]],
                  parallel: int = PARALLEL_WRITES) -> DataFrame:
    """Write each report as table ``database.<name>``; return ``report, row_count``."""

    def write(name: str) -> tuple[str, int]:
        return name, publish(reports[name](), f"{database}.{name}").count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(write, list(reports)))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def _loaded(spark: SparkSession, database: str, names) -> dict[str, DataFrame]:
    return {name: spark.table(f"`{database}`.`{name}`") for name in names}


@contextmanager
def _written_once(spark: SparkSession, database: str, frames: dict[str, DataFrame]) -> Iterator[list[DataFrame]]:
    """``frames`` written below ``database`` for several reports to read, and removed afterwards."""

    def write(name: str) -> str:
        return write_version(frames[name], table_root(spark, f"{database}.{name}"))

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        paths = list(pool.map(write, list(frames)))
    try:
        yield [spark.read.schema(frame.schema).parquet(path) for frame, path in zip(frames.values(), paths)]
    finally:
        for path in paths:
            remove_version(spark, path)


def scheme_reliability_report_job(spark: SparkSession, source_root: str, database: str,
                                  fmt: str = "parquet") -> DataFrame:
    """Load the scheme tables and write the ten scheme reliability reports."""
    load_scheme_tables(spark, source_root, database, fmt)
    t = _loaded(spark, database, SCHEME_TABLES)
    pay, merch = t["scheme_payments"], t["scheme_merchants"]
    reports = {
        "scheme_success_rate": lambda: schemes.scheme_success_rate(pay),
        "scheme_failure_codes": lambda: schemes.scheme_failure_codes(pay),
        "hourly_timeout_surge": lambda: schemes.hourly_timeout_surge(pay),
        "hourly_timeout_surge_dense": lambda: schemes.hourly_timeout_surge(pay, fill_gaps=True),
        "high_value_system_errors": lambda: schemes.high_value_system_errors(pay),
        "high_value_system_error_merchants": lambda: schemes.high_value_system_errors(pay, merchants_only=True),
        "merchant_sla_breaches": lambda: schemes.merchant_sla_breaches(pay, merch),
        "merchant_sla_breaches_fixed": lambda: schemes.merchant_sla_breaches(pay, merch, below=90,
                                                                             min_transactions=50),
        "top_currency_per_country": lambda: schemes.top_currency_per_country(pay, merch),
        "top_currency_per_country_by_count": lambda: schemes.top_currency_per_country(pay, merch, by="count"),
    }
    return write_reports(spark, database, reports)


def card_activity_report_job(spark: SparkSession, source_root: str, database: str,
                             fmt: str = "parquet") -> DataFrame:
    """Load the card tables and write the 21 card activity, fraud and chargeback reports."""
    load_card_tables(spark, source_root, database, fmt)
    t = _loaded(spark, database, CARD_TABLES)
    pay, merch, holders = t["card_payments"], t["card_merchants"], t["cardholders"]
    flags, cbs = t["card_fraud_flags"], t["card_chargebacks"]
    day = F.to_date("transaction_time")
    shared = {
        "payments_by_day": cards.payment_totals(pay, day.cast("timestamp_ntz").alias("transaction_time")),
        "payments_by_merchant": cards.payment_totals(pay, "merchant_id", "status"),
        "payments_by_user": cards.payment_totals(pay, "user_id", F.trunc(day, "month").cast("timestamp_ntz").alias("transaction_time")),
        "disputed_payments": cards.disputed_payments(pay, flags, cbs),
    }
    with _written_once(spark, database, shared) as (by_day, by_merchant, by_user, disputed):
        return write_reports(spark, database, {
            "daily_volume_and_value": lambda: cards.daily_volume_and_value(by_day),
            "approval_rate": lambda: cards.approval_rate(by_merchant),
            "top_merchants_by_value": lambda: cards.top_merchants_by_value(by_merchant),
            "avg_value_by_category": lambda: cards.avg_value_by_category(by_merchant, merch),
            "recent_daily_counts": lambda: cards.recent_daily_counts(by_day),
            "top_users_by_amount": lambda: cards.top_users_by_amount(by_user),
            "user_monthly_avg_value": lambda: cards.user_monthly_avg_value(by_user),
            "multi_category_users": lambda: cards.multi_category_users(pay, merch),
            "early_activated_users": lambda: cards.early_activated_users(holders, pay),
            "fraud_rate": lambda: cards.fraud_rate(by_merchant, flags, disputed),
            "merchant_fraud_counts": lambda: cards.merchant_fraud_counts(merch, disputed, flags),
            "fraud_value_by_category": lambda: cards.fraud_value_by_category(merch, disputed, flags),
            "repeat_fraud_users": lambda: cards.repeat_fraud_users(holders, disputed, flags),
            "chargeback_rate": lambda: cards.chargeback_rate(cbs, disputed),
            "merchant_chargeback_totals": lambda: cards.merchant_chargeback_totals(cbs, disputed, merch),
            "category_chargeback_rate": lambda: cards.category_chargeback_rate(cbs, disputed, merch),
            "monthly_active_users": lambda: cards.monthly_active_users(by_user),
            "monthly_retention": lambda: cards.monthly_retention(by_user),
            "monthly_retention_by_start": lambda: cards.monthly_retention_by_start(by_user),
            "user_spend_spikes": lambda: cards.user_spend_spikes(by_user),
            "category_revenue_share": lambda: cards.category_revenue_share(by_merchant, merch),
        })


def commerce_report_job(spark: SparkSession, source_root: str, database: str,
                        fmt: str = "parquet") -> DataFrame:
    """Load the shop tables and write the 18 revenue, customer, product and return reports."""
    load_commerce_tables(spark, source_root, database, fmt)
    t = _loaded(spark, database, COMMERCE_TABLES)
    people, orders, lines = t["shoppers"], t["shop_orders"], t["shop_order_lines"]
    products, returns = t["shop_products"], t["shop_returns"]
    reports = {
        "monthly_revenue": lambda: commerce.monthly_revenue(lines, orders),
        "yearly_revenue": lambda: commerce.yearly_revenue(lines, orders),
        "sales_growth": lambda: commerce.sales_growth(lines, orders),
        "customer_spending": lambda: commerce.customer_spending(orders, lines, people),
        "top_percent_customers": lambda: commerce.top_percent_customers(orders, lines, people),
        "completed_orders_per_customer": lambda: commerce.completed_orders_per_customer(people, orders),
        "city_revenue": lambda: commerce.city_revenue(people, orders, lines),
        "product_revenue": lambda: commerce.product_revenue(lines, products),
        "product_category_revenue": lambda: commerce.product_category_revenue(products, lines),
        "average_order_value": lambda: commerce.average_order_value(lines),
        "top_payment_method": lambda: commerce.top_payment_method(orders),
        "cancelled_order_rate": lambda: commerce.cancelled_order_rate(orders),
        "product_return_rate": lambda: commerce.product_return_rate(products, lines, returns),
        "category_return_counts": lambda: commerce.category_return_counts(products, lines, returns),
        "refund_trend": lambda: commerce.refund_trend(returns),
        "top_product_per_category": lambda: commerce.top_product_per_category(products, lines),
        "revenue_growth_mom": lambda: commerce.revenue_growth_mom(lines, orders),
        "top_customer_per_city": lambda: commerce.top_customer_per_city(people, orders, lines),
    }
    return write_reports(spark, database, reports)


# Child table, its parent, and the column, named alike in both, that links them.
TABLE_LINKS = [
    ("scheme_payments", "scheme_merchants", "merchant_id"),
    ("card_payments", "card_merchants", "merchant_id"),
    ("card_payments", "cardholders", "user_id"),
    ("card_fraud_flags", "card_payments", "transaction_id"),
    ("card_chargebacks", "card_payments", "transaction_id"),
    ("shop_orders", "shoppers", "customer_id"),
    ("shop_order_lines", "shop_orders", "order_id"),
    ("shop_order_lines", "shop_products", "product_id"),
    ("shop_returns", "shop_order_lines", "order_item_id"),
]


def table_links_audit_job(spark: SparkSession, source_root: str, database: str) -> DataFrame:
    """Count the rows of every child table whose link is NULL or points nowhere.

    The latter are written, with all columns, to ``unmatched_<child>_<column>`` tables.
    """
    ensure_database(spark, database)

    def audit(link: tuple[str, str, str]) -> tuple:
        child, parent, column = link
        rows, parents = read_named(spark, source_root, child), read_named(spark, source_root, parent)
        lost = rows.where(F.col(column).isNotNull()).join(parents.select(column).distinct(), column, "left_anti")
        unmatched = publish(lost.select(*rows.columns), f"{database}.unmatched_{child}_{column}").count()
        total, known = rows.agg(F.count(F.lit(1)), F.count(column)).first()
        return child, column, parent, total, total - known, unmatched

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        found = list(pool.map(audit, TABLE_LINKS))
    return spark.createDataFrame(found, "child_table string, link_column string, parent_table string, "
                                        "row_count bigint, null_count bigint, unmatched_count bigint")
