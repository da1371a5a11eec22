"""The load, report and streaming jobs as functions of ``(spark, root)``.

``root`` holds the raw tables as ``<table>.parquet``. Outputs go to databases and
folders under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is shared storage; each function returns the job's summary or its final
table as a DataFrame.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.lineage import checkpoint_dir
from ledgerlens.operators.versions import publish
from ledgerlens.plans import folder_reports, jobs, merchant_days
from ledgerlens.sources.loader import read_named, stream_path
from ledgerlens.streaming import jobs as streams


def _database(spark: SparkSession, name: str) -> str:
    """A database named ``name``, created under the checkpoint folder if it is new."""
    jobs.ensure_database(spark, name, f"{checkpoint_dir(spark)}/ledgerlens-warehouse/{name}.db")
    return name


def _fresh(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_dir(spark)}/ledgerlens-streams/{job}-{uuid.uuid4().hex}"


def load_scheme_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the scheme tables into typed tables; one row per table with its row count."""
    return jobs.load_scheme_tables(spark, root, _database(spark, "ledgerlens_scheme"))


def load_card_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the card tables into typed tables; one row per table with its row count."""
    return jobs.load_card_tables(spark, root, _database(spark, "ledgerlens_card"))


def load_commerce_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the shop tables into typed tables; one row per table with its row count."""
    return jobs.load_commerce_tables(spark, root, _database(spark, "ledgerlens_commerce"))


def scheme_reliability_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the scheme tables and write the scheme reports; one row per report."""
    return jobs.scheme_reliability_report_job(spark, root, _database(spark, "ledgerlens_scheme_reports"))


def card_activity_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the card tables and write the card reports; one row per report."""
    return jobs.card_activity_report_job(spark, root, _database(spark, "ledgerlens_card_reports"))


def commerce_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the shop tables and write the shop reports; one row per report."""
    return jobs.commerce_report_job(spark, root, _database(spark, "ledgerlens_commerce_reports"))


def stream_ingest_scheme_payments(spark: SparkSession, root: str) -> DataFrame:
    """Stream the scheme payments into a new table; returns that table."""
    base = _fresh(spark, "ingest")
    streams.ingest_scheme_payments(spark, stream_path(root, "scheme_payments"), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def stream_dedupe_card_payments(spark: SparkSession, root: str) -> DataFrame:
    """Stream the card payments into a new table holding each transaction once."""
    base = _fresh(spark, "dedupe")
    streams.dedupe_card_payments(spark, stream_path(root, "card_payments"), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def stream_hourly_timeouts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the scheme payments into a new table of timeout counts per hour."""
    base = _fresh(spark, "hourly")
    table = f"{_database(spark, 'ledgerlens_streams')}.hourly_timeouts_{base.rsplit('-', 1)[1]}"
    streams.hourly_timeout_counts(spark, stream_path(root, "scheme_payments"), table, f"{base}/checkpoint")
    return spark.table(table)


def upsert_scheme_payment_state(spark: SparkSession, root: str) -> DataFrame:
    """Merge the scheme payment messages into a new table of each attempt's latest message."""
    base = _fresh(spark, "upsert")
    table = f"{_database(spark, 'ledgerlens_streams')}.payment_state_{base.rsplit('-', 1)[1]}"
    streams.upsert_scheme_payment_state(spark, stream_path(root, "scheme_payments"), table, f"{base}/checkpoint")
    return streams.state_table(spark, table)


def card_payment_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide card payment table; returns it."""
    return publish(folder_reports.card_payment_facts(spark, root), f"{_database(spark, 'ledgerlens_card_facts')}.card_payment_facts")


def merchant_statements_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every merchant's monthly statement; returns the table."""
    return publish(folder_reports.merchant_statements(spark, root), f"{_database(spark, 'ledgerlens_card_facts')}.merchant_statements")


def table_links_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the rows whose links point nowhere; one row of counts per link."""
    return jobs.table_links_audit_job(spark, root, _database(spark, "ledgerlens_links"))


def clean_scheme_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Write one clean row per payment attempt; returns the table."""
    return publish(folder_reports.clean_scheme_payments(spark, root), f"{_database(spark, 'ledgerlens_scheme_clean')}.scheme_payments")


def shop_sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the shop's sales by month, city and category with all subtotals; returns the table."""
    return publish(folder_reports.shop_sales_cube(spark, root), f"{_database(spark, 'ledgerlens_shop_facts')}.shop_sales_cube")


def refresh_merchant_day_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply each month of card payments, as it arrived, to this folder's table of daily totals; returns the totals."""
    table = f"{_database(spark, 'ledgerlens_merchant_days')}.day_totals_{zlib.crc32(root.encode()):08x}"
    return merchant_days.refresh_merchant_day_totals(read_named(spark, root, "card_payments"), table)


def merchant_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Write daily summaries of card payment amounts; returns the months' percentiles, read from them."""
    return merchant_days.merchant_amount_percentiles_job(
        read_named(spark, root, "card_payments"), f"{_database(spark, 'ledgerlens_merchant_days')}.amount_summaries")
