"""Declared schemas of the twelve raw tables.

Money is ``decimal(12,2)``, timestamps carry no zone (``timestamp_ntz``), keys are
``bigint``. Every loader reads with these schemas and never infers one, so a report
always sees the same column names and types whatever produced the files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEME_MERCHANTS = _schema(
    ("merchant_id", StringType()),
    ("country", StringType()),
    ("sla_target", PERCENT),
)

SCHEME_PAYMENTS = _schema(
    ("transaction_id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("merchant_id", StringType()),
    ("scheme", StringType()),
    ("amount", MONEY),
    ("currency", StringType()),
    ("status", StringType()),
    ("iso_response_code", IntegerType()),
    ("received_at", TimestampNTZType()),
)

CARDHOLDERS = _schema(
    ("user_id", LongType()),
    ("signup_date", DateType()),
)

CARD_MERCHANTS = _schema(
    ("merchant_id", LongType()),
    ("merchant_name", StringType()),
    ("category", StringType()),
    ("country", StringType()),
)

CARD_PAYMENTS = _schema(
    ("transaction_id", LongType()),
    ("user_id", LongType()),
    ("merchant_id", LongType()),
    ("transaction_time", TimestampNTZType()),
    ("amount", MONEY),
    ("status", StringType()),
    ("received_at", TimestampNTZType()),
)

CARD_FRAUD_FLAGS = _schema(
    ("transaction_id", LongType()),
    ("fraud_flag", IntegerType()),
)

CARD_CHARGEBACKS = _schema(
    ("transaction_id", LongType()),
    ("chargeback_amount", MONEY),
    ("chargeback_date", DateType()),
)

SHOPPERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("city", StringType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("order_status", StringType()),
    ("payment_method", StringType()),
)

SHOP_ORDER_LINES = _schema(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
)

SHOP_PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("supplier", StringType()),
    ("launch_date", DateType()),
)

SHOP_RETURNS = _schema(
    ("return_id", LongType()),
    ("order_item_id", LongType()),
    ("return_date", DateType()),
    ("return_reason", StringType()),
    ("refund_amount", MONEY),
)

# Table name -> declared schema, grouped by the three domains.
SCHEME_TABLES = {
    "scheme_merchants": SCHEME_MERCHANTS,
    "scheme_payments": SCHEME_PAYMENTS,
}
CARD_TABLES = {
    "cardholders": CARDHOLDERS,
    "card_merchants": CARD_MERCHANTS,
    "card_payments": CARD_PAYMENTS,
    "card_chargebacks": CARD_CHARGEBACKS,
    "card_fraud_flags": CARD_FRAUD_FLAGS,
}
COMMERCE_TABLES = {
    "shoppers": SHOPPERS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_lines": SHOP_ORDER_LINES,
    "shop_products": SHOP_PRODUCTS,
    "shop_returns": SHOP_RETURNS,
}
ALL_TABLES = {**SCHEME_TABLES, **CARD_TABLES, **COMMERCE_TABLES}
