"""Typed readers for the raw payment, card and shop tables."""

from ledgerlens.sources.loader import (
    SchemaMismatch,
    check_columns,
    conform,
    read_named,
    read_table,
    read_tables,
    stream_path,
    table_path,
)
from ledgerlens.sources.schemas import ALL_TABLES, CARD_TABLES, COMMERCE_TABLES, SCHEME_TABLES

__all__ = [
    "ALL_TABLES",
    "CARD_TABLES",
    "COMMERCE_TABLES",
    "SCHEME_TABLES",
    "SchemaMismatch",
    "check_columns",
    "conform",
    "read_named",
    "read_table",
    "read_tables",
    "stream_path",
    "table_path",
]
