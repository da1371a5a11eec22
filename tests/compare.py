"""Helpers to compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from ledgerlens.sources.schemas import ALL_TABLES

_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "boolean": "BOOLEAN",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def duckdb_answer(root: str, sql: str):
    """Run ``sql`` in DuckDB over the raw tables under ``root`` registered as views."""
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, types, rows


def spark_type_as_duckdb(simple: str) -> str:
    if simple.startswith("decimal"):
        return simple.upper().replace(" ", "")
    return _TYPES.get(simple, simple)


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (1, f"{value:.9g}")
    if isinstance(value, Decimal):
        return (1, f"{value:.6f}")
    if isinstance(value, bool):
        return (1, str(int(value)))
    if isinstance(value, int):
        return (1, str(value))
    if isinstance(value, (dt.datetime, dt.date)):
        return (1, value.isoformat())
    return (1, str(value))


def normalized(rows) -> list[tuple]:
    """Rows as comparable tuples, sorted, so two multisets compare equal iff they match."""
    return sorted(tuple(_norm(v) for v in row) for row in rows)
