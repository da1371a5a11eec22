"""Build small typed tables from Python rows for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.sources.schemas import ALL_TABLES


def table(spark, name: str, rows: list[dict]):
    """A DataFrame with table ``name``'s declared schema; missing fields are NULL."""
    schema = ALL_TABLES[name]
    data = []
    for row in rows:
        values = []
        for field in schema.fields:
            v = row.get(field.name)
            kind = field.dataType.simpleString()
            if v is not None and kind.startswith("decimal"):
                v = Decimal(str(v))
            elif isinstance(v, str) and kind == "date":
                v = dt.date.fromisoformat(v)
            elif isinstance(v, str) and kind.startswith("timestamp"):
                v = dt.datetime.fromisoformat(v)
            values.append(v)
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)
