"""CSV files give back every value; a bad file changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest

from ledgerlens.plans import jobs
from ledgerlens.sources.loader import write_csv
from ledgerlens.sources.schemas import SHOP_RETURNS

TEXTS = [None, "", '"', '""', "a,b", "\\", '\\"', "a\\", "x\ny", "x\r\ny", "x\ry", "\n", " lead", "trail ", "\t", "#c", "é😀 ", "\\N", "null", "NULL",
         'a"b,c\n"', "'", "\x00", ' "q" ', "\r", "﻿x", "-"]


def database(spark, folder):
    name = f"csv_{uuid.uuid4().hex}"
    jobs.ensure_database(spark, name, f"{folder}/{name}.db")
    return name


def test_every_value_survives(spark, scratch):
    rows = [(at, None if at % 3 else at, dt.date(2024, 1, 1) if at % 2 else None, text, Decimal("1.50") if at % 2 else None) for at, text in enumerate(TEXTS)]
    write_csv(spark.createDataFrame(rows, SHOP_RETURNS).repartition(3), f"{scratch}/returns.csv")
    loaded = jobs.load_csv_table(spark, f"{scratch}/returns.csv", SHOP_RETURNS, f"{database(spark, scratch)}.returns")
    assert loaded.schema == SHOP_RETURNS and sorted(map(tuple, loaded.collect())) == rows


# Made up: files that another tool got wrong.
@pytest.mark.parametrize("bad", ["return_id,order_item_id,return_date,return_reason\n2,2,2024-01-01,x\n",
                                 "return_id,order_item_id,return_date,return_reason,refund_amount\n2,2,2024-01-01,x,many\n",
                                 "return_id,order_item_id,return_date,return_reason,refund_amount\n2,2,2024-01-01,x,1.234\n",
                                 "return_id,order_item_id,return_date,return_reason,refund_amount\n2.5,2,2024-01-01,x,1.23\n"])
def test_a_bad_file_writes_nothing(spark, scratch, bad):
    path, name = f"{scratch}/returns.csv", f"{database(spark, scratch)}.returns"
    write_csv(spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), "x", Decimal(1))], SHOP_RETURNS), path)
    assert jobs.load_csv_table(spark, path, SHOP_RETURNS, name).count() == 1
    with open(os.path.join(path, "part-bad.csv"), "w", encoding="utf-8") as file:
        file.write(bad)
    with pytest.raises(Exception):
        jobs.load_csv_table(spark, path, SHOP_RETURNS, name)
    assert spark.table(name).count() == 1
