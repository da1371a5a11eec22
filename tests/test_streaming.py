"""Streaming jobs survive stops and restarts with exactly-once results.

The source files are cut from the sample tables by the tests, in arrival order.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerlens.sources.loader import read_named
from tests.compare import normalized


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in arrival order; return their paths in order."""
    ordered = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy("received_at", "transaction_id")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ordered.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(paths, source, upto):
    """Move the first ``upto`` prepared files into the watched folder."""
    os.makedirs(source, exist_ok=True)
    for path in paths[:upto]:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = os.path.join(source, f"{os.path.basename(path)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, f), target)


def test_command_line_stream_resumes_from_its_checkpoint(spark, data_dir, scratch):
    from ledgerlens.__main__ import main

    payments = read_named(spark, os.path.join(data_dir, "odd"), "scheme_payments")
    paths = _split(payments, os.path.join(scratch, "prepared"), 2)
    source, target = os.path.join(scratch, "source"), os.path.join(scratch, "table")
    args = ["stream", "ingest_scheme_payments", source, target, "--checkpoint", os.path.join(scratch, "ckpt")]
    _land(paths, source, 1)
    assert main(args + ["--max-files", "1"]) == 0
    _land(paths, source, 2)
    assert main(args) == 0
    assert normalized(spark.read.parquet(target).collect()) == normalized(payments.collect())
