import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.llm.storage import LARGE_ROWS, stored


def test_large_rows_are_read_a_few_at_a_time(spark):
    rows = spark.range(0, 50, 1, 2).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    table = stored(rows, "large", large_rows=True)
    assert sorted(map(tuple, table.collect())) == [(at, "x" * 1000) for at in range(50)]
    for path in table.inputFiles():
        file = pq.ParquetFile(os.path.abspath(path.removeprefix("file://"))).metadata
        assert max(file.row_group(at).num_rows for at in range(file.num_row_groups)) <= LARGE_ROWS["parquet.block.row.count.limit"]
