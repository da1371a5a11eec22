"""Tables written once in the cluster's shared folder, and global row numbers.

A stored table cuts lineage reliably: every executor can read it again, so a lost
executor never repeats tokenising or sorting, and values that depend on how rows were
partitioned stay fixed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.lineage import checkpoint_dir


#: Bytes of text that Spark hands a Python worker at a time; its own limit of 64 MB takes
#: several times that in each task, outside the memory it manages.
BATCH_BYTES = "8m"

#: Parquet options for tables with megabytes in a row.
LARGE_ROWS = {"parquet.block.row.count.limit": 4}


def small_batches(spark: SparkSession) -> None:
    """Keep batches for Python workers small, unless the session has a limit of its own."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) in ("64m", "64MB", "67108864b", "67108864"):
        spark.conf.set(name, BATCH_BYTES)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder below the checkpoint folder, deleted when the session's JVM ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/ledgerlens-{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the table reading it.

    Spark reads thousands of rows at a time, but never more than a row group. If rows hold
    megabytes each, ``large_rows`` keeps these groups small, so that a task's memory doesn't
    grow with its file.
    """
    spark = df.sparkSession
    path = f"{new_folder(spark, name)}/table"
    df.write.options(compression="zstd", **(LARGE_ROWS if large_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_numbers(df: DataFrame, order: list[str], number: str) -> DataFrame:
    """Add each row's place in the global order of ``order``, from 0, as ``number``.

    Rows are range-partitioned, sorted and stored with their partition and place in it;
    one row per partition then gives every partition its first number. Rows equal in all
    of ``order`` are numbered in an arbitrary but fixed order.
    """
    low = F.lit((1 << 33) - 1)
    placed = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(low)), "sorted")
    first = starts(placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")), "_part", "_n", "_first")
    return (placed.join(F.broadcast(first), "_part")  # one row per partition
            .withColumn(number, F.col("_first") + F.col("_at"))
            .drop("_part", "_at", "_first"))


def starts(totals: DataFrame, part: str, amount: str, start: str) -> DataFrame:
    """For one row per partition, the sum of ``amount`` over all earlier partitions."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum(amount).over(before), F.lit(0)).alias(start))
