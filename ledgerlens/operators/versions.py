"""Tables kept as numbered version folders, so that a rerun in any process finds them.

Each write goes to a new folder below the table's own. Spark marks a finished write with
``_SUCCESS``, and that marker alone makes a version count: a write that was killed leaves
a folder that readers skip and the next write passes over. Nothing is replaced in place.
A catalog table, where one is wanted, points at the newest version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"v(\d{8})(-\w+)?$")


def _folder(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str, finished: bool = True) -> list[str]:
    """Version folders below ``root``, oldest first; with ``finished`` only complete ones."""
    folder, files = _folder(spark, root)
    if not files.exists(folder):
        return []
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = sorted(status.getPath().getName() for status in files.listStatus(folder) if _VERSION.match(status.getPath().getName()))
    return [f"{root}/{name}" for name in names if not finished or files.exists(marker(f"{root}/{name}/_SUCCESS"))]


def write_version(df: DataFrame, root: str, kind: str = "", *by: str) -> str:
    """Write ``df``, partitioned by the columns ``by``, as the next version below ``root`` and return its folder."""
    last = versions(df.sparkSession, root, finished=False)
    number = int(_VERSION.search(last[-1])[1]) + 1 if last else 1
    path = f"{root}/v{number:08d}{kind and '-' + kind}"
    df.write.partitionBy(*by).parquet(path)
    return path


def remove_version(spark: SparkSession, path: str) -> None:
    """Delete a version folder that the caller wrote itself in this run."""
    folder, files = _folder(spark, path)
    files.delete(folder, True)


def table_root(spark: SparkSession, table: str) -> str:
    """The folder of catalog table ``table`` (``database.name`` or ``name``), below its database's."""
    database, _, name = table.replace("`", "").rpartition(".")
    found = spark.catalog.getDatabase(database or spark.catalog.currentDatabase())
    return f"{found.locationUri.rstrip('/')}/{name}"


def publish(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the new content of catalog table ``table`` and return the table.

    Readers see the old content until the new is complete. It doesn't matter whether this
    session's catalog knew the table.
    """
    spark = df.sparkSession
    path = write_version(df, table_root(spark, table))
    quoted = ".".join(f"`{part}`" for part in table.replace("`", "").split("."))
    if spark.catalog.tableExists(table.replace("`", "")) and spark.table(quoted).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
        spark.catalog.refreshTable(quoted)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quoted}")
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{path}'")
    return spark.table(quoted)
