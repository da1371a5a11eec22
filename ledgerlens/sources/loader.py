"""Typed reads of the raw tables.

``read_table`` reads one table with its declared schema and fails before any data
moves if a column is missing or holds a type that cannot be widened safely to the
declared one. Parquet reads keep column pruning and filter pushdown, because the
result is a plain projection of the scan.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerlens.sources.schemas import ALL_TABLES


class SchemaMismatch(ValueError):
    """A raw input lacks a declared column or stores it in an incompatible type."""


# Files whose schemas are read at the same time, each by a small Spark job.
PARALLEL_CHECKS = 16

_INTEGRAL_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


def _fits(actual: DataType, declared: DataType) -> bool:
    """True when every value of ``actual`` converts to ``declared`` without loss."""
    if actual == declared:
        return True
    if type(declared) in (IntegerType, LongType):
        kinds = (ByteType, ShortType, IntegerType) if isinstance(declared, IntegerType) else (
            ByteType, ShortType, IntegerType, LongType)
        return isinstance(actual, kinds)
    if isinstance(declared, DecimalType):
        if isinstance(actual, DecimalType):
            return actual.scale <= declared.scale and (
                actual.precision - actual.scale <= declared.precision - declared.scale)
        digits = _INTEGRAL_DIGITS.get(type(actual))
        return digits is not None and digits <= declared.precision - declared.scale
    if isinstance(declared, TimestampNTZType):
        return isinstance(actual, (TimestampType, TimestampNTZType))
    if isinstance(declared, DateType):
        return isinstance(actual, DateType)
    if isinstance(declared, StringType):
        return isinstance(actual, StringType)
    return False


def check_columns(actual: StructType, declared: StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` naming every missing or mistyped column."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _fits(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def conform(df: DataFrame, declared: StructType, table: str = "input") -> DataFrame:
    """Check ``df`` against ``declared`` and project it to exactly the declared columns."""
    check_columns(df.schema, declared, table)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.<fmt>``."""
    return os.path.join(root, f"{name}.{fmt}")


def stream_path(root: str, name: str, fmt: str = "parquet") -> str:
    """File pattern for streaming table ``name`` from ``root``.

    A stream source needs a folder or a pattern, not a single file; the pattern
    matches both one ``<name>.<fmt>`` file and a folder of that name.
    """
    return os.path.join(root, f"{name}.{fmt}*")


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               table: str | None = None, every_file: bool = False, multi_line: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    Parquet and ORC tables are checked against the schema from a footer, or with
    ``every_file`` from every file's, since a file without a column would read as NULLs.
    CSV must carry a header whose names match the schema, and a malformed value fails the
    read; quotes inside quoted values are doubled, and NULL has no quotes while empty text
    has. ``multi_line`` allows line breaks in
    them, but then no file is split between tasks. JSON must have every declared field in
    some record.
    """
    label = table or path
    if fmt in ("parquet", "orc"):
        raw = spark.read.format(fmt).load(path)
        files = raw.inputFiles() if every_file else []
        if len(files) > 1:
            with ThreadPoolExecutor(PARALLEL_CHECKS) as pool:
                for file, found in zip(files, pool.map(lambda file: spark.read.format(fmt).load(file).schema, files)):
                    check_columns(found, schema, f"{label} ({os.path.basename(file)})")
        return conform(raw, schema, label)
    if fmt == "csv":
        empty = f"empty-{uuid.uuid4().hex}"  # no value of the table is this
        wide = StructType([StructField(f.name, DecimalType(38, 18) if isinstance(f.dataType, DecimalType) else f.dataType) for f in schema.fields])
        read = (spark.read.schema(wide)
                .option("header", True)
                .option("enforceSchema", False)
                .option("mode", "FAILFAST")
                .option("escape", '"')
                .option("multiLine", multi_line)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .option("emptyValue", empty)
                .csv(path))
        return read.select([_csv_value(field, empty).alias(field.name) for field in schema.fields])
    if fmt == "json":
        missing = set(schema.names) - set(spark.read.json(path).columns)
        if missing:
            raise SchemaMismatch(f"{label}: " + "; ".join(f"missing column {name}" for name in sorted(missing)))
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def _csv_value(field: StructField, empty: str) -> Column:
    """A CSV field as declared: empty text in place of its stand-in, and no decimal that had to be rounded."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return F.when(value == empty, "").otherwise(value)
    if isinstance(field.dataType, DecimalType):
        fitting = value.try_cast(field.dataType)
        misfit = F.raise_error(F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), value.cast("string")))
        return F.when(value.isNull() | (fitting == value), fitting).otherwise(misfit)
    return value


def read_named(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the table ``name`` from ``root`` with its declared schema."""
    return read_table(spark, table_path(root, name, fmt), ALL_TABLES[name], fmt, table=name)


def read_tables(spark: SparkSession, root: str, names, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables from ``root``, checking all schemas before returning any."""
    return {name: read_named(spark, root, name, fmt) for name in names}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV that ``read_table`` and other tools read back without a change.

    Fields with a comma, quote or line break stand in double quotes, and quotes in them are
    doubled. NULL is an empty field, empty text a pair of quotes.
    """
    (df.write.option("header", True).option("escape", '"').option("emptyValue", '""').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
