"""Allow and block rules for urls, found by a sorted sweep.

A rule names a host with all its subdomains and the start of a path. Written with its
host's labels reversed, ``example.org/es/`` is a prefix, and the keys that begin with a
prefix form one interval in sorted order. Intervals of prefixes lie inside each other or
apart, so a sweep over the sorted rules and urls needs only a stack of the rules that are
open: the top one is the longest that fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.lineage import reliable_checkpoint

ALLOW, BLOCK = "allow", "block"


def host(url: Column) -> Column:
    """The lower-case host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, letters, letters.lower()), F.lit(""))


def path(url: Column) -> Column:
    """The path: what follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Labels from the last to the first, a mark that no host holds, and the path."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path)


def _sweep(enclosing: dict[int, list[tuple[str, str]]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rules = list(enclosing.get(TaskContext.get().partitionId(), []))
        for batch in batches:
            hosts, paths, rules = [], [], []
            for key, rule, url_host, url_path in zip(*(batch[c].to_pylist() for c in ("key", "rule", "host", "path"))):
                while open_rules and not key.startswith(open_rules[-1][0]):
                    open_rules.pop()
                if rule is not None:
                    open_rules.append((key, rule))
                elif open_rules:
                    hosts.append(url_host)
                    paths.append(url_path)
                    rules.append(open_rules[-1][1])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (hosts, paths, rules)], ["host", "path", "rule"])

    return run


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule (column ``rule``) that fits each distinct host and path of ``urls``.

    Urls that no rule fits have no row. A url is looked up under its host and every parent
    domain that is no deeper than some rule's.
    """
    spot = F.instr("rule", "/")
    bare = F.when(spot > 0, F.substring_index("rule", "/", 1)).otherwise(F.col("rule"))
    ruled = (rules.where("rule is not null").select("rule").distinct()
             .withColumn("labels", F.split(F.lower(bare), r"\.", -1))
             .withColumn("key", _key(F.col("labels"), F.when(spot > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise(""))))
    deepest = ruled.agg(F.max(F.size("labels"))).first()[0] or 0
    labels = F.split("host", r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))),
                          lambda n: F.slice(labels, F.size(labels) - n + 1, n))
    probes = (urls.select("host", "path").distinct().where(F.lit(deepest > 0))
              .select("host", "path", F.explode(parents).alias("labels"))
              .select(_key(F.col("labels"), F.col("path")).alias("key"), F.lit(None).cast("string").alias("rule"), "host", "path"))
    none = F.lit(None).cast("string")
    order = ["key", F.col("rule").isNull(), "host", "path"]  # a rule opens before urls with its own key
    rows = probes.union(ruled.select("key", "rule", none, none))
    # The checkpoint keeps rows in their partitions, which the two passes below rely on.
    rows = reliable_checkpoint(rows.repartitionByRange(*order).sortWithinPartitions(*order))

    # Rules that opened in an earlier partition: prefixes of a partition's first key.
    first = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key").alias("first"))
    prefixes = first.select("part", F.explode(F.sequence(F.lit(0), F.length("first"))).alias("n"), "first").select(
        "part", F.expr("substring(first, 1, n)").alias("key"))
    enclosing: dict[int, list[tuple[str, str]]] = {}
    for row in prefixes.join(ruled, "key").select("part", "key", "rule").collect():  # at most a key's length per partition
        enclosing.setdefault(row["part"], []).append((row["key"], row["rule"]))
    for open_rules in enclosing.values():
        open_rules.sort(key=lambda rule: len(rule[0]))
    return (rows.mapInArrow(_sweep(enclosing), "host string, path string, rule string")
            .groupBy("host", "path").agg(F.max_by("rule", F.struct(F.length("rule"), "rule")).alias("rule")))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (column url).

    ``rules`` has rule (``host/path``, as in ``example.org/es/``) and verdict. The longest
    fitting rule decides; its path must start the url's. Without one, ``rule`` is null and
    the verdict is ``otherwise``. A null url, or one without ``://``, has an empty host and
    path. Of rules given twice with different verdicts, ``block`` wins. Columns of these
    four names are replaced; all others stay.
    """
    placed = pages.drop("rule", "verdict").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    verdicts = rules.groupBy("rule").agg(F.max("verdict").alias("verdict"))  # "block" sorts after "allow"
    found = longest_rules(placed, rules).join(verdicts, "rule")
    return placed.join(found, ["host", "path"], "left").select(
        *[c for c in placed.columns if c not in ("host", "path")], "host", "path", "rule",
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
