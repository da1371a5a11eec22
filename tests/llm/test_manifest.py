"""Merkle manifests against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root over the leaves, and for each the texts before and after its digest at every level."""
    proofs, nodes = [[] for _ in leaves], [(leaf, [at]) for at, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[at:at + 2] for at in range(0, len(nodes), 2)]
        for run in runs:
            for place, (_, below) in enumerate(run):
                for at in below:
                    proofs[at].append(("".join(n for n, _ in run[:place]), "".join(n for n, _ in run[place + 1:])))
        nodes = [(digest(*(n for n, _ in run)), [at for _, below in run for at in below]) for run in runs]
    return nodes[0][0], proofs


ROWS = [(at, "aé" if at % 3 else "b", "x") for at in range(23)] + [(None, "b", "x"), (7, None, "x"), (5, "b", "x"), (5, "b", "x"), (9, "", "x"), (9, "~", None)]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_every_proof_leads_to_the_root(spark, levels):
    rows = spark.createDataFrame(ROWS, "id int, part string, root string").withColumn("leaf", manifest.row_digest("id", "part", "root"))
    found = manifest.with_proofs(rows, "part", ["id"], levels=levels)
    assert found.columns == ["id", "part", "leaf", "subroot", "root", "proof"]
    got = sorted((str(r.part), str(r.id), r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in found.collect())

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    parts = sorted({part for _, part, _ in ROWS}, key=lambda part: (part is not None, (part or "").encode()))
    members = [sorted((row for row in ROWS if row[1] == part), key=lambda row: (row[0] is not None, row[0], leaf(row))) for part in parts]
    trees = [tree([leaf(row) for row in rows]) for rows in members]
    root, above = tree([subroot for subroot, _ in trees])
    expected = sorted((str(row[1]), str(row[0]), leaf(row), subroot, root, own + up)
                      for rows, (subroot, proofs), up in zip(members, trees, above) for row, own in zip(rows, proofs))
    assert got == expected
    fits = found.select((manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("fits"),
                        (manifest.folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).alias("forged"))
    assert {tuple(row) for row in fits.collect()} == {(True, False)}


def test_no_rows(spark):
    rows = spark.createDataFrame([], "id int, part string, leaf string")
    assert manifest.with_proofs(rows, "part", ["id"]).collect() == []
