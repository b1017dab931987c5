"""Proofs of a manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from stationrain.llm.manifest import folded, proof_hash, row_hash, with_proofs

SCHEMA = "id long, part string, root string, row int"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _levels(nodes: list[str], children: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_sha("".join(last[k:k + children])) for k in range(0, len(last), children)])
    return levels


def _siblings(levels: list[list[str]], at: int, children: int) -> str:
    out = ""
    for nodes in levels[:-1]:
        run = at - at % children
        out += "".join(nodes[run:at] + nodes[at + 1:run + children])
        at //= children
    return out


@pytest.mark.parametrize("children", [2, 3, 8])
def test_proofs_equal_trees(spark, children):
    # Groups of one row, of full runs, of one row more; null, empty and non-ASCII
    # names; null and repeated ids; rows repeated exactly; a column named like a result.
    sizes = {None: 1, "": 9, "a": 64, "é": 65, "Z": 8}
    rows = [(k // 2 if part == "a" else k, part, None if k % 3 else "ü", 0) for part, n in sizes.items()
            for k in range(n)] + [(None, "é", "x", 1)] * 2
    leaves = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", row_hash("id", "part", "root", "row"))
    found = with_proofs(leaves, group="part", order="id", children=children)
    found = found.select("row.*", F.col("subroot"), F.col("root").alias("top"), proof_hash(F.col("proof")).alias("proof"),
                         folded(F.col("row.leaf"), F.col("proof")).alias("folded"),
                         folded(F.sha2(F.lit("other"), 256), F.col("proof")).alias("forged")).collect()

    groups = {part: _levels([leaf for _, leaf in sorted(
        ((r[0] is not None, r[0] or 0), _leaf(r)) for r in rows if r[1] == part)], children) for part in sizes}
    order = sorted(groups, key=lambda part: (part is not None, (part or "").encode()))
    top = _levels([groups[part][-1][0] for part in order], children)
    want = sorted((leaf, groups[part][-1][0], top[-1][0],
                   _sha(_siblings(groups[part], k, children) + _siblings(top, order.index(part), children)))
                  for part in groups for k, leaf in enumerate(groups[part][0]))
    assert sorted((r.leaf, r.subroot, r.top, r.proof) for r in found) == want
    assert all(r.folded == r.top != r.forged for r in found)


def test_values_that_read_alike_differ(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), ("-", "a"), ("", "a")], "x string, y string")
    assert rows.select(row_hash("x", "y")).distinct().count() == 6


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, "x", 0)], SCHEMA).withColumn("leaf", row_hash("id"))
    row = with_proofs(one, "part", "id").first()
    assert row.root == row.subroot == row.row.leaf and row.proof == []
    assert with_proofs(one.limit(0), "part", "id").count() == 0
