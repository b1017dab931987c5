"""Manifests that prove each row of a dataset with a short list of hashes.

Rows are hashed into leaves.  Within each group (a language, a source), ordered
leaves are hashed in runs of ``children`` nodes, runs of those again, and so on
up to one hash, the group's subroot; subroots form the same kind of tree up to
the root.  Whoever holds only the root can check a single row from its leaf and
its siblings on every level.

On each level every node finds its siblings by an equijoin on their places,
which follow from its own; the first node of each run then gives the parent.
Groups of any share of the rows are spread over all tasks on every level.

A null group is a group of its own and comes first.  Rows with equal order
values are ordered by their leaves; rows repeated exactly are leaves of their
own, each with a proof.  An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationrain.llm.scratch import Scratch

NODE = ["_group", "_place"]
NO_PROOF = "CAST(array() AS array<struct<before:string,after:string>>)"


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 over all values, each as its length in UTF-8 bytes, a colon and
    its text, or ``-`` if it is null, so that no two rows read the same."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """One hash for all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _placed(rows: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """Add ``_place``, the row's place in its group from 0, and the group's ``_size``.

    Rows are sorted once over all tasks; a task's first place in a group is the
    number of the group's rows in earlier tasks.
    """
    rows = scratch.keep(rows.orderBy("_group", *order).withColumn("_row", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("_task", F.shiftright("_row", 33))
    parts = rows.groupBy("_group", "_task").agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    group = Window.partitionBy("_group")
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_group", "_task", F.sum("_rows").over(group).alias("_size"), (
        F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(parts, ["_group", "_task"]).withColumn(
        "_place", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")


def _with_siblings(nodes: DataFrame, children: int) -> DataFrame:
    """Add the hashes ``before`` and ``after`` each node in its run, joined."""
    place, slot = F.col("_place"), F.col("_place") % children
    wanted = nodes.select(*NODE, "_size", F.explode(F.sequence(F.lit(1), F.lit(children - 1))).alias("_step")).select(
        "_group", place.alias("_asking"), (place - slot + (slot + F.col("_step")) % children).alias("_place")).where(
        F.col("_place") < F.col("_size"))
    siblings = wanted.join(nodes.select(*NODE, "_hash"), NODE).groupBy("_group", F.col("_asking").alias("_place")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_place").alias("at"), "_hash"))).alias("_siblings"))

    def side(chosen) -> Column:
        kept = F.filter("_siblings", lambda s: chosen(s["at"], F.col("_place")))
        return F.coalesce(F.array_join(F.transform(kept, lambda s: s["_hash"]), ""), F.lit(""))

    return nodes.join(siblings, NODE, "left").withColumns({
        "before": side(lambda a, b: a < b), "after": side(lambda a, b: a > b)}).drop("_siblings")


def _climb(nodes: DataFrame, size: int, children: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """Nodes of every level with their siblings, for groups of up to ``size``
    leaves.  Nodes that are alone in their group have none and go no further."""
    levels = []
    while size > 1:
        nodes = scratch.keep(_with_siblings(nodes, children), f"{name}-{len(levels)}")
        levels.append(nodes)
        nodes = nodes.where((F.col("_size") > 1) & (F.col("_place") % children == 0)).select(
            "_group", (F.col("_place") / children).cast("long").alias("_place"),
            F.ceil(F.col("_size") / children).alias("_size"), F.sha2(F.concat("_hash", "after"), 256).alias("_hash"))
        size = -(-size // children)
    return [*levels, nodes]


def _descend(levels: list[DataFrame], tops: DataFrame, children: int) -> DataFrame:
    """Leaves with their proofs.  ``tops`` gives what is known of each group's
    last node: ``_group, subroot, root`` and ``proof``."""
    known = None
    for nodes in reversed(levels):
        last = nodes.where("_size = 1").join(tops, "_group")
        if known is None:
            known = last
            continue
        parents = known.select("_group", F.col("_place").alias("_parent"), "subroot", "root", "proof")
        own = F.array(F.struct("before", "after"))
        below = nodes.where("_size > 1").withColumn("_parent", (F.col("_place") / children).cast("long")).join(
            parents, ["_group", "_parent"]).withColumn("proof", F.concat(own, "proof")).drop("_parent")
        known = below.drop("before", "after").unionByName(last.drop("before", "after"))
    return known


def with_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", children: int = 8) -> DataFrame:
    """``row`` (all columns of ``leaves``), ``subroot``, ``root`` and ``proof``, the
    hashes before and after the row's nodes from the leaf's run up to the root."""
    scratch = Scratch(leaves.sparkSession, "manifest")
    # Null sorts first, and before a group with an empty name.
    named = leaves.select(F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("")).alias("_group"),
                          F.col(leaf).alias("_hash"), F.col(order).alias("_order"), F.struct("*").alias("row"))
    rows = _placed(named, ["_order", "_hash"], scratch, "leaves").drop("_order")
    levels = _climb(rows, rows.agg(F.max("_size")).first()[0] or 0, children, scratch, "nodes")
    subroots = reduce(DataFrame.unionByName, [
        nodes.where("_size = 1").select(F.lit("").alias("_group"), "_hash", F.col("_group").alias("_of"))
        for nodes in levels])
    groups = _placed(subroots, ["_of"], scratch, "groups")
    upper = _climb(groups, groups.count(), children, scratch, "upper")
    root = upper[-1].select("_group", F.col("_hash").alias("subroot"), F.col("_hash").alias("root"),
                            F.expr(NO_PROOF).alias("proof"))
    tops = scratch.keep(_descend(upper, root, children).select(
        F.col("_of").alias("_group"), F.col("_hash").alias("subroot"), "root", "proof"), "subroots")
    return _descend(levels, tops, children).select("row", "subroot", "root", "proof")
