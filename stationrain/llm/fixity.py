"""Finding differences between two replicas of a web archive with hash trees.

Each record of an archive file is hashed; the hashes of ordered offset ranges
are hashed again, and so on up to one root for each file.  Replicas are compared
from the roots down, and only below nodes that differ.

Records are rows of ``archive`` (file name), ``offset`` (first byte there),
``record_id`` and ``record`` (bytes).  A null record counts as lost bytes and
differs from an empty one; rows repeated exactly count once; rows without an
archive or offset can't be located and are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationrain.llm.scratch import Scratch

#: Bytes of a file that the lowest nodes cover, and children of higher nodes.
RANGE, CHILDREN = 1 << 18, 16


def warc_records(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """Pages (``page_id, url, html``) as WARC response records laid out in files.

    Pages follow each other by page_id; those without one are spread over files
    of their own.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body)
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(F.col("url"), F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(http).cast("string"), F.lit("\r\n\r\n"), http, F.lit("\r\n\r\n"))
    unnamed = F.format_string("unnamed-%05d.warc", F.pmod(F.xxhash64("url", "html"), F.lit(10_000)))
    archive = F.coalesce(F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / pages_per_file)), unnamed)
    archive = F.when(F.col("page_id").isNull(), unnamed).otherwise(archive)
    before = Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(
        Window.unboundedPreceding, -1)
    return (pages.select(archive.alias("archive"), F.col("page_id").alias("record_id"),
                         record.cast("binary").alias("record"))
            .withColumn("digest", F.xxhash64("record"))
            .withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)))
            .select("archive", "offset", "record_id", "record"))


def _hash_of(children: Column) -> Column:
    """One hash for children in order of their place."""
    return F.sha2(F.to_json(F.sort_array(F.collect_list(children))), 256)


def _tree(records: DataFrame, scratch: Scratch, name: str) -> list[DataFrame]:
    """Hashed records, then the nodes of each level (``archive, node, hash``)."""
    leaves = scratch.keep(
        records.where("archive IS NOT NULL AND offset IS NOT NULL").select(
            "archive", F.col("offset").cast("long").alias("offset"), "record_id",
            F.octet_length("record").cast("long").alias("length"),
            F.coalesce(F.sha2("record", 256), F.lit("lost")).alias("hash"))
        .distinct(), f"{name}-records")
    ranges = leaves.groupBy("archive", F.floor(F.col("offset") / RANGE).alias("node")).agg(
        _hash_of(F.struct("offset", "record_id", "hash")).alias("hash"))
    return [leaves, scratch.keep(ranges, f"{name}-ranges")]


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive, offset, record_id, status, expected`` and ``found`` (SHA-256) of
    every record that is ``changed``, ``missing`` or ``extra`` in the replica."""
    scratch = Scratch(original.sparkSession, "fixity")
    trees = [_tree(original, scratch, "original"), _tree(replica, scratch, "replica")]
    last = max(tree[1].agg(F.max("node")).first()[0] or 0 for tree in trees)
    levels = math.ceil(math.log(last + 1, CHILDREN)) if last else 0
    for _ in range(levels):
        for tree, name in zip(trees, ("original", "replica")):
            above = tree[-1].groupBy("archive", F.floor(F.col("node") / CHILDREN).alias("node")).agg(
                _hash_of(F.struct(F.col("node").alias("child"), "hash")).alias("hash"))
            tree.append(scratch.keep(above, f"{name}-{len(tree)}"))

    def differing(level: int, below: DataFrame | None) -> DataFrame:
        sides = []
        for tree, hash_name in zip(trees, ("expected", "found")):
            nodes = tree[level].withColumnRenamed("hash", hash_name)
            if below is not None:
                parents = below.select("archive", F.col("node").alias("parent"))
                nodes = nodes.withColumn("parent", F.floor(F.col("node") / CHILDREN)).join(
                    parents, ["archive", "parent"], "left_semi").drop("parent")
            sides.append(nodes)
        return sides[0].join(sides[1], ["archive", "node"], "full").where(
            ~F.col("expected").eqNullSafe(F.col("found"))).select("archive", "node")

    nodes = None
    for level in range(levels + 1, 0, -1):
        nodes = scratch.keep(differing(level, nodes), f"differing-{level}")
    one, two = (tree[0].withColumn("node", F.floor(F.col("offset") / RANGE))
                .join(nodes, ["archive", "node"], "left_semi").drop("node", "length")
                .withColumn("record_key", F.coalesce(F.col("record_id").cast("string"), F.lit("")))
                .groupBy("archive", "offset", "record_key", "record_id")
                .agg(F.array_join(F.sort_array(F.collect_set("hash")), ",").alias("hash")) for tree in trees)
    keys = ["archive", "offset", "record_key"]
    return (one.select(*keys, F.col("record_id").alias("own"), F.col("hash").alias("expected"))
            .join(two.select(*keys, F.col("record_id").alias("other"), F.col("hash").alias("found")), keys, "full")
            .where(~F.col("expected").eqNullSafe(F.col("found")))
            .select("archive", "offset", F.coalesce("own", "other").alias("record_id"),
                    F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra")
                    .otherwise("changed").alias("status"), "expected", "found"))
