"""Dividing a corpus into shards that are even in bytes, tokens and rows.

Vector bin packing: each group of equal texts is a vector of its bytes, tokens
and rows as shares of a shard, and goes to the shard where the dot product of
that vector with the remaining capacity is highest.  Only groups that are large
by themselves are placed one by one; their number is bounded, as each holds at
least a fixed share of the corpus.  The others are placed in bundles, likewise
bounded in number.  Spark forms and sums groups and bundles.

A null text has no bytes and no tokens.  Texts equal to each other share a
shard, unless together they hold more bytes than a shard should: those are
spread over several by their doc_id.  Repeated rows each get a slot.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrain.llm.scratch import Scratch, numbered

ROW_BYTES = 8  # what a row takes besides its text
#: A group with at least this part of a shard in any measure is placed by itself.
LARGE = 1 / 256
#: Bundles of small groups for each power of two of the mean document size.
BUNDLES = 512
#: Weights of bytes, tokens and rows: bytes come first where small inputs force a choice.
WEIGHTS = np.array([100.0, 1.0, 1.0])


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector, the largest vectors first.

    ``sizes`` holds shares of one shard, a row for each vector.
    """
    left = np.tile(np.maximum(sizes.sum(axis=0) / shards, 1e-12), (shards, 1))
    out = np.zeros(len(sizes), np.int32)
    for k in np.argsort(-(sizes * WEIGHTS).sum(axis=1), kind="stable"):
        out[k] = best = int(np.argmax(left @ (sizes[k] * WEIGHTS)))
        left[best] -= sizes[k]
    return out


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, tokens, text_crc32, shard`` and ``slot``, the row's place
    in its shard without gaps from 0."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = scratch.keep(docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group")), "rows")
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    share = np.array([max(x or 0, 1) / shards for x in total])

    groups = rows.groupBy("group").agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    large = ((F.col("size") >= LARGE * share[0]) | (F.col("tokens") >= LARGE * share[1])
             | (F.col("rows") >= LARGE * share[2]))
    bundle = (F.floor(F.log2(F.col("size") / F.col("rows"))) * BUNDLES
              + F.pmod(F.col("group"), F.lit(BUNDLES))).cast("long")
    groups = scratch.keep(groups.select("*", large.alias("large"), bundle.alias("bundle")), "groups")
    single = groups.where("large").select("group", "size", "tokens", "rows").collect()
    bundles = groups.where("NOT large").groupBy("bundle").agg(
        F.sum("size"), F.sum("tokens"), F.sum("rows")).collect()

    units, vectors = [], []
    for key, *sums in single:
        vector = np.array(sums) / share
        pieces = 1 if vector[0] <= 1 else int(np.ceil(4 * vector[0]))
        units += [("group", key)] * pieces
        vectors += [vector / pieces] * pieces
    for key, *sums in bundles:
        units.append(("bundle", key))
        vectors.append(np.array(sums) / share)
    homes: dict[str, dict[int, list[int]]] = {"group": {}, "bundle": {}}
    if units:
        for (kind, key), shard in zip(units, place(np.array(vectors), shards).tolist()):
            homes[kind].setdefault(key, []).append(shard)

    def table(kind: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(
            list(homes[kind].items()), f"`{kind}` long, `{kind}_shards` array<int>"))

    piece = F.pmod(F.xxhash64("doc_id"), F.size("group_shards"))
    own_bundle = (F.floor(F.log2(F.col("size"))) * BUNDLES
                  + F.pmod(F.col("group"), F.lit(BUNDLES))).cast("long")
    placed = scratch.keep(
        rows.withColumn("bundle", own_bundle)
        .join(table("group"), "group", "left").join(table("bundle"), "bundle", "left")
        .select("doc_id", "size", "tokens", "text_crc32",
                F.coalesce(F.get("group_shards", piece.cast("int")), F.get("bundle_shards", F.lit(0)))
                .alias("shard")), "placed")
    return numbered(placed, "shard", ["doc_id", "text_crc32"], "slot")
