"""Groups of nearly equal documents, found with an LSH forest.

A document is the set of its word shingles.  Its MinHash signature is sorted
along several orders of the hash functions.  In each order, documents whose
first values agree form a region.  Those next to each other, which share the
longest common prefix, are compared first; in a small region that is all of
them.  In a crowded one this links most of what belongs together, and then the
documents still in different groups are all compared.  Every link rests on the
full shingle sets.

Documents with equal sets are joined first and take part as one.  A null or
blank text has no shingles and is linked with nothing.  Rows that share a
doc_id share its fate; a row without doc_id belongs to the group of an equal
set, if there is one, and otherwise stands alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrain.llm.components import components
from stationrain.llm.scratch import Scratch
from stationrain.llm.words import mix, shingles, word_hashes

#: Orders of the signature and the values that documents of a region share.
#: Two documents of similarity 0.8 miss each other in all with chance 3e-7.
TREES, DEPTH = 21, 3
#: Further values that place a document within its region.
PATH = 5
#: Documents next in order that each is compared with.
NEIGHBOURS = 8
HASHES = TREES * DEPTH
#: Share of equal signature values below which a candidate is not checked in
#: full: five standard deviations below similarity 0.8.
ESTIMATE = 0.55
#: Documents of a crowded region in one block, and their shingles; two blocks are
#: compared at once.
BLOCK, BLOCK_SHINGLES = 1000, 1_000_000
#: Shingles counted at once when blocks are compared.
COLUMNS = 4096

_FACTOR = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFT = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64))


def signature(distinct: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    best = np.full(HASHES, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(distinct), 1024):
        values = _FACTOR[:, None] * distinct[None, at:at + 1024] + _SHIFT[:, None]
        np.minimum(best, values.min(axis=1) >> np.uint64(32), out=best)
    return best.astype(">u4")


def _described(size: int):
    """Function from (doc_id, text) to set size, set hash, sketch and places.  A
    sketch is the low byte of each signature value."""
    order = (np.arange(TREES)[:, None] * DEPTH + np.arange(DEPTH + PATH)) % HASHES

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, start = word_hashes(batch.column(1))
            n, low, high, sketches, regions, paths = [], [], [], [], [], []
            for a, b in zip(start, start[1:]):
                distinct = np.unique(shingles(words[a:b], size))
                n.append(len(distinct))
                low.append(int(np.bitwise_xor.reduce(distinct)) if len(distinct) else 0)
                high.append(int(mix(distinct * np.uint64(3)).sum(dtype=np.uint64)))
                values = signature(distinct)
                sketches.append(values.astype(np.uint8).tobytes())
                placed = values[order]
                region = np.arange(1, TREES + 1, dtype=np.uint64)
                for k in range(DEPTH):
                    region = mix(region + placed[:, k].astype(np.uint64))
                regions.append(region)
                paths.append([row.tobytes() for row in placed[:, DEPTH:]])
            offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * TREES)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_shingles": np.array(n, np.int64),
                "low": np.array(low, np.uint64).view(np.int64),
                "high": np.array(high, np.uint64).view(np.int64),
                "sketch": pa.array(sketches, pa.binary()),
                "regions": pa.ListArray.from_arrays(offsets, np.concatenate(regions).view(np.int64)),
                "paths": pa.ListArray.from_arrays(
                    offsets, pa.array([p for row in paths for p in row], pa.binary()))})

    return describe


def _neighbours(percent: int):
    """Function from places in order to pairs of candidates and their likeness."""

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sketches = None
        for batch in batches:
            new = np.array([batch.column(k).to_numpy() for k in range(3)]).reshape(3, -1)
            drawn = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, HASHES)
            # The last rows before this batch come along.
            fresh = 0 if rows is None else min(NEIGHBOURS, rows.shape[1])
            rows = np.concatenate([rows[:, -NEIGHBOURS:], new], axis=1) if fresh else new
            sketches = np.concatenate([sketches[-NEIGHBOURS:], drawn]) if fresh else drawn
            region, doc, n = rows
            for step in range(1, NEIGHBOURS + 1):
                at = np.arange(max(0, fresh - step), rows.shape[1] - step)
                at = at[(region[at] == region[at + step]) & (100 * np.minimum(n[at], n[at + step])
                                                             >= percent * np.maximum(n[at], n[at + step]))]
                likeness = (sketches[at] == sketches[at + step]).mean(axis=1)
                at, likeness = at[likeness >= ESTIMATE], likeness[likeness >= ESTIMATE]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(doc[at], doc[at + step])), pa.array(np.maximum(doc[at], doc[at + step])),
                     pa.array(likeness)], ["a", "b", "estimate"])

    return pair


def _confirmed(size: int, percent: int):
    """Function that keeps the pairs whose full shingle sets are similar enough."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (one, at), (two, to) = word_hashes(batch.column(2)), word_hashes(batch.column(3))
            alike = np.zeros(batch.num_rows, bool)
            for k in range(batch.num_rows):
                x = np.unique(shingles(one[at[k]:at[k + 1]], size))
                y = np.unique(shingles(two[to[k]:to[k + 1]], size))
                both = len(np.intersect1d(x, y, assume_unique=True))
                alike[k] = 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(alike), batch.column(1).filter(alike)], ["a", "b"])

    return confirm


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, place = owner[times[place] > 1], place[times[place] > 1]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    place = np.cumsum(np.diff(place, prepend=place[:1]) > 0)
    both = np.zeros((len(sets), len(sets)))
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, COLUMNS):
        a, b = np.searchsorted(place, [low, low + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], place[a:b] - low] = 1
        both += has @ has.T
    return both


def _met(size: int, percent: int):
    """Function from the documents of two blocks to links between their groups."""

    def meet(blocks: pa.Table) -> pa.Table:
        words, start = word_hashes(blocks["text"].combine_chunks())
        sets = [np.unique(shingles(words[a:b], size)) for a, b in zip(start, start[1:])]
        n, group = np.array([len(s) for s in sets]), blocks["group_id"].to_numpy()
        both = _shared(sets)
        alike = (both > 0) & (100 * both >= percent * (n[:, None] + n - both))
        alike |= group[:, None] == group
        # Links to the smallest group within reach, so there are fewer than groups.
        reached, last = group, None
        while last is None or (reached != last).any():
            last = reached
            reached = np.where(alike, last, last[:, None]).min(axis=1)
        far = reached != group
        return pa.table({"a": group[far], "b": reached[far]})

    return meet


def _crowd_links(firsts: DataFrame, groups: DataFrame, texts: DataFrame, size: int, percent: int,
                 scratch: Scratch) -> DataFrame:
    """Links (``a``, ``b``) between groups that meet in a crowded region.

    ``groups`` has ``doc_id`` and ``group_id``.  Members of a region's largest
    group aren't compared with each other, so the work grows with those outside.
    """
    crowded = scratch.keep(firsts.select(F.explode("regions").alias("region")).groupBy("region").count()
                           .where(F.col("count") > NEIGHBOURS + 1).select("region"), "crowded")
    members = scratch.keep(firsts.select("doc_id", "n_shingles", F.explode("regions").alias("region"))
                           .join(crowded, "region").join(groups, "doc_id"), "members")
    sizes = members.groupBy("region", "group_id").agg(
        F.count("*").alias("docs"), F.sum("n_shingles").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
    regions = sizes.groupBy("region").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.bit_xor("who").alias("who"),
        F.max(F.struct("docs", "n", "group_id")).alias("main")).where("docs > main.docs")

    def blocks(docs, n):
        return F.ceil(F.greatest(docs / BLOCK, n / BLOCK_SHINGLES)).cast("int")

    # Orders often gather the same documents, which need to meet only once.
    regions = scratch.keep(regions.dropDuplicates(["docs", "n", "who"]).select(
        "region", F.col("main.group_id").alias("main"), blocks(F.col("main.docs"), F.col("main.n")).alias("inner"),
        blocks(F.col("docs") - F.col("main.docs"), F.col("n") - F.col("main.n")).alias("outer")), "regions")
    # The largest group has the first blocks.  Two blocks meet unless both are its.
    dealt = members.join(regions, "region").withColumn("block", F.when(
        F.col("group_id") == F.col("main"), F.pmod(F.xxhash64("doc_id"), "inner")).otherwise(
        F.col("inner") + F.pmod(F.xxhash64("doc_id"), "outer")))
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("inner") + F.col("outer") - 1), lambda k: (
        k != F.col("block")) & ((k >= F.col("inner")) | (F.col("block") >= F.col("inner")))))
    meetings = dealt.select("region", "doc_id", "group_id", "block", other.alias("other")).select(
        "region", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        "doc_id", "group_id")
    return scratch.keep(meetings.join(texts, "doc_id").groupBy("region", "one", "two").applyInArrow(
        _met(size, percent), "a long, b long").distinct(), "links-crowds")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` and ``kept`` for every row of
    ``docs`` (``doc_id``: integers, ``text``).

    Documents are linked when their sets of ``size``-word shingles have a
    similarity of ``percent`` or more; ``component_id`` is the smallest doc_id
    that links lead to and ``kept`` marks the document that stands for it.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("binary").alias("text"))
    described = scratch.keep(texts.mapInArrow(
        _described(size), "doc_id long, n_shingles long, low long, high long, sketch binary, "
        "regions array<long>, paths array<binary>"), "described")
    same = ["n_shingles", "low", "high"]
    classes = scratch.keep(described.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first")), "classes")

    firsts = described.join(classes, same).where("doc_id = first").dropDuplicates(["doc_id"])
    firsts = scratch.keep(firsts.select("doc_id", "n_shingles", "sketch", "regions", "paths"), "firsts")
    places = firsts.select("doc_id", "n_shingles", "sketch", F.explode(F.arrays_zip("regions", "paths")).alias("p"))
    # Dealt by region and place within it, so that a crowded region spreads.  A
    # pair that the edge of a task parts is met in the other orders.
    ordered = places.select(F.col("p.regions").alias("region"), "doc_id", "n_shingles", "sketch",
                            F.col("p.paths").alias("path"))
    ordered = ordered.repartitionByRange("region", "path").sortWithinPartitions("region", "path")
    candidates = scratch.keep(ordered.mapInArrow(
        _neighbours(percent), "a long, b long, estimate double").distinct(), "candidates")

    def confirmed(chosen: DataFrame, name: str) -> DataFrame:
        return scratch.keep(
            chosen.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "two"), "b")
            .select("a", "b", "one", "two")
            .mapInArrow(_confirmed(size, percent), "a long, b long"), name)

    # First each document's likeliest partner; then only the candidates whose
    # ends these links leave apart.
    ends = candidates.select(F.col("a").alias("id"), F.struct("estimate", "a", "b").alias("pair")).union(
        candidates.select("b", F.struct("estimate", "a", "b")))
    best = ends.groupBy("id").agg(F.max("pair").alias("pair")).select("pair.a", "pair.b").distinct()
    links = confirmed(best, "links-best")
    groups = components(links, scratch)

    def by_group(pairs: DataFrame) -> DataFrame:
        return (pairs.join(groups.toDF("a", "one"), "a", "left").join(groups.toDF("b", "two"), "b", "left")
                .withColumns({"one": F.coalesce("one", "a"), "two": F.coalesce("two", "b")}))

    apart = by_group(candidates.join(best, ["a", "b"], "left_anti")).where("one != two").select("a", "b")
    # The remaining links join whole groups, of which there are few.
    bridges = by_group(confirmed(apart, "links-rest")).select(
        F.col("one").alias("a"), F.col("two").alias("b")).distinct()
    joined = components(bridges, scratch).toDF("group_id", "joined")

    whole = classes.join(groups, classes["first"] == groups["id"], "left").select(
        *same, "first", F.coalesce("component", "first").alias("group_id"))
    whole = scratch.keep(whole.join(joined, "group_id", "left").select(
        *same, "first", F.coalesce("joined", "group_id").alias("group_id")), "groups")

    of_first = whole.select(F.col("first").alias("doc_id"), "group_id").dropDuplicates(["doc_id"])
    crowds = components(_crowd_links(firsts, of_first, texts, size, percent, scratch), scratch)
    whole = scratch.keep(whole.join(crowds.toDF("group_id", "joined"), "group_id", "left").select(
        *same, F.coalesce("joined", "group_id").alias("group_id")), "whole")
    found = described.select("doc_id", *same).join(whole, same, "left")
    return found.select("doc_id", "n_shingles",
                        F.coalesce("group_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def distinct_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows are numbered for this, so nulls and repeats in doc_id don't matter; the
    first by doc_id stays (nulls last), then by order in the table.
    """
    scratch = Scratch(docs.sparkSession, "distinct")
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    ranked = docs.select(columns.alias("document"), "text", F.col("doc_id").alias("given"),
                         F.monotonically_increasing_id().alias("row"))
    stored = scratch.keep(ranked, "documents")
    found = near_duplicates(stored.select(F.col("row").alias("doc_id"), "text"), size, percent)
    grouped = stored.select("row", "given").join(
        found.select(F.col("doc_id").alias("row"), "component_id"), "row")
    first = scratch.keep(grouped.groupBy("component_id").agg(
        F.min(F.struct(F.col("given").isNull(), "given", "row"))["row"].alias("row")).select("row"), "first")
    return stored.join(first, "row", "left_semi").select("document.*")
