"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into 16-bit segments, and the codes are indexed by each segment's
value.  A search looks up the values within radius 0, 1, 2, ... of each segment
of the query.  Once radius r is done for all m segments, every code at a
distance below m * (r + 1) has been seen, so a query ends when its k-th
verified distance lies below that.

Equal codes are indexed once and equal queries searched once.  Ties in distance
go to the smaller id.  A row without a vector or an id is neither found nor
searched for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationrain.llm.scratch import Scratch

BITS = 16
#: Codes of a bucket, or queries that ask for it, that one row holds at most.
BLOCK = 2048


def sign_codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``code``: a bit for each dimension, set if it is above 0, padded
    with zero bits to whole segments."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for vector in batch.column(1):
                bits = np.packbits(np.nan_to_num(np.array(vector.as_py(), np.float64)) > 0).tobytes()
                codes.append(bits + b"\0" * (len(bits) % 2))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["id", "code"])

    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    return chosen.dropna().mapInArrow(encode, "id long, code binary")


def _probes(segments: int, radius: int):
    """Function from queries to the values at ``radius`` from each of their segments."""
    masks = np.array([sum(1 << b for b in bits) for bits in combinations(range(BITS), radius)], ">u2")

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, query in enumerate(batch.column(0).to_pylist()):
                values = np.frombuffer(query, ">u2")[:, None] ^ masks
                same = batch.slice(k, 1).take(pa.array(np.zeros(values.size, np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*same.columns, pa.array(np.repeat(np.arange(segments, dtype=np.int32), len(masks))),
                     pa.array(values.ravel().astype(np.int32))], ["query", "within", "segment", "value"])

    return probe


def _verified(segments: int, radius: int, k: int):
    """Function from (segment, queries, codes) to the nearest codes of each query,
    ``k`` at most from a batch and none farther than the query still needs.

    A pair is taken in the first of its segments with the smallest distance, so
    that it comes up once in the whole search.
    """

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers: dict[bytes, int] = {}
            found = [np.empty((4, 0), np.int64)]
            codes = [np.empty((0, segments), np.uint16)]
            for segment, asking, held in zip(*(batch.column(c).to_pylist() for c in range(3))):
                one = np.frombuffer(b"".join(a["query"] for a in asking), np.uint16).reshape(-1, 1, segments)
                two = np.frombuffer(b"".join(h["code"] for h in held), np.uint16).reshape(1, -1, segments)
                number = np.array([numbers.setdefault(a["query"], len(numbers)) for a in asking])
                within = np.array([a["within"] for a in asking])[:, None]
                ids, counts = np.array([h["id"] for h in held]), np.array([h["n"] for h in held])
                for low in range(0, len(one), 64):
                    apart = np.bitwise_count(one[low:low + 64] ^ two)
                    total = apart.sum(axis=2, dtype=np.int32)
                    q, c = np.nonzero((total <= within[low:low + 64]) & (apart.min(axis=2) == radius)
                                      & (apart.argmin(axis=2) == segment))
                    found.append(np.stack([number[low + q], total[q, c], ids[c], counts[c]]))
                    codes.append(two[0, c])
                found, codes = _best(np.concatenate(found, axis=1), np.concatenate(codes), k)
            query, distance, ids, counts = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(numbers), pa.binary()).take(pa.array(query)),
                 pa.array([code.tobytes() for code in np.concatenate(codes)], pa.binary()), pa.array(ids),
                 pa.array(counts), pa.array(distance.astype(np.int32))], ["query", "code", "id", "n", "distance"])

    return verify


def _best(found: np.ndarray, codes: np.ndarray, k: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The ``k`` nearest codes of each query, of equal distances the smaller ids."""
    order = np.lexsort((found[2], found[1], found[0]))
    query = found[0][order]
    kept = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return [found[:, kept]], [codes[kept]]


def nearest(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank`` (from 1), ``id`` and ``distance`` of the ``k`` codes
    nearest to each query.  Both tables have ``id`` and ``code``."""
    scratch = Scratch(codes.sparkSession, "hamming")
    codes = scratch.keep(codes, "codes")
    asked = scratch.keep(queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")), "asked")
    sample = codes.select(F.octet_length("code")).first()
    if sample is None:
        return asked.select("query_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("id"),
                            F.lit(0).alias("distance")).limit(0)
    segments = sample[0] * 8 // BITS

    def segment_values(code: str):
        values = [F.conv(F.hex(F.substring(code, 2 * s + 1, 2)), 16, 10).cast("int") for s in range(segments)]
        return F.posexplode(F.array(*values)).alias("segment", "value")

    distinct = scratch.keep(codes.groupBy("code").agg(F.min("id").alias("id"), F.count("*").alias("n")), "distinct")
    block = F.pmod(F.xxhash64("code"), F.lit(max(1, distinct.count() // BLOCK)))
    index = scratch.keep(
        distinct.select("code", "id", "n", block.alias("block"), segment_values("code"))
        .groupBy("segment", "value", "block").agg(F.collect_list(F.struct("code", "id", "n")).alias("held")), "index")

    # ``within``: the distance of a query's k-th code so far, which farther ones can't beat.
    waiting = scratch.keep(asked.select("query", F.lit(segments * BITS).alias("within")).distinct(), "waiting-0")
    found, done = None, []
    for radius in range(BITS + 1):
        probes = waiting.mapInArrow(_probes(segments, radius), "query binary, within int, segment int, value int")
        part = F.pmod(F.xxhash64("query"), F.lit(max(1, waiting.count() // BLOCK)))
        asking = probes.groupBy("segment", "value", part.alias("part")).agg(
            F.collect_list(F.struct("query", "within")).alias("asking"))
        # Rows hold blocks of codes, so even a short index is too large to broadcast.
        hits = asking.join(index.hint("merge"), ["segment", "value"]).select("segment", "asking", "held").mapInArrow(
            _verified(segments, radius, k), "query binary, code binary, id long, n long, distance int")
        if found is not None:
            hits = hits.union(found.join(waiting, "query", "left_semi"))
        order = Window.partitionBy("query").orderBy("distance", "id")
        found = scratch.keep(hits.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
                             .drop("place"), f"found-{radius}")
        covered = F.col("distance") < segments * (radius + 1)
        state = waiting.join(found.groupBy("query").agg(
            F.sum(F.when(covered, F.col("n"))).alias("covered"), F.count("*").alias("codes"),
            F.max("distance").alias("farthest")), "query", "left").select(
            "query", F.when(F.col("codes") >= k, F.col("farthest")).otherwise(F.col("within")).alias("within"),
            (F.coalesce("covered", F.lit(0)) >= k).alias("ready"))
        state = scratch.keep(state, f"state-{radius}")
        ready = state.where("ready") if radius < BITS else state
        done.append(found.join(ready, "query", "left_semi"))
        waiting = scratch.keep(state.where("NOT ready").select("query", "within"), f"waiting-{radius + 1}")
        if waiting.isEmpty():
            break
    nearest_codes = done[0]
    for more in done[1:]:
        nearest_codes = nearest_codes.union(more)

    # Of equal codes the k smallest ids are enough.
    own = Window.partitionBy("code").orderBy("id")
    members = codes.withColumn("place", F.row_number().over(own)).where(F.col("place") <= k).select("code", "id")
    order = Window.partitionBy("query").orderBy("distance", "id")
    results = (nearest_codes.select("query", "code", "distance").join(members, "code")
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return asked.join(results, "query").select("query_id", "rank", "id", "distance")
