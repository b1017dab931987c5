"""Removing runs of lines that repeat elsewhere in the corpus.

Documents are sequences of line ids.  Prefix doubling ranks the suffixes of all
sequences by their first 1, 2, 4, ... lines: a rank stands for an interval of
the suffix array whose members share that many lines.  Only suffixes that share
their rank go on to the next depth.  Each stretch of lines that holds just
enough words, counted forwards or backwards from any line, is looked up by the
ranks that span it.  All copies but the first are deleted; together these
stretches cover the maximal repeated runs exactly.

The first copy is the one with the smallest doc_id (then by order in the table,
then by line).  Blank lines are passed over and stay.  A copy that overlaps the
first one stays as well.  A null text stays null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrain.llm.scratch import Scratch


def _lines(min_words: int):
    """Function from (row, doc_id, text) to lines with words: ``at`` counts them
    from 0, ``ahead`` and ``behind`` are the lengths of the shortest stretches
    of ``min_words`` that begin and end there (0: too few words)."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                index, at, line_id, ahead, behind = [], [], [], [], []
                for k, text in enumerate(part.column(2).to_pylist()):
                    lines = [(line, n) for line in (text or b"").split(b"\n") if (n := len(line.split()))]
                    if not lines:
                        continue
                    here = np.arange(len(lines))
                    total = np.concatenate([[0], np.cumsum([n for _, n in lines])])
                    end = np.searchsorted(total, total[:-1] + min_words)
                    begin = np.searchsorted(total, total[1:] - min_words, side="right") - 1
                    index.append(np.full(len(lines), k))
                    at.append(here)
                    line_id.append([xxhash.xxh3_64_intdigest(line) for line, _ in lines])
                    ahead.append(np.where(end <= len(lines), end - here, 0))
                    behind.append(np.where(begin >= 0, here + 1 - begin, 0))
                if index:
                    rows = pa.array(np.concatenate(index))
                    yield pa.RecordBatch.from_pydict({
                        "row": part.column(0).take(rows), "doc_id": part.column(1).take(rows),
                        "at": np.concatenate(at).astype(np.int32),
                        "rank": np.concatenate([np.array(x, np.uint64) for x in line_id]).view(np.int64),
                        "ahead": np.concatenate(ahead).astype(np.int32),
                        "behind": np.concatenate(behind).astype(np.int32)})

    return split


def repeated_stretches(texts: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """``row, at, length`` of every stretch that is a later copy.

    ``texts`` has ``row`` (unique), ``doc_id`` and ``text`` (binary).
    """
    id_type = dict(texts.dtypes)["doc_id"]
    lines = scratch.keep(texts.select("row", "doc_id", "text").mapInArrow(
        _lines(min_words), f"row long, doc_id {id_type}, at int, rank long, ahead int, behind int"), "lines")
    stretches = lines.where("ahead > 0").select("row", "doc_id", "at", F.col("ahead").alias("length")).union(
        lines.where("behind > 0").select("row", "doc_id", F.col("at") - F.col("behind") + 1, "behind")
    ).distinct()
    longest = lines.agg(F.greatest(F.max("ahead"), F.max("behind"))).first()[0] or 0

    shared = lines.groupBy("rank").count().where("count > 1").select("rank")
    ranks = scratch.keep(lines.join(shared, "rank").select("row", "at", "rank"), "ranks-1")
    span, named = 1, []
    while span <= longest:
        # Two ranks of this depth, which may overlap, span a stretch of up to
        # twice as many lines.
        begin = ranks.select("row", "at", F.col("rank").alias("head"))
        end = ranks.select("row", F.col("at").alias("end"), F.col("rank").alias("tail"))
        named.append(stretches.where(F.col("length").between(span, 2 * span - 1))
                     .withColumn("end", F.col("at") + F.col("length") - span)
                     .join(begin, ["row", "at"]).join(end, ["row", "end"])
                     .select("row", "doc_id", "at", "length", "head", "tail"))
        if 2 * span > longest:
            break
        pairs = begin.join(end.withColumn("at", F.col("end") - span), ["row", "at"])
        # Ranks grow with the order of the pairs.
        intervals = scratch.keep(pairs.groupBy("head", "tail").count().where("count > 1")
                                 .orderBy("head", "tail")
                                 .select("head", "tail", F.monotonically_increasing_id().alias("rank")),
                                 f"intervals-{2 * span}")
        ranks = scratch.keep(pairs.join(intervals, ["head", "tail"]).select("row", "at", "rank"),
                             f"ranks-{2 * span}")
        span *= 2
    if not named:
        return stretches.select("row", "at", "length")
    copies = named[0]
    for more in named[1:]:
        copies = copies.union(more)
    copies = scratch.keep(copies, "copies")
    for name in scratch.tables():
        if name.startswith(("ranks-", "intervals-")):
            scratch.drop(name)
    same = ["length", "head", "tail"]
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "at")
    first = copies.groupBy(*same).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return copies.join(first, same).where(
        (F.col("row") != F.col("first.row")) | (F.col("first.at") + F.col("length") <= F.col("at"))
    ).select("row", "at", "length")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, removed = [], [], []
        for text, stretches in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines = (text or "").split("\n")
            worded = [k for k, line in enumerate(lines) if line.encode().split()]
            gone = sorted({worded[k] for s in stretches or () for k in range(s["at"], s["at"] + s["length"])})
            if gone:
                drop = set(gone)
                text = "\n".join(line for k, line in enumerate(lines) if k not in drop)
            texts.append(text)
            n_lines.append(len(worded))
            removed.append(gone)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(n_lines, pa.int32()),
             pa.array(removed, pa.list_(pa.int32()))], ["document", "text", "n_lines", "removed_lines"])


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``document`` (all columns of ``docs`` but ``text``), the ``text`` that is
    left, ``n_lines`` with words before, and the numbers of ``removed_lines``.

    A run of lines is removed if it has at least ``min_words`` words and stands
    in full at an earlier place.
    """
    scratch = Scratch(docs.sparkSession, "line-runs")
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    stored = scratch.keep(docs.select(F.struct(*others).alias("document"), "text",
                                      F.monotonically_increasing_id().alias("row")), "documents")
    texts = stored.select("row", F.col("document.doc_id").alias("doc_id"),
                          F.col("text").cast("binary").alias("text"))
    gone = scratch.keep(repeated_stretches(texts, min_words, scratch).groupBy("row").agg(
        F.collect_set(F.struct("at", "length")).alias("stretches")), "gone")
    # Stretches are a fixed share of the corpus, so their table is soon too large to broadcast.
    joined = stored.join(gone.hint("merge"), "row", "left").select("document", "text", "stretches")
    kind = joined.schema["document"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"document {kind}, text string, n_lines int, removed_lines array<int>")
