"""Packing tokenised documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit;
then its smallest piece gives way to two unpacked ones if they fill the widened
gap more tightly.  The choice depends only on which lengths are left, so it is
made on the table of counts by length, which is no longer than a sequence,
whatever the number of documents.  Spark numbers the pieces of each length and
looks their places up.

A null or empty text is a document of just the end token.  Documents longer
than a sequence are cut into full pieces, the first taking what remains.
Repeated rows are packed one by one; a null doc_id is kept as it is.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationrain.llm.scratch import Scratch, numbered

#: How byte-level BPE splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
#: Token ids that one task sorts at a time, about 32 MB.
PART_TOKENS = 1 << 23
_BLANKS = 100_000
_LONG_BLANKS = re.compile(r"\s{%d}" % _BLANKS)


@lru_cache(maxsize=1)
def _encoders(vocabulary: bytes, ranks: bytes) -> tuple[Tokenizer, list[str], tiktoken.Encoding]:
    tokenizer = Tokenizer.from_buffer(vocabulary)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    merges = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    return tokenizer, special, tiktoken.Encoding(
        "byte-bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def token_ids(text: str, vocabulary: bytes, ranks: bytes) -> np.ndarray:
    """Token ids of a text.  The rank file gives the vocabulary's ids several
    times faster; only a text that spells out a special token, or has a run of
    blanks too long for the fast encoder, needs the latter."""
    tokenizer, special, fast = _encoders(vocabulary, ranks)
    if any(s in text for s in special) or (len(text) > _BLANKS and _LONG_BLANKS.search(text)):
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    return fast.encode_to_numpy(text, disallowed_special=())


def tokenised(docs: DataFrame, tokenizer_dir: str, length: int, end_id: int,
              keep_ids: bool) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if
    asked for, ``ids``."""
    files = []
    for name in (VOCABULARY, RANKS):
        with open(os.path.join(tokenizer_dir, name), "rb") as file:
            files.append(file.read())
    narrow = docs.select("doc_id", "text")
    id_type = dict(narrow.dtypes)["doc_id"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, ids = [], []
                for k, text in enumerate(part.column(1)):
                    tokens = np.append(token_ids(text.as_py() or "", *files), end_id).astype("<u4")
                    bounds = [0, *range((len(tokens) - 1) % length + 1, len(tokens) + 1, length)]
                    for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        rows.append((k, piece, a, b - a, zlib.crc32(tokens[a:b].tobytes())))
                    ids.append(tokens)
                k, piece, start, size, crc = np.array(rows, np.int64).T
                columns = {"doc_id": part.column(0).take(pa.array(k)), "piece": piece.astype(np.int32),
                           "start": start, "length": size, "ids_crc32": crc}
                if keep_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(size)]).astype(np.int32),
                        np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    return narrow.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, "
                             "ids_crc32 long" + ", ids array<int>" * keep_ids)


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Best-two-fit over ``counts[n]`` pieces of length n: lengths of the pieces
    of a sequence and how many sequences are filled so."""
    left, full = counts.astype(np.int64).copy(), len(counts) - 1
    plan = []
    while left.any():
        chosen, gap, free = [], full, left.copy()
        while gap and len(fits := np.flatnonzero(free[:gap + 1])):
            n = int(fits[-1])
            times = int(min(free[n], gap // n))
            chosen += [n] * times
            free[n] -= times
            gap -= n * times
        if gap and (pair := _tighter_pair(free, gap + chosen[-1], chosen[-1])):
            chosen[-1:] = pair
        need = np.bincount(chosen, minlength=full + 1)
        used = np.flatnonzero(need)
        times = int((left[used] // need[used]).min())
        left -= need * times
        plan.append((sorted(chosen, reverse=True), times))
    return plan


def _tighter_pair(free: np.ndarray, gap: int, least: int) -> list[int] | None:
    """Two free pieces whose sum is nearest to ``gap`` and above ``least``."""
    lengths = np.flatnonzero(free[:gap])
    if not len(lengths):
        return None
    at = np.searchsorted(lengths, gap - lengths, side="right") - 1
    valid = at >= 0
    # A length that is left once can't be taken twice: then the next shorter one.
    at = np.where(valid & (lengths[at] == lengths) & (free[lengths] < 2), at - 1, at)
    sums = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(np.argmax(sums))
    return [int(lengths[best]), int(lengths[at[best]])] if sums[best] > least else None


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = 1024, end_id: int = 2,
                   keep_ids: bool = True) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` (``ids``),
    ``sequence_id`` and ``offset``, its place there without gaps from 0."""
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.keep(tokenised(docs, tokenizer_dir, length, end_id, keep_ids), "pieces")
    counts = np.zeros(length + 1, np.int64)
    for n, count in pieces.groupBy("length").count().collect():
        counts[n] = count

    # Where the pieces of each length go, in order of their number.
    slots, first, taken = [], 0, np.zeros(length + 1, np.int64)
    for chosen, times in plan_sequences(counts):
        offset = 0
        for n in dict.fromkeys(chosen):
            each = chosen.count(n)
            slots.append((n, taken[n], each, first, offset))
            taken[n] += each * times
            offset += n * each
        first += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 5)

    # Rows with their ids are wide: a task then sorts few enough to hold them in memory.
    part_rows = max(1, PART_TOKENS // length) if keep_ids else 200_000
    ranked = numbered(pieces, "length", ["doc_id", "piece"], "number", part_rows)
    columns = pieces.columns

    def seat(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (slots[:, 0] << 48) + slots[:, 1]
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            _, start, each, sequence, offset = slots[
                np.searchsorted(keys, (size << 48) + number, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns),
                 pa.array(sequence + (number - start) // each),
                 pa.array(offset + (number - start) % each * size)],
                [*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{c}` {t}" for c, t in ranked.select(*columns).dtypes)
    return ranked.mapInArrow(seat, f"{fields}, sequence_id long, offset long").select(
        *[c for c in columns if c != "ids"], "sequence_id", "offset", *["ids"] * keep_ids)
