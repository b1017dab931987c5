"""Byte-level BPE by replaying the merges over many words at once.

Texts are split by the vocabulary's pattern, and each distinct piece of a block
of texts is encoded once.  An inverted index leads from a token pair to all
places of the block where it stands; merges are applied in rank order, each at
all its places together, and only the neighbours of merged places are looked up
again.  Ids and decoded bytes equal those of a piece-by-piece encoder.

A null text is an empty one, and an empty text has no ids.  Repeated rows are
encoded one by one; ``doc_id`` is only carried along.  An empty table gives none.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stationrain.llm.packing import RANKS, SPLIT

BLOCK = 1 << 23  # bytes of text whose pieces are encoded together
ROWS = 1000  # documents in a batch of results


class Merges:
    """The vocabulary of a rank file and its merges."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        merges = [(left << 32 | right, merged) for token, merged in self.ids.items() for k in range(1, len(token))
                  if (left := self.ids.get(token[:k])) is not None and (right := self.ids.get(token[k:])) is not None]
        pairs, merged = np.array(sorted(merges), np.int64).reshape(-1, 2).T
        self._pairs, self._merged = np.append(pairs, -1), np.append(merged, -1)
        self._bytes = np.array([self.ids.get(bytes([b]), -1) for b in range(256)], np.int32)
        # Tokens that can merge with a neighbour at a lower rank than their own.
        # That comes first, so of their places close together only one is merged
        # at a time; what follows from it never exceeds the longest token.
        parts = np.concatenate([pairs >> 32, pairs & 0xFFFFFFFF])
        self.hasty = set(parts[parts > np.tile(merged, 2)].tolist())
        self.reach = 3 * max(map(len, self.ids), default=0)

    def vocabulary(self) -> pa.Array:
        """The bytes of each id; ids without a token are null."""
        tokens = [None] * (max(self.ids.values(), default=-1) + 1)
        for token, rank in self.ids.items():
            tokens[rank] = token
        return pa.array(tokens, pa.large_binary())

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or -1."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._pairs[:-1], wanted)
        return np.where((self._pairs[at] == wanted) & (right >= 0), self._merged[at], -1)

    def encode(self, pieces: list[bytes]) -> pa.ListArray:
        """The ids of every piece."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        n = int(sizes.sum())
        word = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        whole = np.array([self.ids.get(p, -1) for p in pieces], np.int32)
        first = (np.cumsum(sizes) - sizes)[sizes > 0]
        # One entry more than bytes: the place that stands for no neighbour.
        token = np.append(self._bytes[np.frombuffer(b"".join(pieces), np.uint8)], -1).astype(np.int32)
        before, after = np.arange(-1, n, dtype=np.int32), np.arange(1, n + 2, dtype=np.int32)
        before[first], after[first[1:] - 1], after[n - 1:] = n, n, n
        # A piece that is a token itself takes its id without merging.
        done = whole[word] >= 0
        token[:n][done], token[first] = -1, np.where(whole[sizes > 0] >= 0, whole[sizes > 0], token[first])
        self._replay(token, before, after, word, np.flatnonzero(~done).astype(np.int32))
        kept = token[:n] >= 0
        ends = np.concatenate([[0], np.cumsum(np.bincount(word[kept], minlength=len(pieces)))])
        return pa.ListArray.from_arrays(ends.astype(np.int32), token[:n][kept])

    def _replay(self, token: np.ndarray, before: np.ndarray, after: np.ndarray, word: np.ndarray,
                places: np.ndarray) -> None:
        """Merge all pairs that start at ``places``, lowest rank first."""
        pair = np.full(len(token), -1, np.int32)  # what the pair from a place on merges into
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        ranks: list[int] = []

        def note(changed: np.ndarray) -> None:
            merged = self._lookup(token[changed], token[after[changed]])
            pair[changed] = merged
            changed, merged = changed[merged >= 0], merged[merged >= 0]
            if len(changed) > 1:
                order = np.argsort(merged, kind="stable")
                changed, merged = changed[order], merged[order]
            starts = np.flatnonzero(np.diff(merged, prepend=-1)).tolist()
            for rank, a, b in zip(merged[starts].tolist(), starts, [*starts[1:], len(merged)]):
                if rank not in index:
                    heappush(ranks, rank)
                index[rank].append(changed[a:b])

        note(places)
        while ranks:
            rank = heappop(ranks)
            found = index.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else np.sort(found[0])
            at = at[pair[at] == rank]
            if not len(at):
                continue
            if rank in self.hasty:
                later = np.append(False, (word[at[1:]] == word[at[:-1]]) & (np.diff(at) <= self.reach))
                if later.any():
                    index[rank].append(at[later])
                    heappush(ranks, rank)
                    at = at[~later]
            elif len(at) > 1 and (chained := np.append(False, after[at[:-1]] == at[1:])).any():
                # In a run of overlapping pairs every other one is merged.
                k = np.arange(len(at))
                at = at[(k - np.maximum.accumulate(np.where(chained, 0, k))) % 2 == 0]
            second = after[at]
            third = after[second]
            token[at], token[second], pair[second] = rank, -1, -1
            after[at], before[third] = third, at
            left = before[at]
            note(np.unique(np.concatenate([left[left < len(word)], at])))


@lru_cache(maxsize=1)
def _merges(ranks: bytes) -> tuple[Merges, pa.Array]:
    merges = Merges(ranks)
    return merges, merges.vocabulary()


def _ranks(tokenizer_dir: str) -> bytes:
    with open(os.path.join(tokenizer_dir, RANKS), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of the whole ``text``."""
    ranks = _ranks(tokenizer_dir)
    narrow = docs.select("doc_id", "text")

    def encode_block(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT).findall
        numbers: dict[str, int] = defaultdict(count().__next__)
        texts = [[np.fromiter(map(numbers.__getitem__, split(text.as_py() or "")), np.int32) for text in part.column(1)]
                 for part in parts]
        ids = _merges(ranks)[0].encode([piece.encode() for piece in numbers])
        for part, pieces in zip(parts, texts):
            found = ids.take(pa.array(np.concatenate(pieces)))
            ends = found.offsets.to_numpy()[np.cumsum([0, *map(len, pieces)])]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends), found.values)], ["doc_id", "ids"])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                block.append(batch.slice(k, ROWS))
                size += block[-1].nbytes
                if size >= BLOCK:
                    yield from encode_block(block)
                    block, size = [], 0
        yield from encode_block(block)

    return narrow.mapInArrow(encode, f"doc_id {dict(narrow.dtypes)['doc_id']}, ids array<int>")


def decoded(tokens: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``tokens`` (``doc_id, ids``) and ``decoded``, the bytes that the ids stand for."""
    ranks = _ranks(tokenizer_dir)
    narrow = tokens.select("doc_id", "ids")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                ids = part.column(1)
                found = _merges(ranks)[1].take(ids.flatten())
                # The tokens' bytes lie one after the other; documents end where their last token does.
                ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
                ends = np.frombuffer(found.buffers()[1], np.int64)[ends]
                text = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ids), [None, pa.py_buffer(ends), found.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*part.columns, text.cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return narrow.mapInArrow(decode, f"doc_id {dict(narrow.dtypes)['doc_id']}, ids array<int>, decoded binary")
