"""Scoring texts with a Katz backoff model of word pairs.

The probability of a word after another is its discounted share of the pairs
seen in training; for an unseen pair the mass that the discounts freed is spread
over the unseen words by their own probability, so that each context sums to 1
over the known words and one unknown word.  Counts up to 5 are discounted after
Good and Turing, larger ones by a tenth of a count.

Every token meets all others of its word in one bucket, where word and pair
counts are complete; very frequent words are dealt over buckets by the word
before them, and their counts come from the stored word table.  A bucket gives
each text's sums by class of count, each context's freed mass, and the contexts
of unseen pairs, which are looked up in the stored context table.  So nothing
but those tables and sums moves between tasks after the tokens.

A null or empty text is scored as its end alone.  Rows are scored one by one, so
nulls and repeats in doc_id do no harm.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrain.llm.scratch import Scratch
from stationrain.llm.words import mix, word_hashes

END = np.uint64(1)  # ends a text and stands before its first word
BUCKET_TOKENS = 2_000_000
TEXTS, ROWS = 4_000, 50_000  # dealt together, and given by a bucket at once
CLASSES = 5  # counts with a discount of their own
#: Share of tokens from which a word counts as very frequent; at most so many
#: words have it.
FREQUENT = 1e-6
_SUMS = ["n_tokens", "n_known", "base_score", "settled",
         *(f"pairs_{r}" for r in range(1, CLASSES + 1))]
_FREED = ["word_mass", "more", *(f"pairs_{r}" for r in range(1, CLASSES + 2))]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and each text's number of them."""
    words, start = word_hashes(texts)
    return np.insert(words, start[1:], END), np.diff(start) + 1


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, n = np.unique(_tokens(batch.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n.astype(np.int64)})


def _deal(buckets: int, frequent: np.ndarray):
    """Function from (doc_id, text, held_out) to each bucket's tokens, compressed."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in (b.slice(low, TEXTS) for b in batches for low in range(0, b.num_rows, TEXTS)):
            tokens, lengths = _tokens(batch.column(1))
            words, token = np.unique(tokens, return_inverse=True)
            token = token.astype(np.uint32)
            before = np.concatenate([token[-1:], token[:-1]])  # the last token is an end
            home = (words % np.uint64(buckets)).astype(np.int32)
            often = np.isin(words, frequent)
            bucket = home[token]
            spread = np.flatnonzero(often[token])
            bucket[spread] = mix(words[before[spread]] + tokens[spread]) % np.uint64(buckets)
            text = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
            order = np.argsort(bucket.astype(np.uint16) if buckets < 65536 else bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            place = np.zeros(len(words), np.uint32)
            held_out = np.array(batch.column(2).to_pylist(), bool)
            for k in np.flatnonzero(np.diff(bounds)):
                own = order[bounds[k]:bounds[k + 1]]
                pair = np.stack([token[own], before[own]])
                used = np.zeros(len(words), bool)
                used[pair] = True
                used = np.flatnonzero(used)
                place[used] = np.arange(len(used), dtype=np.uint32)
                docs, times = np.unique(text[own], return_counts=True)
                parts = [words[used], place[pair].ravel(), times.astype(np.uint32)]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([k], pa.int32()),
                    "words": pa.array([len(used)], pa.int32()),
                    "data": [zstandard.compress(b"".join(p.tobytes() for p in parts), 1)],
                    "row": [block + docs.astype(np.int64)],
                    "doc_id": pa.ListArray.from_arrays(
                        pa.array([0, len(docs)], pa.int32()), batch.column(0).take(pa.array(docs))),
                    "held_out": [held_out[docs]]})
            block += len(lengths)

    return deal


def _tally(frequent: np.ndarray, counts: np.ndarray, total: int, distinct: int, unknown: float):
    """Function from a bucket's tokens to sums of texts, contexts and unseen pairs.

    ``total`` and ``distinct`` count training tokens; ``unknown`` is the chance of
    a word that isn't among them.
    """

    columns = ["kind", "row", "doc_id", "held_out", "context", *dict.fromkeys(_SUMS + _FREED)]

    def given(part: dict, kinds: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
        size = len(part["kind"])
        for low in range(0, size, ROWS):
            n = min(ROWS, size - low)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[c][low:low + n]) if c in part else pa.nulls(n, kinds.get(c, pa.float64()))
                 for c in columns], columns)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before, text, row, doc_id, held_out = [], [], [], [], [], []
        known = 0
        for part in batches:
            part = part.select(["words", "data", "row", "doc_id", "held_out"])
            for k in range(part.num_rows):
                data, n = zstandard.decompress(part.column(1)[k].as_py()), part.column(0)[k].as_py()
                docs = part.column(2)[k].values.to_numpy()
                names, rest = np.frombuffer(data[:8 * n], np.uint64), np.frombuffer(data[8 * n:], np.uint32)
                pair, times = rest[:-len(docs)].reshape(2, -1), rest[-len(docs):]
                words.append(names[pair[0]])
                before.append(names[pair[1]])
                text.append(np.repeat(np.arange(known, known + len(docs), dtype=np.uint32), times))
                known += len(docs)
                row.append(docs)
                doc_id.append(part.column(3)[k].values)
                held_out.append(part.column(4)[k].values.to_numpy(zero_copy_only=False))
        words, before, text, held_out = map(np.concatenate, (words, before, text, held_out))
        train = ~held_out[text]

        names, word = np.unique(words, return_inverse=True)
        word_count = np.bincount(word, train, len(names))
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, names), len(frequent) - 1)
            word_count = np.where(frequent[at] == names, counts[at], word_count)
        _, first, pair = np.unique(mix(words * np.uint64(0x9E3779B97F4A7C15) + before),
                                   return_index=True, return_inverse=True)
        del words
        pair_count = np.bincount(pair, train, len(first))

        def text_sums() -> Iterator[np.ndarray]:
            """What is added up for each text, in the order of ``_SUMS``."""
            c, r = word_count[word], pair_count[pair]
            yield np.ones(len(c))
            yield c > 0
            yield np.log10((c + 0.1) / (total + 0.1 * (distinct + 1)))
            # All of the score but the discounts and weights, which need every
            # bucket.  Each token is once the context of a pair as well.
            alone = np.where(c > 0, np.log10(np.maximum(c, 1) * ((1 - unknown) / max(total, 1)) + (c == 0)),
                             math.log10(unknown))
            large = np.where(r > CLASSES, np.log10(np.maximum(r, 1) - 0.1), 0)
            yield np.where(r == 0, alone, large) - np.log10(np.maximum(c, 1))
            for k in range(1, CLASSES + 1):
                yield r == k

        kinds = {"row": pa.int64(), "doc_id": doc_id[0].type, "held_out": pa.bool_(), "context": pa.int64()}
        row = np.concatenate(row)
        yield from given({
            "kind": np.zeros(known, np.int8), "row": row, "doc_id": pa.chunked_array(doc_id).combine_chunks(),
            "held_out": held_out,
            **{name: np.bincount(text, value, known) for name, value in zip(_SUMS, text_sums())}}, kinds)

        unseen = np.flatnonzero(pair_count[pair] == 0)
        yield from given({"kind": np.full(len(unseen), 2, np.int8), "row": row[text[unseen]],
                          "context": before[unseen].view(np.int64)}, kinds)

        seen = np.flatnonzero(pair_count)
        contexts, context = np.unique(before[first[seen]], return_inverse=True)
        r = pair_count[seen]
        freed = (word_count[word[first[seen]]], r > CLASSES, *(r == k for k in range(1, CLASSES + 2)))
        yield from given({
            "kind": np.ones(len(contexts), np.int8), "context": contexts.view(np.int64),
            **{name: np.bincount(context, value, len(contexts)) for name, value in zip(_FREED, freed)}}, kinds)

    return tally


def discounted(pairs: list[float]) -> list[float]:
    """What counts 1 to 5 are worth, from the numbers of pairs seen 1 to 6 times."""
    worth, last = [], CLASSES + 1
    common = last * pairs[CLASSES] / pairs[0] if pairs[0] else 1.0
    for r in range(1, last):
        turing = (r + 1) * pairs[r] / pairs[r - 1] if pairs[r - 1] else 0.0
        value = (turing - r * common) / (1 - common) if common < 1 else 0.0
        # Few or odd counts can give no sensible estimate: then half a count goes.
        worth.append(value if 0 < value < r else r - 0.5)
    return worth


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text under a model of those that aren't ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``.  Gives ``doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score`` (single words, a tenth added to
    each count) and ``score``, both log10 probabilities.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "katz")
    id_type = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                        F.coalesce("held_out", F.lit(False)).alias("held_out"))
    vocabulary = scratch.keep(texts.where("NOT held_out").select("text").mapInArrow(
        _count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct, once = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    buckets = max(1, math.ceil(total / BUCKET_TOKENS))
    often = vocabulary.where(F.col("n") >= total * max(FREQUENT, 1 / (8 * buckets))).collect() if buckets > 1 else []
    frequent = np.array([r["word"] for r in often], np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent, counts = frequent[order], np.array([r["n"] for r in often], np.float64)[order]

    unknown = min(0.5, max(once, 1) / (total + 1)) if total else 1.0
    dealt = texts.mapInArrow(_deal(buckets, frequent), "bucket int, words int, data binary, row array<long>, "
                             f"doc_id array<{id_type}>, held_out array<boolean>")
    numbers = ", ".join(f"{name} double" for name in dict.fromkeys(_SUMS + _FREED))
    found = scratch.keep(dealt.groupBy("bucket").applyInArrow(
        _tally(frequent, counts, total, distinct, unknown),
        f"kind byte, row long, doc_id {id_type}, held_out boolean, context long, {numbers}"), "found")

    contexts = scratch.keep(found.where("kind = 1").groupBy("context").agg(
        *[F.sum(name).alias(name) for name in _FREED]), "contexts")
    pairs = contexts.agg(*[F.coalesce(F.sum(f"pairs_{r}"), F.lit(0.0)) for r in range(1, CLASSES + 2)]).first()
    worth = discounted(list(pairs))
    freed = 0.1 * F.col("more") + sum((r - worth[r - 1]) * F.col(f"pairs_{r}") for r in range(1, CLASSES + 1))
    weights = contexts.select("context", F.log10(
        freed / (1 - (1 - unknown) / max(total, 1) * F.col("word_mass"))).alias("weight"))
    backed = found.where("kind = 2").select("row", "context").join(weights, "context").groupBy("row").agg(
        F.sum("weight").alias("weight"))
    sums = found.where("kind = 0").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("held_out").alias("held_out"),
        *[F.sum(name).alias(name) for name in _SUMS])
    score = F.col("settled") + F.coalesce("weight", F.lit(0.0)) + sum(
        F.col(f"pairs_{r}") * math.log10(worth[r - 1]) for r in range(1, CLASSES + 1))
    return sums.join(backed, "row", "left").select(
        "doc_id", "held_out", F.round("n_tokens").cast("long").alias("n_tokens"),
        F.round("n_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        "base_score", score.alias("score"))
