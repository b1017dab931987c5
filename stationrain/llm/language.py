"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent one- to three-letter sequences by
rank.  A document gets the language whose profile is nearest to the document's
own list by out-of-place distance: how far each of its n-grams stands from its
place in the profile, and the full length of a profile if it isn't there.

Only letters count, lower-cased; whatever stands between them is one gap, which
can begin or end an n-gram.  A text that is null or has no letter gets ``und``
and score 0; equal distances go to the language first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400  # n-grams in a profile
UNKNOWN = "und"
_NONE = np.int64(0x1FFFFF)  # no code point: fills the places of shorter n-grams
_PIECE = 1 << 20  # characters held as numbers at a time


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point if it is a letter, otherwise 0."""
    codes = np.arange(0x110000)
    return np.where([chr(c).isalpha() for c in codes], codes, 0)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """All n-grams of a text as numbers, piece by piece: each piece begins with
    the end of the one before, so that no n-gram depends on where they meet."""
    text, known = text.lower(), np.zeros(1, np.int64)
    for at in range(0, len(text) + 1, _PIECE):
        piece = np.frombuffer(text[at:at + _PIECE].encode("utf-32-le", "replace"), np.uint32)
        codes = np.concatenate([known, _letters()[piece], [0] if at + _PIECE > len(text) else []]).astype(np.int64)
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        new = codes[len(known):]
        pairs = (codes[:-1] << 21) | codes[1:]
        triples = ((pairs[:-1] << 21) | codes[2:])[codes[1:-1] != 0]
        if len(known) == 2:  # the pair that both pieces hold
            pairs = pairs[1:]
        yield np.concatenate([(_NONE << 42) | (_NONE << 21) | new[new != 0], (_NONE << 42) | pairs, triples])
        known = codes[-2:]


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text and their counts."""
    parts = [np.unique(grams, return_counts=True) for grams in ngrams(text)]
    return parts[0] if len(parts) == 1 else merged(parts)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, list] = {}
    waiting: dict[str, int] = {}

    def rows(lang: str) -> pa.RecordBatch:
        grams, counts = merged(totals.pop(lang))
        waiting.pop(lang)
        return pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams, "n": counts})

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = counted(text.as_py())
            totals.setdefault(lang, []).append(found)
            waiting[lang] = waiting.get(lang, 0) + len(found[0])
            if waiting[lang] > 2_000_000:
                totals[lang] = [merged(totals[lang])]
                waiting[lang] = len(totals[lang][0][0])
                if waiting[lang] > 1_000_000:
                    yield rows(lang)
    for lang in list(totals):
        yield rows(lang)


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> pd.DataFrame:
    """``lang, gram, rank`` for the ``size`` most frequent n-grams of each
    language, from all rows of ``labelled`` with a ``lang`` and a ``text``."""
    counts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(
        _count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
            .select("lang", "gram", "rank").toPandas())


def identified(docs: DataFrame, profiles: pd.DataFrame, size: int = PROFILE) -> DataFrame:
    """``doc_id, lang_pred`` and ``score``: 1 less the distance as a share of the
    largest possible."""
    langs = np.array(sorted(profiles["lang"].unique()), object)
    grams = np.unique(profiles["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams) + 1, len(langs)), -1, np.int32)  # the last row: in no profile
    ranks[np.searchsorted(grams, profiles["gram"]), np.searchsorted(langs, profiles["lang"])] = profiles["rank"]
    narrow = docs.select("doc_id", "text")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                own, counts = counted(text.as_py() or "")
                if not len(own) or not len(langs):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                own = own[np.argsort(-counts, kind="stable")[:size]]
                at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                theirs = ranks[np.where(grams[at] == own, at, len(grams))]
                distance = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
                best = int(np.argmin(distance))
                names.append(langs[best])
                scores.append(1 - distance[best] / (size * len(own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return narrow.mapInArrow(
        predict, f"doc_id {dict(narrow.dtypes)['doc_id']}, lang_pred string, score double")
