"""Spelling variants: words that differ by one letter from a far commoner word.

Candidates come from an index of variable-length grams.  A gram starts at every
letter; it has two letters, and more while the shorter gram is common among all
words, so a gram of a common run says more than two letters would.  One edit can
touch only the few grams around it; all others stay, counted from the word's
start if they are left of the edit and from its end if they are right of it.
For each place of an edit a word is therefore listed under the rarest grams that
survive it, and near words meet in a list.  Lists hold a few dozen words at most
in practice, and every pair from them is verified.

Null and empty words are left out.  Of near words with equal counts the first in
code-point order is the form.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrain.llm.scratch import Scratch
from stationrain.llm.words import mix

LONGEST = 4  # letters in a gram
LISTED = 5  # surviving grams that a list is named by
#: A gram is common if it makes up more than this share of all grams of its
#: length, so that at most 50,000 of a length are.
COMMON = 1 / 50_000
_START, _END = 0x110000, 0x110001  # no code points


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words, each word between start marks and an end mark; per
    letter its word, its place there, and how many follow from it on."""
    sizes = np.array([len(w) for w in words], np.int64) + LONGEST
    codes = np.frombuffer("".join("\0" * (LONGEST - 1) + w + "\0" for w in words).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(codes)) - (np.cumsum(sizes) - sizes)[word]
    rest = sizes[word] - place
    return np.where(place < LONGEST - 1, _START, np.where(rest == 1, _END, codes)).astype(np.uint64), word, place, rest


def _gram_hashes(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the grams of two letters from every place on, then three, ..."""
    hashes = mix(codes + np.uint64(1))
    for size in range(2, LONGEST + 1):
        following = np.zeros_like(codes)
        following[:1 - size] = codes[size - 1:]
        hashes = mix(hashes * np.uint64(31) + following)
        yield hashes


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, _, _, rest = _letters(batch.column(0).to_pylist())
        for size, hashes in enumerate(_gram_hashes(codes), 2):
            grams, counts = np.unique(hashes[rest >= size], return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {"size": np.full(len(grams), size, np.int32), "gram": grams.view(np.int64), "n": counts})


def common_grams(words: DataFrame, scratch: Scratch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the common grams among distinct words, in order, and their counts."""
    counts = scratch.keep(words.select("word").mapInArrow(_count_grams, "size int, gram long, n long").groupBy(
        "size", "gram").agg(F.sum("n").alias("n")), "grams")
    least = counts.groupBy("size").agg((F.sum("n") * COMMON).alias("least"))
    rows = counts.join(F.broadcast(least), "size").where("n > least").select("gram", "n").toArrow()
    grams, n = rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(grams)
    return grams[order], n[order]


class GramIndex:
    """Names of the lists that words belong to, given the common grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams, self.counts = np.append(grams, ~np.uint64(0)), np.append(counts, 0)

    def _frequency(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.grams[:-1], hashes)
        return np.where(self.grams[at] == hashes, self.counts[at], 0)

    def _variable_grams(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """The gram from every letter on: word, place, letters from there to the
        word's end, size, hash and frequency."""
        codes, word, place, rest = _letters(words)
        for size, hashes in enumerate(_gram_hashes(codes), 2):
            if size == 2:
                sizes, chosen, frequency = np.full(len(codes), 2), hashes.copy(), self._frequency(hashes)
                continue
            longer = np.flatnonzero((sizes == size - 1) & (frequency > 0) & (rest >= size))
            sizes[longer], chosen[longer] = size, hashes[longer]
            frequency[longer] = self._frequency(hashes[longer])
        return tuple(a[rest >= 2] for a in (word, place, rest, sizes, chosen, frequency))

    def lists(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` and the names of the lists each is in."""
        word, place, rest, size, gram, frequency = self._variable_grams(words)
        # An edit touches at most LONGEST grams, so these hold the rarest survivors.
        order = np.lexsort((gram, frequency, word))
        n = np.bincount(word, minlength=len(words))
        at = np.arange(LISTED + LONGEST)
        found = at < n[:, None]
        rarest = order[np.where(found, (np.cumsum(n) - n)[:, None] + at, 0)]
        start, end = place[rarest], place[rarest] + size[rarest]
        # Counted from the start and from the end of the word.
        left = mix(gram + mix(place.astype(np.uint64) * np.uint64(2)))[rarest]
        right = mix(gram + mix(rest.astype(np.uint64) * np.uint64(2) + np.uint64(1)))[rarest]

        names, members = [], []
        for letters in (1, 0):  # a letter replaced or deleted, and one inserted before this place
            # Survivors only change where an edit enters or leaves one of the grams.
            edits = np.concatenate([np.full((len(words), 1), LONGEST - 1), start + 1 - letters, end], axis=1)
            edits = np.maximum(edits, LONGEST - 1).ravel()
            member = np.repeat(np.arange(len(words)), len(edits) // max(len(words), 1))
            valid = edits <= n[member] - letters
            member, edit = np.divmod(np.unique((member[valid] << 32) | edits[valid]), 1 << 32)
            before, after = end[member] <= edit[:, None], start[member] >= edit[:, None] + letters
            survives = (before | after) & found[member]
            survives &= np.cumsum(survives, axis=1) <= LISTED
            names.append(np.where(survives, np.where(before, left[member], right[member]), np.uint64(0)).sum(
                axis=1, dtype=np.uint64))
            members.append(member)
        member, name = np.concatenate(members), np.concatenate(names)
        order = np.lexsort((name, member))
        member, name = member[order], name[order]
        new = np.append(True, (member[1:] != member[:-1]) | (name[1:] != name[:-1]))[:len(name)]
        return member[new], name[new]


def near_words(counts: DataFrame, scratch: Scratch) -> DataFrame:
    """``word, n`` and ``other, other_n`` for every two of the distinct words in
    ``counts`` (``word, n``) that are one edit apart, in both directions."""
    index = GramIndex(*common_grams(counts, scratch))

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member, name = index.lists(batch.column(0).to_pylist())
            words = batch.take(pa.array(member))
            yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), *words.columns], ["list", "word", "n"])

    lists = scratch.keep(counts.select("word", "n").mapInArrow(listed, "list long, word string, n long"), "lists")
    others = lists.select("list", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = lists.join(others, "list").where("word < other AND levenshtein(word, other, 1) = 1").drop("list")
    return pairs.distinct().select(F.inline(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                 F.col("word").alias("other"), F.col("n").alias("other_n")))))


def _last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word`` and ``root``, where its forms lead.  Counts rise from form to form,
    so there are no circles; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    for turn in count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.keep(roots.join(further, "root", "left"), f"roots-{turn}")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct ``word`` of at
    least ``min_letters`` letters that occurs ``min_count`` times or more.

    ``form`` is the commonest word one edit away if it occurs ``ratio`` times as
    often; ``root`` is where forms lead in the end, the word itself without one.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    counts = scratch.keep(words.where(F.length("word") >= max(min_letters, 1)).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count), "counts")
    best = near_words(counts, scratch).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    common = -F.col("best.col1") >= ratio * F.col("n")
    found = scratch.keep(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.other")).alias("form"),
        F.when(common, -F.col("best.col1")).alias("form_n")), "found")
    roots = _last_forms(found.where("form IS NOT NULL"), scratch)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
