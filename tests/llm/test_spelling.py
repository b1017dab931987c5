"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stationrain.llm.spelling import spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def _expected(words: list[str | None], min_letters: int, min_count: int, ratio: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_letters and n >= min_count}
    near = {w: [o for o in counts if _one_edit(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o)) for w in counts if near[w]}
    form = {w: o for w, o in best.items() if counts[o] >= ratio * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("min_letters, alphabet", [(1, "ab"), (4, "abé"), (7, "abcdeéß😀")])
def test_variants_equal_all_pairs(spark, min_letters, alphabet):
    # Made-up words of few letters, so that repeats, ties and near words abound.
    rng = random.Random(min_letters)
    stems = ["".join(rng.choice(alphabet) for _ in range(rng.randint(min_letters, min_letters + 5))) for _ in range(40)]
    words = [None, "", *["x" * 5000] * 2, *["x" * 5001] * 40, *["x" * 2500 + "y" + "x" * 2500] * 3]
    for _ in range(6000):
        word = stems[min(int(rng.paretovariate(0.7)), len(stems)) - 1]
        for _ in range(rng.choice([0, 0, 0, 0, 1, 2])):
            k = rng.randrange(len(word) + 1)
            word = word[:k] + rng.choice(["", rng.choice(alphabet)]) + word[k + rng.randint(0, 1):]
        words.append(word)
    table = spark.createDataFrame([(w, "form") for w in words], "word string, root string").repartition(3)
    found = spelling_variants(table, min_letters, min_count=2, ratio=3)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(words, min_letters, 2, 3)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "word string")).count() == 0
