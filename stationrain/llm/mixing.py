"""Mixing a corpus to target shares of its domains, with soft membership.

A classifier learned from a table of labelled documents gives every document a
probability for each domain.  Projected gradient steps then fit a rate of use,
0 or more, for each document, so that the expected tokens of each domain match
the targets in the least-squares sense.  A step needs only sums over all
documents; rates follow from the steps taken so far and are never gathered.

A null or empty text has no tokens and its membership rests on that alone.
Repeated rows are rated one by one.  Without labelled documents each domain is
equally likely for every document.  A domain that no labelled document shows
can't be recognised; its share goes to the others in proportion to theirs.
An empty table gives an empty one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrain.llm.scratch import Scratch
from stationrain.llm.words import word_hashes

#: Labelled documents that the classifier learns from at most, words it looks at
#: for each domain.
TRAINING_ROWS, TELLING_WORDS = 20_000, 100
STEPS = 40
_log = logging.getLogger(__name__)
_KINDS = {"symbols": b"#$%&*|<>~^=_{}[]", "marks": b"!?", "digits": b"0123456789",
          "capitals": bytes(range(65, 91)), "breaks": b"\n"}


@dataclass(frozen=True)
class DomainModel:
    """Logistic regression over telling words and the shape of a text."""

    domains: list[str]
    words: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights.T + self.bias
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)


def described(texts: pa.Array, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of binary texts, and their numbers of words."""
    words, start = word_hashes(texts)
    count = np.diff(start)
    features = np.zeros((len(texts), len(telling) + len(_KINDS) + 3))
    if len(words) and len(telling):
        at = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
        hit = np.flatnonzero(telling[at] == words)
        features[np.searchsorted(start, hit, side="right") - 1, at[hit]] = 1
    for k, text in enumerate(texts.to_pylist()):
        size = len(text or b"") or 1
        shape = [(size - len((text or b"").translate(None, kind))) / size if text else 0
                 for kind in _KINDS.values()]
        own = words[start[k]:start[k + 1]]
        features[k, len(telling):] = [*(10 * np.sqrt(s) for s in shape), np.log1p(len(own)),
                                      len(np.unique(own)) / max(1, len(own)), size / max(1, len(own)) / 10]
    return features, count


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` from 0/1 marks: ``toxic``, else ``low`` or ``good``
    quality; null where no mark tells."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low")
                         .when(F.col("quality") == 1, "good").alias("domain"))


def fit_domains(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> DomainModel | None:
    """Learn from documents (``doc_id, text``) whose ``domain`` the table
    ``labels`` gives; from an even sample if there are over ``TRAINING_ROWS``.
    Copies of a text count once in a domain."""
    labels = labels.where("domain IS NOT NULL").dropDuplicates(["doc_id"])
    known = labels.count()
    if known > TRAINING_ROWS:
        share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
        labels = labels.where(share < int(1_000_000 * TRAINING_ROWS / known))
    sample = scratch.keep(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                          .join(labels, "doc_id").select("domain", "text").distinct(), "labelled")
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    domains = sorted(sizes)
    if len(domains) < 2:
        return None

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, start = word_hashes(batch.column(1))
            names = np.array(batch.column(0).to_pylist(), object)
            own = [np.unique(words[a:b]) for a, b in zip(start, start[1:])]
            for domain in set(names):
                found, n = np.unique(np.concatenate([own[k] for k in np.flatnonzero(names == domain)]),
                                     return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"domain": [domain] * len(found), "word": found.view(np.int64), "n": n.astype(np.int64)})

    # For each domain, the words that most exceed their expected share of its documents.
    counts = sample.mapInArrow(count_words, "domain string, word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col("domain") == d, F.col("n")).otherwise(0)).alias(f"n{k}")
                                 for k, d in enumerate(domains)]).where("n >= 5")
    counts = scratch.keep(counts, "words")
    total = sum(sizes.values())

    telling: set[int] = set()
    for k, domain in enumerate(domains):
        expected = F.col("n") * (sizes[domain] / total)
        excess = F.greatest(F.col(f"n{k}") - expected, F.lit(0.0))
        top = counts.orderBy(F.desc(excess * excess / (expected + 1)), "word").limit(TELLING_WORDS)
        telling.update(r["word"] for r in top.select("word").collect())
    telling = np.sort(np.array(list(telling), np.int64).view(np.uint64))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, _ = described(batch.column(1), telling)
            label = np.searchsorted(domains, batch.column(0).to_pylist()).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(list(features))], ["label", "features"])

    training = scratch.keep(sample.mapInArrow(describe, "label double, features array<double>"), "training")
    fitted = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=25).fit(
        training.coalesce(4).select("label", array_to_vector("features").alias("features")))
    return DomainModel(domains, telling, fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray())


def rates(tokens: np.ndarray, membership: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Each document's rate after the given steps, from 1 and never below 0."""
    rate = np.ones(len(tokens))
    for step in steps:
        rate = np.maximum(0.0, rate + membership @ step)
    return rate


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``document`` (all columns), ``tokens`` (words), ``membership`` (probability
    by domain) and ``rate``.

    ``labels`` has ``doc_id`` and ``domain``; ``targets`` gives each domain's
    share of the expected tokens, whose total stays as it is.  If the targets
    can't be met, the nearest rates found are returned and a warning is logged.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    model = fit_domains(docs, labels, scratch)
    domains = model.domains if model else sorted(targets)
    wanted = np.array([targets.get(d, 0.0) for d in domains])
    if wanted.sum() <= 0:
        raise ValueError(f"no target for any of the domains {domains}")
    wanted *= sum(targets.values()) / wanted.sum()
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    stored = docs.select(columns, F.col("text").cast("binary").alias("text"))
    kind = stored.schema["document"].dataType.simpleString()

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, tokens = described(batch.column(1), model.words if model else np.empty(0, np.uint64))
            likely = model.posteriors(features) if model else np.full((len(tokens), len(domains)), 1 / len(domains))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens), pa.array(list(likely), pa.list_(pa.float64()))],
                ["document", "tokens", "likely"])

    members = scratch.keep(stored.mapInArrow(assign, f"document {kind}, tokens long, likely array<double>"), "members")
    steps: list[np.ndarray] = []

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bend = np.zeros(len(domains)), np.zeros((len(domains), len(domains)))
        for batch in batches:
            tokens = batch.column(0).to_numpy()
            likely = np.array(batch.column(1).flatten()).reshape(-1, len(domains))
            rate = rates(tokens, likely, steps)
            held += (rate * tokens) @ likely
            bend += (likely * (tokens * (rate > 0))[:, None]).T @ likely
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([held, bend.ravel()])])], ["sums"])

    goal = None
    for _ in range(STEPS):
        parts = members.select("tokens", "likely").mapInArrow(sums, "sums array<double>")
        place = F.posexplode("sums").alias("place", "value")
        whole = np.zeros(len(domains) * (len(domains) + 1))
        for r in parts.select(place).groupBy("place").agg(F.sum("value").alias("value")).collect():
            whole[r["place"]] = r["value"]
        held, bend = whole[:len(domains)], whole[len(domains):].reshape(len(domains), -1)
        if goal is None:
            goal = held.sum() * wanted
        if np.abs(goal - held).max() <= 1e-3 * max(goal.sum(), 1.0):
            break
        # The gradient, scaled by the curvature over documents still in use.
        steps.append(np.linalg.lstsq(bend + 1e-6 * np.trace(bend) * np.eye(len(domains)), goal - held, rcond=None)[0])
    else:
        _log.warning("after %d steps the expected tokens are %s, the targets %s", STEPS, held.round(), goal.round())

    def rated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = np.array(batch.column(2).flatten()).reshape(-1, len(domains))
            rate = rates(batch.column(1).to_numpy(), likely, steps)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], [*batch.schema.names, "rate"])

    named = F.map_from_arrays(F.array(*[F.lit(d) for d in domains]), "likely")
    return members.mapInArrow(rated, f"document {kind}, tokens long, likely array<double>, rate double").select(
        "document", "tokens", named.alias("membership"), "rate")


def sampled(mixed: DataFrame) -> DataFrame:
    """The documents as often as their rate says: its whole part, and once more
    with the chance that its fraction gives."""
    chance = F.pmod(F.xxhash64("document.doc_id", "document.text"), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(F.col("rate") + chance).cast("int")
    return mixed.where(times > 0).select("document", F.explode(F.array_repeat(F.lit(0), times))).select("document.*")
