"""Quality rules judged per document and per host.

A document fails by itself when it is short or mostly repeats itself.  The
failures are also counted per host; each host's failure rate is shrunk towards
the corpus with a beta prior fitted to all hosts, so that a host with few
documents is not condemned by one of them.  Documents of a host whose shrunk
rate is too high go as well.

Everything runs as built-in SQL functions.  A null text counts as empty and
fails.  A document without a host is judged by its own rules only.  Repeated
rows are judged, and counted for their host, one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationrain.llm.scratch import Scratch

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class HostRules:
    """``min_words``: fewer fail.  ``max_repeat_percent``: of words that stand
    in repeated three-word windows; more fail.  ``max_host_rate``: shrunk share
    of failing documents above which a whole host is rejected."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_rate: float = 0.8


def measured(docs: DataFrame, rules: HostRules = HostRules()) -> DataFrame:
    """``document`` (all columns of ``docs`` as a struct, so that no name can
    clash), the counts of its ``text`` and ``base_failed``."""
    text, words = F.col("text"), F.col("words")
    n = F.size(words)
    line_with_word = lambda line: F.length(F.translate(line, SPACES, "")) > 0
    with_words = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    ).select("document", "text",
             F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
             F.filter(F.split(text, "\n"), line_with_word).alias("lines"))
    # A window is named by a 64-bit hash of its three words; hashes only meet
    # within one text.
    windows = F.when(n >= 3, F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    counted = with_words.select(
        "document",
        n.cast("long").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    # Only texts that repeat a window pay for sorting.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = counted.withColumn("ordered", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    found = ordered.withColumn("starts", F.sort_array(F.transform(
        F.filter("ordered", lambda w, k: F.coalesce(w["h"] == _hash_at(k - 1), F.lit(False))
                 | F.coalesce(w["h"] == _hash_at(k + 1), F.lit(False))),
        lambda w: w["i"]))).drop("ordered")
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["words"] + F.least(F.lit(3), i - a["last"])).alias("words"),
                              i.alias("last")),
        lambda a: a["words"])
    done = found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")
    return done.withColumn("base_failed", (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))


def _hash_at(k: Column) -> Column:
    return F.when(k >= 0, F.get(F.col("ordered"), k)["h"])


def host_rates(judged: DataFrame, host: Column) -> DataFrame:
    """``host``, ``documents``, ``failed`` and ``failure_rate`` shrunk with the
    beta prior whose mean and spread match those of all hosts."""
    hosts = judged.where(host.isNotNull()).groupBy(host.alias("host")).agg(
        F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    total = hosts.agg(
        F.sum("documents").alias("n"), F.sum("failed").alias("k"), F.count("*").alias("hosts"),
        F.sum(F.col("failed") * F.col("failed") / F.col("documents")).alias("squares")).first()
    n = total["n"] or 1
    mean = (total["k"] or 0) / n
    within = mean * (1 - mean)
    between = (total["squares"] or 0.0) / n - mean**2 - within * total["hosts"] / n
    # As many imagined documents as the hosts' likeness is worth, from 1 to 1,000.
    strength = min(1000.0, max(1.0, within / between - 1)) if between > 0 else 1000.0
    return hosts.withColumn("failure_rate", (F.col("failed") + mean * strength)
                            / (F.col("documents") + strength))


def judge(docs: DataFrame, rules: HostRules = HostRules(), host: str = "source") -> DataFrame:
    """``measured`` with ``host_failure_rate`` (null without a host) and ``kept``.

    The measures are stored once, then hosts are counted and their verdicts
    joined back.  The host table is read from storage: it is broadcast when its
    measured size allows, and otherwise meets the documents in a shuffled join
    that splits very large hosts.
    """
    scratch = Scratch(docs.sparkSession, "host-rules")
    judged = scratch.keep(measured(docs, rules), "measured")
    hosts = scratch.keep(host_rates(judged, F.col("document")[host]), "hosts")
    return (judged.join(hosts.select("host", F.col("failure_rate").alias("host_failure_rate")),
                        F.col("document")[host] == F.col("host"), "left").drop("host")
            .withColumn("kept", ~F.col("base_failed") & (
                F.coalesce("host_failure_rate", F.lit(0.0)) <= rules.max_host_rate)))


def passing_documents(docs: DataFrame, rules: HostRules = HostRules(),
                      host: str = "source") -> DataFrame:
    """The documents that neither their own rules nor their host's rate reject."""
    return judge(docs, rules, host).where("kept").select("document.*")
