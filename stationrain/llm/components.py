"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrain.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id that
    the links (``a``, ``b``) name.

    Each round an id takes the smallest label among its neighbours, then the
    label of its label, so labels travel in doubling steps.  Minima are taken
    before each shuffle, so a hub with very many links is no single task's work.
    """
    tag = len(scratch.tables())
    both = scratch.keep(links.select("a", "b").union(links.select("b", "a")).distinct(), f"links-{tag}")
    labels = scratch.keep(both.groupBy(F.col("a").alias("id")).agg(
        F.least("id", F.min("b")).alias("component")), f"labels-{tag}-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(
            F.min("component").alias("near"))
        hooked = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        target = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        moved = scratch.keep(hooked.join(target, "component", "left").select(
            "id", "old", F.least("component", "further").alias("component")), f"labels-{tag}-{turn}")
        labels = moved.select("id", "component")
        if turn > 1:
            scratch.drop(f"labels-{tag}-{turn - 1}")
        if moved.where("component != old").isEmpty():
            return labels
