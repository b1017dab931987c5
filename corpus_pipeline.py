"""From raw documents to packed training sequences.

Each stage takes a session, the documents so far and the folder of tables, and
its result is stored before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationrain.llm.host_rules import passing_documents
from stationrain.llm.line_runs import without_repeated_lines
from stationrain.llm.mixing import label_domains, mix_documents, sampled
from stationrain.llm.near_duplicates import distinct_documents
from stationrain.llm.packing import pack_documents
from stationrain.llm.queries import TARGETS, table
from stationrain.llm.scratch import Scratch, recorded

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_last_stage: ContextVar[list[Scratch]] = ContextVar("last_stage", default=[])


def stage(function: Stage) -> Stage:
    """A stage first deletes what the one before it worked with, once the
    documents no longer depend on that: they were stored in between."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        left = [s for s in _last_stage.get() if s.spark is spark]
        read = docs.inputFiles() if left else []
        kept = [s for s in left if any(s.folder in file for file in read)]
        for scratch in left:
            if scratch not in kept:
                for name in scratch.tables():
                    scratch.drop(name)
        with recorded() as opened:
            result = function(spark, docs, tables_dir)
        _last_stage.set(kept + opened)
        return result

    return run_stage


@stage
def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    return passing_documents(docs)


@stage
def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without line runs that stand in an earlier document; documents of
    which nothing is left go.  ``n_chars`` follows the text."""
    cleaned = without_repeated_lines(docs).where(
        (F.size("removed_lines") == 0) | (F.size("removed_lines") < F.col("n_lines")))
    changed = F.size("removed_lines") > 0
    columns = []
    for name in docs.columns:
        column = F.col("text") if name == "text" else F.col("document")[name]
        if name == "n_chars":
            column = F.when(changed, F.length("text")).otherwise(column).cast(docs.schema[name].dataType)
        columns.append(column.alias(name))
    return cleaned.select(*columns)


@stage
def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return distinct_documents(docs)


@stage
def target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target shares of their domains ask for."""
    return sampled(mix_documents(docs, label_domains(table(spark, tables_dir, "labels")), TARGETS))


@stage
def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 1,024 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", new_lines),
    ("near duplicates", one_of_each),
    ("mixing", target_mix),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    scratch = Scratch(spark, "pipeline")
    docs = table(spark, tables_dir, "documents")
    for name, function in STAGES:
        earlier = scratch.tables()
        docs = scratch.keep(function(spark, docs, tables_dir), name.replace(" ", "-"))
        for table_name in earlier:
            scratch.drop(table_name)
    return docs
