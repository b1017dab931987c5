"""The corpus pipeline, stage by stage, on small tables with odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationrain.llm.queries import table


@pytest.fixture(params=["odd", "sf0001"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _working_files(spark) -> int:
    root = f"{spark.conf.get('spark.checkpoint.dir')}/stationrain/llm"
    return sum(name.endswith(".parquet") for _, _, names in os.walk(root) for name in names)


def test_stages_pass_on_what_they_keep(spark, folder, tmp_path):
    docs = table(spark, folder, "documents")
    columns, before, left = docs.columns, _working_files(spark), []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{k}")
        result = spark.read.parquet(f"{tmp_path}/{k}")
        left.append(_working_files(spark) - before)
        if name == "packing":
            assert result.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
            break
        assert result.columns == columns
        assert result.join(docs, "doc_id", "left_anti").isEmpty()
        if name == "near duplicates":
            texts = result.where("trim(text) != ''")
            assert texts.count() == texts.select("text").distinct().count()
        docs = result
    assert not result.isEmpty()
    # Only the last stage's own tables are left.
    assert left[-1] < sum(left[:-1])


def test_unstored_documents_keep_their_tables(spark, sf0001):
    """A stage may get documents that still read the tables of the one before."""
    docs = table(spark, sf0001, "documents")
    good = corpus_pipeline.good_quality(spark, docs, sf0001)
    assert corpus_pipeline.new_lines(spark, good, sf0001).count() > 0
    assert good.agg(F.count("text")).first()[0] > 0


def test_run_returns_sequences(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("n != end OR n > 1024").isEmpty() and not packed.isEmpty()
