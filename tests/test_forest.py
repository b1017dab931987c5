"""Forests that Spark's tasks grow, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from stationrain.operators import forest
from stationrain.operators.features import FEATURES_17
from stationrain.operators.model import ForestSettings, fit_rain_model, load_model, save_model
from stationrain.plans import training


@pytest.fixture(scope="module")
def prepared(spark):
    """4,000 days of 20 stations whose rain follows humidity and season; every tenth is a test row."""
    n = F.col("sheet_row")
    measures = {f: F.pmod(F.xxhash64(n, F.lit(f)), F.lit(1000)) / 10.0 for f in FEATURES_17
                if f not in ("season", "state", "district", "year", "month_num", "day_of_year")}
    day = F.date_add(F.lit(dt.date(2020, 1, 1)), (n / 20).cast("int"))
    rows = spark.range(4000).select(F.col("id").alias("sheet_row")).select(
        n, F.concat(F.lit("s"), n % 20).alias("station_name"), day.alias("date_of_record"),
        F.when(F.month(day) < 7, "Dry").otherwise("Wet").alias("season"), F.lit("A").alias("state"),
        F.concat(F.lit("d"), n % 5).alias("district"), F.year(day).alias("year"), F.month(day).alias("month_num"),
        F.dayofyear(day).alias("day_of_year"), *[value.alias(f) for f, value in measures.items()])
    label = F.when(F.col("season") == "Wet", F.round(F.col("humidity") / 5, 1)).otherwise(0.0)
    return rows.withColumns({"label": label, "split": F.when(n % 10 == 0, "test").otherwise("train")}).checkpoint()


def test_forest_of_many_groups_is_not_trained_on_the_driver(prepared, spark, tmp_path, monkeypatch):
    def fit(self, rows):
        raise AssertionError("the driver would hold these trees")

    monkeypatch.setattr(RandomForestRegressor, "fit", fit)
    model = fit_rain_model(prepared, "17", ForestSettings(num_trees=25, nodes_at_once=100))
    errors = {r["split"]: r for r in training.evaluate_amount(model, prepared).collect()}
    assert errors["train"]["rows"] == 3600 and errors["test"]["rows"] == 400 and errors["test"]["r2"] > 0.7
    save_model(model, str(tmp_path / "model"))
    both = load_model(str(tmp_path / "model"), spark.newSession()).predict(
        model.predict(prepared).select(*prepared.columns, F.col("prediction").alias("before")))
    assert both.where("prediction = before AND prediction BETWEEN 0 AND 20").count() == 4000
    ranked = [r["feature"] for r in model.importance(spark).collect()]
    assert len(ranked) == 17 and set(ranked[:4]) == {"season", "month_num", "day_of_year", "humidity"}


def test_nodes_split_by_all_tasks_equal_those_of_one_task(prepared, spark, tmp_path):
    """Large nodes are split on sums over all partitions; the trees stay the same."""
    names = ["humidity", "avg_temp", "day_of_year"]
    rows = prepared.select(F.xxhash64("sheet_row").alias("number"), F.array(*[F.col(c).cast("double") for c in names])
                           .alias("features"), "label")
    columns = [np.array(c, float) for c in zip(*[r["features"] for r in rows.collect()])]
    how = forest.Growth(8, 20, 2, 42, [forest.candidates(c, 32) for c in columns], 2.0 ** -20, 0.0, 20.0)
    tables = []
    for k, (partitions, at_once) in enumerate([(1, 10_000), (5, 300)]):
        forest.grow_forest(rows.repartition(partitions), 12, how, 4000, str(tmp_path / str(k)), at_once)
        nodes = spark.read.parquet(str(tmp_path / str(k)))
        tables.append(sorted(map(str, nodes.select("tree", "node", "feature", "threshold", "value").collect())))
    assert tables[0] == tables[1] and len(tables[0]) > 12 * 20


def test_a_million_rows_need_no_passes_for_first_splits(prepared, spark, tmp_path, monkeypatch):
    def split(*args):
        raise AssertionError("another pass over all rows")

    monkeypatch.setattr(forest, "split_large", split)
    rows = prepared.select(F.xxhash64("sheet_row").alias("number"), F.array(F.col("humidity").cast("double"))
                           .alias("features"), "label")
    how = forest.Growth(4, 20, 1, 42, [np.arange(5, 100, 5.0)], 2.0 ** -20, 0.0, 20.0)
    # Said to be more rows than there are.
    forest.grow_forest(rows, 3, how, 1_300_000, str(tmp_path / "trees"))
    assert spark.read.parquet(str(tmp_path / "trees")).select("tree").distinct().count() == 3


def test_sums_over_blocks_of_rows_are_those_of_all_rows(monkeypatch):
    rng = np.random.default_rng(3)
    bins, at = rng.integers(0, 4, (1000, 3)).astype(np.uint8), rng.integers(0, 2, 1000)
    draws, labels, tried = rng.integers(1, 4, 1000).astype(float), rng.integers(0, 9, 1000) / 8, np.array([[0, 2], [1, 0]])
    monkeypatch.setattr(forest, "ROWS_SUMMED", 70)
    sums = forest.label_sums(bins, draws, draws * labels, at, tried, 4)
    for node in (0, 1):
        for j, feature in enumerate(tried[node]):
            for value in range(4):
                here = (at == node) & (bins[:, feature] == value)
                assert sums[:, node, j, value].tolist() == [draws[here].sum(), (draws * labels)[here].sum()]


def test_every_leaf_has_enough_rows():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(3000, 2))
    how = forest.Growth(16, 20, 2, 7, [forest.candidates(c, 32) for c in values.T], 2.0 ** -20, -9.0, 9.0)
    bins = np.column_stack([np.searchsorted(t, c) for t, c in zip(how.thresholds, values.T)]).astype(np.uint8)
    labels = np.round(values[:, 0] * 8) / 8
    nodes = forest.grow(bins, np.ones(3000, np.uint8), labels, 0, 1, how)
    splits = {r["node"]: (r["feature"], list(how.thresholds[r["feature"]]).index(r["threshold"]))
              for r in nodes.to_pylist() if r["feature"] >= 0}
    leaves, sizes = np.unique(forest.place(bins, splits), return_counts=True)
    means = {r["node"]: r["value"] for r in nodes.to_pylist() if r["feature"] < 0}
    assert sizes.min() >= 20 and sizes.sum() == 3000 and set(leaves.tolist()) == set(means)
    at = forest.place(bins, splits)
    assert all(means[leaf] == pytest.approx(labels[at == leaf].mean()) for leaf in leaves.tolist())
