"""Properties of the trained rainfall model and its evaluation."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from stationrain.operators.model import ForestSettings, fit_rain_model, load_model, save_model
from stationrain.plans import training
from stationrain.plans.enrich import enriched_panel
from stationrain.sources.tables import Tables


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    t = Tables(spark, sf001)
    prepared = training.prepared_split(
        enriched_panel(t.station_days, t.humidity_cache, t.archive_payloads), "17")
    path = str(tmp_path_factory.mktemp("model") / "rain17")
    model, report = training.train(prepared, "17", path)
    return t, prepared, model, report.collect(), path


def test_report_rows_and_fit(trained):
    _, prepared, _, report, _ = trained
    by = {r["split"]: r for r in report}
    assert set(by) == {"train", "test"}
    assert by["train"]["rows"] + by["test"]["rows"] == prepared.count()
    assert by["test"]["r2"] > 0
    assert by["train"]["mae"] <= by["train"]["rmse"]


def test_split_is_stable_and_near_a_fifth(trained):
    _, prepared, _, _, _ = trained
    share = prepared.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert 0.1 < share < 0.3
    per_key = prepared.groupBy("station_name", "date_of_record").agg(
        F.count_distinct("split").alias("n"))
    assert per_key.where("n > 1").count() == 0


def test_predictions_stay_in_label_range(trained):
    _, prepared, model, _, _ = trained
    train = prepared.where(F.col("split") == "train")
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    p = model.predict(prepared).agg(F.min("prediction"), F.max("prediction")).first()
    assert lo - 1e-9 <= p[0] and p[1] <= hi + 1e-9


def test_importances_cover_all_features(trained, spark):
    _, _, model, _, _ = trained
    rows = model.importance(spark).collect()
    assert [r["feature"] for r in rows] != [] and len(rows) == 17
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert [r["rank"] for r in rows] == list(range(1, 18))
    assert all(rows[i]["importance"] >= rows[i + 1]["importance"] for i in range(16))


def test_reloaded_model_reports_the_same(trained, spark):
    _, prepared, _, report, path = trained
    loaded = load_model(path, spark.newSession())
    again = {r["split"]: r for r in training.evaluate_amount(loaded, prepared).collect()}
    for r in report:
        for m in ("rows", "mae", "rmse", "r2"):
            assert again[r["split"]][m] == r[m]
    gap = again["train"]["r2"] - again["test"]["r2"]
    assert again["test"]["gap"] == pytest.approx(gap)


def test_round_trip_predicts_identically(trained, spark, tmp_path):
    _, prepared, model, _, _ = trained
    both = training.round_trip(spark, model, prepared, str(tmp_path / "copy"))
    assert both.count() == prepared.count()
    assert both.where(F.col("prediction_saved") != F.col("prediction_loaded")).count() == 0


def test_occurrence_counts_add_up(trained):
    _, prepared, model, _, _ = trained
    for r in training.evaluate_occurrence(model, prepared).collect():
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["total"]
        assert r["accuracy"] == pytest.approx((r["tn"] + r["tp"]) / r["total"])


def test_model_encoders_equal_the_label_code_table(trained, spark):
    from stationrain.operators.features import label_codes

    _, prepared, model, _, _ = trained
    table = sorted(tuple(r) for r in label_codes(prepared).collect())
    stored = sorted(tuple(r) for r in model.label_codes(spark).collect())
    assert table == stored


def test_station_errors_cover_the_test_rows(trained):
    _, prepared, model, _, _ = trained
    rows = training.station_errors(model, prepared).collect()
    assert sum(r["rows"] for r in rows) == prepared.where("split = 'test'").count()
    for r in rows:
        assert r["rows"] == r["tp"] + r["fp"] + r["fn"] + r["tn"]
        assert r["mae"] <= r["rmse"] + 1e-12


def test_large_forest_is_held_a_group_of_trees_at_a_time(trained, spark, tmp_path, monkeypatch):
    """With room for few nodes, the same number of trees comes in several groups."""
    _, prepared, whole, _, _ = trained
    sizes = []
    fit = RandomForestRegressor.fit

    def measured(self, rows):
        forest = fit(self, rows)
        sizes.append((forest.getNumTrees, forest.totalNumNodes))
        return forest

    monkeypatch.setattr(RandomForestRegressor, "fit", measured)
    settings = ForestSettings(num_trees=30, nodes_at_once=1000)
    model = fit_rain_model(prepared, "17", settings)
    assert sum(trees for trees, _ in sizes) == 30 and len(sizes) > 2
    assert max(nodes for _, nodes in sizes) <= 1200
    save_model(model, str(tmp_path / "model"))
    both = load_model(str(tmp_path / "model"), spark.newSession()).predict(
        model.predict(prepared).select(*prepared.columns, F.col("prediction").alias("before")))
    assert both.where("prediction != before").isEmpty()
    assert sum(r["importance"] for r in model.importance(spark).collect()) == pytest.approx(1.0)
    errors = {r["split"]: r["rmse"] for r in training.evaluate_amount(model, prepared).collect()}
    expected = {r["split"]: r["rmse"] for r in training.evaluate_amount(whole, prepared).collect()}
    assert errors["test"] == pytest.approx(expected["test"], rel=0.05)
