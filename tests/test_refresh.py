"""The refreshed training panel, the comparison of models and their contest."""

from __future__ import annotations

import datetime as dt

import pytest

from stationrain import jobs
from stationrain.operators import features, merge
from stationrain.operators.model import BoostingSettings, ForestSettings, fit_rain_model, load_model
from stationrain.plans import refresh, training
from stationrain.plans.enrich import enriched_panel
from stationrain.schemas import KEY
from stationrain.session import workspace
from stationrain.sources.sinks import published_versions
from stationrain.sources.tables import Tables


@pytest.fixture(scope="module")
def lagged(spark, sf001):
    t = Tables(spark, sf001)
    panel = enriched_panel(t.station_days, t.humidity_cache, t.archive_payloads)
    return features.with_rain_lags(training.prepared_split(panel, "17"), t.station_days).checkpoint()


def test_panel_grows_and_keeps_its_rows(spark, sf001, tmp_path):
    # Under a name of its own the panel starts afresh, whatever other tests published.
    (tmp_path / "tables").symlink_to(sf001)
    sf001 = str(tmp_path / "tables")
    early = jobs.refresh_training_panel(spark, sf001, dt.date(2024, 6, 16)).collect()
    versions = published_versions(spark, f"{workspace(spark, sf001, 'training_panel')}/panel")
    again = jobs.refresh_training_panel(spark, sf001, dt.date(2024, 6, 16))
    assert published_versions(spark, f"{workspace(spark, sf001, 'training_panel')}/panel") == versions
    assert sorted(map(str, again.collect())) == sorted(map(str, early))
    later = jobs.refresh_training_panel(spark, sf001, dt.date(2025, 1, 7))
    rows = set(map(str, later.collect()))
    assert set(map(str, early)) < rows
    assert len(rows) == later.select(*KEY).distinct().count() == later.count()
    reports = jobs.run_reports(spark, sf001, "training_panel").count()
    assert reports == 3


def test_comparison_uses_the_same_rows_and_saves_the_best(spark, lagged, tmp_path):
    small = {"boosted_lagged": ("19", BoostingSettings(rounds=5)), "forest": ("17", ForestSettings(num_trees=5)),
             "boosted": ("17", BoostingSettings(rounds=5))}
    report = training.compare(lagged, str(tmp_path / "best"), small).collect()
    assert {(r.model, r.split) for r in report} == {(m, s) for m in small for s in ("train", "test")}
    for split in ("train", "test"):
        assert {r.rows for r in report if r.split == split} == {lagged.where(f"split = '{split}'").count()}
    best = min((r for r in report if r.split == "test"), key=lambda r: (r.rmse, r.model))
    assert {r.model for r in report if r.best} == {best.model}
    saved = training.evaluate_amount(load_model(str(tmp_path / "best"), spark), lagged).where("split = 'test'").first()
    assert saved.rmse == best.rmse
    assert all(r.rmse >= r.mae > 0 for r in report)


def test_the_better_model_is_published(spark, lagged, tmp_path):
    good = fit_rain_model(lagged, "17", ForestSettings(num_trees=10))
    poor = fit_rain_model(lagged.where("season = 'Winter'"), "17", ForestSettings(num_trees=1, max_depth=1))
    root = str(tmp_path / "published")
    report = {r.model: r for r in refresh.contest(good, poor, lagged, root).collect()}
    # Only rows whose labels both models know are judged.
    assert report["current"].test_rows == report["new"].test_rows < lagged.where("split = 'test'").count()
    assert report["current"].published == (report["new"].rmse > report["current"].rmse)
    report = {r.model: r for r in refresh.contest(poor, good, lagged, root).collect()}
    assert report["new"].published and not report["current"].published
    assert load_model(root, spark).extra["num_trees"] == 10
    nothing = {r.model: r for r in refresh.contest(good, good, lagged.limit(0), root).collect()}
    assert (nothing["new"].test_rows, nothing["new"].rmse, nothing["new"].published) == (0, None, True)


def test_humidity_comes_from_the_first_source(spark):
    """A made-up day in each source; a null in the first one stays."""
    day, hour = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 3)
    panel = spark.createDataFrame([("a", day), ("b", day)], "station_name string, date_of_record date")
    cache = spark.createDataFrame([(day, "a", None, 3.0, hour)], "date_of_record date, station_name string, "
                                  "humidity double, dew_point double, cached_at timestamp_ntz")
    hourly = spark.createDataFrame(
        [(k, s, hour, 40.05001, 1.0, hour) for k, s in enumerate("ab")], "reading_id long, station_name string, "
        "time timestamp_ntz, relative_humidity_2m double, dew_point_2m double, fetched_at timestamp_ntz")
    payloads = spark.createDataFrame([], "payload_id long, station_name string, kind string, window_start date, "
                                     "window_end date, landed_at timestamp_ntz, body string")
    daily, _ = refresh.humidity_by_day(panel, cache, payloads, hourly)
    rows = merge.join_humidity(panel, daily).orderBy("station_name").collect()
    assert [(r.humidity, r.dew_point) for r in rows] == [(None, 3.0), (40.1, 1.0)]
