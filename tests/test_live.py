"""Current forecasts per place and day, and the model that learns from single hours."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationrain.operators.catalog import station_catalog
from stationrain.operators.model import ForestSettings, fit_rain_model, load_model
from stationrain.plans import live_model, training
from stationrain.plans.enrich import enriched_panel
from stationrain.sources.payloads import decode_live_flat
from stationrain.sources.tables import Tables, read_daily
from stationrain.streaming import forecasts


@pytest.fixture(scope="module")
def model(spark, sf001):
    t = Tables(spark, sf001)
    panel = enriched_panel(t.station_days, t.humidity_cache, t.archive_payloads)
    return fit_rain_model(training.prepared_split(panel, "17"), "17", ForestSettings(num_trees=5, max_depth=5))


def _run(spark, folder, model, locations, out, per_batch):
    query = forecasts.publish_forecasts(spark, str(folder), model, locations, f"{out}/table", f"{out}/quarantine",
                                        files_per_batch=per_batch)
    query.awaitTermination()
    return query.exception()


def test_unknown_labels_hold_up_no_other_place(spark, sf001, model):
    """One place gets an invented district that the model never saw."""
    t = Tables(spark, sf001)
    decoded = decode_live_flat(t.live_flat).withColumn("provider", F.lit("flat"))
    before, aside = forecasts.score_requests(decoded, model, t.locations)
    place = before.groupBy("location_id").count().orderBy("location_id").first()
    moved = F.when(F.col("location_id") == place["location_id"], "Nowhere").otherwise(F.col("district"))
    scored, more = forecasts.score_requests(decoded, model, t.locations.withColumn("district", moved))
    assert sorted(scored.collect()) == sorted(before.where(F.col("location_id") != place["location_id"]).collect())
    assert more.where("reason = 'unknown district'").count() == place["count"] == more.count() - aside.count()


def test_ties_and_late_requests(spark):
    day = dt.datetime(2024, 5, 1)
    rows = [(1, "nested", 9, 8, 5.0, 2), (1, "flat", 3, 8, 1.0, 1), (1, "flat", 4, 8, 2.0, 1), (1, "flat", 5, 7, 3.0, 1),
            (2, "nested", 1, 9, 4.0, 1), (2, "flat", 2, 8, 0.0, 3)]
    frame = spark.createDataFrame(
        [(place, day.date(), provider, obs, day.replace(hour=hour), amount, "-", n)
         for place, provider, obs, hour, amount, n in rows], forecasts.FORECASTS)
    found = {r["location_id"]: (r["provider"], r["obs_id"], r["prediction"], r["requests"])
             for r in forecasts.latest_forecasts(frame).collect()}
    assert found == {1: ("flat", 4, 2.0, 5), 2: ("nested", 1, 4.0, 4)}


def test_hours_become_learning_rows(spark):
    """Made-up readings: a repeat, an hour without wind, a day without precipitation, an incomplete station."""
    at = dt.datetime(2024, 7, 1)
    full = (20.04, 1000.0, 5.0, 80.0, 15.0)
    readings = [("A", at.replace(hour=1), 1, full, None), ("A", at.replace(hour=1), 2, (21.0, *full[1:]), None),
                ("A", at.replace(hour=2), 1, (30.0, 1000.0, float("nan"), 80.0, 15.0), 2.5),
                ("A", at.replace(day=2), 1, full, float("nan")), ("B", at, 1, full, 1.0), ("C", at, 1, full, 1.0)]
    hourly = spark.createDataFrame(
        [(k, s, time, at.replace(month=7 + f), *values, rain) for k, (s, time, f, values, rain) in enumerate(readings)],
        "reading_id long, station_name string, time timestamp_ntz, fetched_at timestamp_ntz, temperature_2m double, "
        "pressure_msl double, wind_speed_10m double, relative_humidity_2m double, dew_point_2m double, precipitation double")
    catalog = spark.createDataFrame([("A", 1.0, 2.0, "S", "D", 3.0), ("B", 1.0, 2.0, "S", None, 3.0)],
                                    "station_name string, latitude double, longitude double, state string, "
                                    "district string, elevation double")
    row, = live_model.hourly_rows(hourly, catalog).collect()
    assert (row["station_name"], row["hour"], row["avg_temp"], row["min_temp"], row["max_temp"], row["temp_range"],
            row["label"], row["season"]) == ("A", 1, 21.0, 21.0, 30.0, 9.0, 2.5, "Monsoon")


def test_hourly_model_is_compared_on_the_same_rows(spark, sf001, model, tmp_path):
    t = Tables(spark, sf001)
    rows = live_model.hourly_rows(t.hourly_readings, station_catalog(read_daily(spark, t.path("station_days"))))
    report = live_model.train_on_hours(model, rows, str(tmp_path), ForestSettings(num_trees=5, max_depth=5)).collect()
    counts = {name: {r["hour"]: r["rows"] for r in report if r["model"] == name} for name in ("current", "live")}
    assert counts["current"] == counts["live"] and len(counts["live"]) > 1
    assert rows.groupBy("station_name", "date_of_record").agg(F.count_distinct("split").alias("n")).where("n > 1").isEmpty()
    assert load_model(str(tmp_path), spark).features == model.features
