"""Repaired history, the updated hourly archive and the choice of a rain cut-off."""

from __future__ import annotations

import datetime as dt
import json
import random

from stationrain import jobs
from stationrain.operators.features import WITHOUT
from stationrain.operators.model import ForestSettings
from stationrain.plans import archive, repair, training
from stationrain.schemas import ALLOWLIST, ARCHIVE_PAYLOADS, HOURLY_READINGS, STATION_DAYS
from stationrain.sources.sinks import published_versions, read_published


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def test_only_missing_days_and_values_change(spark, tmp_path):
    day = lambda d: dt.date(2024, 7, d)
    full = {"month": "July", "season": "Monsoon", "state": "Kerala", "district": "Idukki", "avg_temp": 20.0,
            "min_temp": 18.0, "max_temp": 22.0, "wind_speed": 3.0, "air_pressure": 1000.0, "elevation": 920.5,
            "latitude": 9.8, "longitude": 77.0, "rainfall": 4.0}
    panel = _rows(spark, STATION_DAYS, [
        {"sheet_row": 1, "station_name": "A", "date_of_record": day(1), **full},
        {"sheet_row": 2, "station_name": "A", "date_of_record": day(2), **full, "rainfall": None, "avg_temp": float("nan")},
        {"sheet_row": 3, "station_name": "A", "date_of_record": day(3), **full, "rainfall": None, "elevation": None},
        {"sheet_row": 4, "station_name": "A", "date_of_record": day(7), **full},
        {"sheet_row": 5, "station_name": "A", "date_of_record": day(7), **full, "rainfall": 9.0},
        {"sheet_row": 6, "station_name": "B", "date_of_record": day(1), **full},
        {"sheet_row": 7, "station_name": "B", "date_of_record": day(3), **full}])
    # Day 3 and day 5 have no precipitation reading; day 8 lies after the history; B isn't allowed.
    hours = [("A", 2, 1.25), ("A", 3, None), ("A", 4, 0.0), ("A", 5, None), ("A", 7, 50.0), ("A", 8, 1.0), ("B", 2, 1.0)]
    hourly = _rows(spark, HOURLY_READINGS, [
        {"reading_id": k, "station_name": s, "time": dt.datetime(2024, 7, d, 5), "fetched_at": dt.datetime(2024, 8, 1),
         "temperature_2m": 25.0, "precipitation": p} for k, (s, d, p) in enumerate(hours)])
    labels = [_rows(spark, ALLOWLIST, [{"original": name}]) for name in ("A", "Kerala")]
    path = f"{tmp_path}/panel"
    assert repair.repair_panel(panel, hourly, *labels, path) == {"days_added": 1, "rows_completed": 2}
    found = {(r["station_name"], r["date_of_record"].day): r for r in read_published(
        spark, path).collect()}
    assert {k: r["repair"] for k, r in found.items()} == {
        ("A", 1): "kept", ("A", 2): "completed", ("A", 3): "completed", ("A", 4): "added", ("A", 7): "kept",
        ("B", 1): "kept", ("B", 3): "kept"}
    assert (found["A", 2]["rainfall"], found["A", 2]["avg_temp"], found["A", 2]["min_temp"]) == (1.2, 25.0, 18.0)
    assert (found["A", 3]["rainfall"], found["A", 3]["elevation"]) == (None, 920.5)
    assert (found["A", 4]["rainfall"], found["A", 4]["elevation"], found["A", 4]["wind_speed"]) == (0.0, 920.0, None)
    assert found["A", 7]["rainfall"] == 4.0
    again = repair.repair_panel(panel.limit(0), hourly, *labels, path)
    assert again == {"days_added": 0, "rows_completed": 0} and len(published_versions(spark, path)) == 2


def test_latest_delivery_of_each_kind_wins(spark):
    hour, early, late = dt.datetime(2024, 7, 1, 5), dt.datetime(2024, 8, 1), dt.datetime(2024, 8, 2)
    hourly = _rows(spark, HOURLY_READINGS, [
        {"reading_id": 1, "station_name": "A", "time": hour, "fetched_at": early, "temperature_2m": 1.0, "dew_point_2m": 1.0},
        {"reading_id": 2, "station_name": "A", "time": hour, "fetched_at": late, "temperature_2m": 2.0, "dew_point_2m": 2.0}])

    def payload(number, landed, kind, times, **values):
        names = {"weather": ["temperature_2m", "pressure_msl", "wind_speed_10m", "precipitation"],
                 "humidity": ["relative_humidity_2m", "dew_point_2m"]}[kind]
        body = {"hourly": {"time": times, **{n: values.get(n, [None] * len(times)) for n in names}}}
        return {"payload_id": number, "station_name": "A", "kind": kind, "landed_at": landed, "body": json.dumps(body)}

    # Made up for the test; the last one is broken on purpose.
    at = "2024-07-01T05:00"
    payloads = _rows(spark, ARCHIVE_PAYLOADS, [
        payload(8, late, "weather", [at, at], temperature_2m=[3.0, None], precipitation=[0.5, 0.123]),
        payload(7, late, "weather", [at], temperature_2m=[4.0]),
        payload(9, early, "humidity", [at, "2024-07-01T06:00"], dew_point_2m=[5.0, 6.0]),
        {"payload_id": 10, "station_name": "A", "kind": "weather", "landed_at": late, "body": "{broken"}])
    rows, rejects = archive.updated_archive(hourly, payloads)
    five, six = rows.orderBy("time").collect()
    # Equal times: the payload, the larger id, the later place; its null stays null.
    assert (five["temperature_2m"], five["precipitation"], five["weather_at"]) == (None, 0.123, late)
    assert (five["dew_point_2m"], five["humidity_at"]) == (2.0, late)
    assert (six["dew_point_2m"], six["humidity_at"], six["precipitation"], six["weather_at"]) == (6.0, early, None, None)
    assert [tuple(r) for r in rejects.select("payload_id", "reason").collect()] == [(10, "unparseable")]


def test_best_cutoff_equals_trying_all(spark):
    rng = random.Random(6)
    for size in (0, 1, 5, 400):
        rows = [(rng.choice(["train", "train", "test"]), rng.choice([0.0, 0.5, 1.0, 3.0, 9.0]), 0.0) for _ in range(size)]
        rows = [(s, label, round(max(0.0, label + rng.gauss(0, 2)), 1)) for s, label, _ in rows]

        def f1(cutoff):
            train = [(label > 1, p > cutoff) for s, label, p in rows if s == "train"]
            hits, named = sum(a and b for a, b in train), sum(a + b for a, b in train)
            return 2 * hits / named if named else 0.0

        expected = max({0.0, 1.0, *(p for s, _, p in rows if s == "train")}, key=lambda c: (f1(c), c))
        scored = spark.createDataFrame(rows, "split string, label double, prediction double")
        assert training.best_cutoff(scored.repartition(4)) == expected


def test_cutoffs_and_variables_are_judged_on_the_same_rows(spark, sf001):
    report = jobs.choose_rain_cutoff(spark, sf001).collect()
    assert len(report) == 6
    for split in ("train", "test"):
        rows = {r["name"]: r for r in report if r["split"] == split}
        assert len({(r["tp"] + r["fn"], r["tn"] + r["fp"]) for r in rows.values()}) == 1
        assert rows["live"]["cutoff"] == 0.0 and rows["evaluation"]["cutoff"] == 1.0
        if split == "train":
            assert rows["chosen"]["f1"] == max(r["f1"] for r in rows.values())
    usual = {r["split"]: r for r in jobs.evaluate_rain_occurrence(spark, sf001).collect()}
    assert all(r["tp"] == usual[r["split"]]["tp"] for r in report if r["name"] == "evaluation")
    values = training.value_of_variables(jobs._prepared(spark, sf001, "17"), ForestSettings(num_trees=5)).collect()
    assert {r["left_out"] for r in values} == {"none", *WITHOUT}
    assert len({r["test_rows"] for r in values}) == 1
    assert {r["r2_loss"] for r in values if r["left_out"] == "none"} == {0.0}
