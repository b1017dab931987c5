"""Hand-computed edge cases for the column functions and small operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationrain.functions import (month_name, rain_flag, rain_verdict, round_elevation,
                                   round_tenth, season_of, tenths_mean, tenths_sum)
from stationrain.operators.catalog import plan_top_up, station_catalog
from stationrain.operators.merge import keep_first
from stationrain.operators.metrics import (classification_metrics, confusion_counts,
                                           regression_metrics)
from stationrain.operators.quality import drop_incomplete
from stationrain.schemas import STATION_DAYS


def test_round_tenth_ties_to_even(spark):
    df = spark.createDataFrame([(25.25,), (23.25,), (0.35,), (-0.04,), (-0.05,), (None,)], "x double")
    got = [r[0] for r in df.select(round_tenth(F.col("x"))).collect()]
    assert got[:5] == [25.2, 23.2, 0.4, 0.0, 0.0]
    assert str(got[3]) == "0.0" and got[5] is None


def test_elevation_ties_to_even(spark):
    df = spark.createDataFrame([(920.5,), (921.5,), (130.0,)], "x double")
    assert [r[0] for r in df.select(round_elevation(F.col("x"))).collect()] == [920, 922, 130]


def test_exact_mean_and_all_null_day(spark):
    rows = [("a", 25.2), ("a", 25.3), ("b", None), ("b", float("nan")), ("c", 0.1), ("c", 0.2)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["k"]: (r["m"], r["s"]) for r in df.groupBy("k").agg(
        tenths_mean(F.col("x")).alias("m"), tenths_sum(F.col("x")).alias("s")).collect()}
    assert got["a"] == (25.2, 50.5)      # mean 25.25 rounds to even
    assert got["b"] == (None, 0.0)       # no value: mean null, rainfall 0.0
    assert got["c"] == (0.2, 0.3)        # 0.15 -> 0.2, and the sum is exact


def test_mean_does_not_depend_on_partitioning(spark):
    values = [(i % 7, round(0.1 * (i % 13) + 20, 1)) for i in range(2000)]
    df = spark.createDataFrame(values, "k int, x double")
    one = sorted(df.coalesce(1).groupBy("k").agg(tenths_mean(F.col("x")).alias("m")).collect())
    many = sorted(df.repartition(13).groupBy("k").agg(tenths_mean(F.col("x")).alias("m")).collect())
    assert one == many


def test_season_edges_and_month_names(spark):
    months = [2, 3, 5, 6, 9, 10, 11, 12]
    df = spark.createDataFrame([(m,) for m in months], "m int")
    got = [r[0] for r in df.select(season_of(F.col("m"))).collect()]
    assert got == ["Winter", "Summer", "Summer", "Monsoon", "Monsoon", "Post-Monsoon",
                   "Post-Monsoon", "Winter"]
    d = spark.createDataFrame([(dt.date(2024, 2, 1),), (dt.date(2024, 12, 31),)], "d date")
    row = d.select(month_name(F.col("d")).alias("m"), F.dayofyear("d").alias("n")).collect()
    assert row[0]["m"] == "February" and row[1]["n"] == 366


def test_strict_threshold_and_verdict(spark):
    df = spark.createDataFrame([(1.0,), (1.1,), (None,), (0.0,)], "x double")
    got = df.select(rain_flag(F.col("x")).alias("f"), rain_verdict(F.col("x")).alias("v")).collect()
    assert [r["f"] for r in got] == [0, 1, None, 0]
    assert [r["v"] for r in got] == ["Rain Expected", "Rain Expected", "No Rain", "No Rain"]


def test_first_non_null_attribute_per_column(spark):
    rows = [(1, "S", None, "KA"), (2, "S", 12.9, "TN")]
    df = spark.createDataFrame(rows, "sheet_row long, station_name string, latitude double, state string")
    df = df.withColumns({"longitude": F.lit(1.0), "district": F.lit("d"), "elevation": F.lit(2.0),
                         "date_of_record": F.lit(dt.date(2024, 1, 1))})
    row = station_catalog(df).first()
    assert (row["latitude"], row["state"]) == (12.9, "KA")


def test_old_row_wins(spark):
    df = spark.createDataFrame([("S", 0, 9.0), ("S", 1, 1.0), ("S", 2, 5.0)],
                               "station_name string, prio int, rainfall double")
    assert keep_first(df, ["station_name"], ["prio"]).first()["rainfall"] == 9.0


def test_up_to_date_station_gets_no_window(spark):
    valid = spark.createDataFrame(
        [("A", 1.0, 2.0, dt.date(2024, 12, 31)), ("B", 1.0, 2.0, dt.date(2025, 1, 1))],
        "station_name string, latitude double, longitude double, last_date date")
    got = plan_top_up(valid, dt.date(2025, 1, 8)).collect()
    assert [(r["station_name"], r["start_date"], r["end_date"]) for r in got] == [
        ("A", dt.date(2025, 1, 1), dt.date(2025, 1, 1))]


def test_null_in_non_feature_drops_row(spark):
    base = {f.name: None for f in STATION_DAYS.fields}
    full = dict(base, sheet_row=1, date_of_record=dt.date(2024, 1, 1), month="January",
                season="Winter", station_name="S", state="KA", district="D", avg_temp=1.0,
                min_temp=0.0, max_temp=2.0, wind_speed=1.0, air_pressure=1000.0,
                elevation=1.0, latitude=1.0, longitude=1.0, rainfall=0.0)
    no_month = dict(full, sheet_row=2, month=None)
    nan_wind = dict(full, sheet_row=3, wind_speed=float("nan"))
    df = spark.createDataFrame([full, no_month, nan_wind], STATION_DAYS)
    assert [r["sheet_row"] for r in drop_incomplete(df).collect()] == [1]


@pytest.fixture
def small_scored(spark):
    return spark.createDataFrame([("test", 0.0, 0.0), ("test", 0.0, 3.0), ("test", 2.0, 2.0),
                                  ("test", 5.0, 5.0)], "split string, label double, prediction double")


def test_small_confusion_matrix(small_scored):
    row = classification_metrics(confusion_counts(small_scored)).first()
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (1, 1, 0, 2)
    assert row["accuracy"] == 0.75 and row["precision"] == pytest.approx(2 / 3)
    assert row["recall"] == 1.0 and row["f1"] == pytest.approx(0.8)
    assert row["binary_r2"] == pytest.approx(0.0)


def test_amount_metrics(small_scored):
    row = regression_metrics(small_scored).first()
    assert row["mae"] == pytest.approx(0.75) and row["rmse"] == pytest.approx(1.5)
    assert row["r2"] == pytest.approx(1 - 9 / 16.75)


def test_no_predicted_rain_and_constant_labels(spark):
    df = spark.createDataFrame([("t", 2.0, 0.0), ("t", 0.0, 0.0)], "split string, label double, prediction double")
    row = classification_metrics(confusion_counts(df)).first()
    assert (row["precision"], row["recall"], row["f1"]) == (0.0, 0.0, 0.0)
    const = spark.createDataFrame([("t", 1.0, 1.0), ("t", 1.0, 1.0)], "split string, label double, prediction double")
    assert regression_metrics(const).first()["r2"] == 1.0
    off = spark.createDataFrame([("t", 1.0, 2.0), ("t", 1.0, 1.0)], "split string, label double, prediction double")
    assert regression_metrics(off).first()["r2"] == 0.0
    one = spark.createDataFrame([("t", 1.0, 2.0)], "split string, label double, prediction double")
    assert regression_metrics(one).first()["r2"] is None


def test_exact_split_takes_exactly_the_share(spark):
    import hashlib
    import math

    from stationrain.operators.features import holdout_split

    rows = [(i, f"S{i % 13}", dt.date(2024, 1, 1) + dt.timedelta(days=i % 400)) for i in range(2503)]
    df = spark.createDataFrame(rows, "sheet_row long, station_name string, date_of_record date")
    exact = {r["sheet_row"]: r["split"] for r in holdout_split(df, exact=True).collect()}
    assert len(exact) == 2503

    def h(station, day):
        text = f"42|{station}|{day.isoformat()}".encode()
        return int(hashlib.md5(text).hexdigest()[:15], 16)

    ranked = sorted(rows, key=lambda r: (h(r[1], r[2]), r[0]))
    expected = {r[0] for r in ranked[:math.ceil(0.2 * 2503)]}
    assert {k for k, v in exact.items() if v == "test"} == expected
    # The default split uses the same hash with a fixed bound.
    loose = {r["sheet_row"]: r["split"] for r in holdout_split(df).collect()}
    bound = int(0.2 * (1 << 60))
    assert {r[0] for r in rows if h(r[1], r[2]) < bound} == {
        k for k, v in loose.items() if v == "test"}
