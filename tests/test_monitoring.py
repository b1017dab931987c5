"""Lag features, live errors and the backtest on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from stationrain.operators.features import prepare_rows, rain_lags


def test_rain_lags_skip_missing_days_and_repeats(spark):
    day = dt.date(2024, 3, 1)
    rain = [(1, 0, 4.0), (2, 1, float("nan")), (3, 2, 2.0), (4, 2, 99.0), (5, 4, 1.0), (6, 12, 0.0)]
    rows = [(k, "A", day + dt.timedelta(days=d), r) for k, d, r in rain] + [(7, "B", day, 5.0)]
    panel = spark.createDataFrame(rows, "sheet_row long, station_name string, date_of_record date, rainfall double")
    found = {r["sheet_row"]: (r["rain_yesterday"], r["rain_mean_7"]) for r in rain_lags(panel).collect()}
    assert found == {1: (None, None), 2: (4.0, 4.0), 3: (None, 4.0), 4: (None, 4.0), 5: (None, 3.0),
                     6: (None, None), 7: (None, None)}
