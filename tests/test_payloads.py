"""Payload decoding on invented responses, including broken ones."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from stationrain.schemas import ARCHIVE_PAYLOADS, LIVE_FLAT, LIVE_NESTED
from stationrain.sources.payloads import (decode_archive, decode_live_flat, decode_live_nested,
                                          payload_audit)


def _weather(times, temps, others=None):
    n = len(times)
    others = others if others is not None else [[0.0] * n] * 3
    return json.dumps({"hourly": {"time": times, "temperature_2m": temps,
                                  "pressure_msl": others[0], "wind_speed_10m": others[1],
                                  "precipitation": others[2]}})


def test_archive_statuses_and_rows(spark):
    # Invented responses: good, with a null inside, empty, ragged, truncated, null, no hourly.
    landed = dt.datetime(2025, 1, 1)
    w0, w1 = dt.date(2025, 1, 1), dt.date(2025, 1, 1)
    good = _weather(["2025-01-01T00:00", "2025-01-01T01:00"], [20.0, None])
    rows = [
        (1, "S", "weather", w0, w1, landed, good),
        (2, "S", "weather", w0, w1, landed, _weather([], [])),
        (3, "S", "weather", w0, w1, landed, _weather(["2025-01-01T00:00"], [1.0, 2.0])),
        (4, "S", "weather", w0, w1, landed, good[:40]),
        (5, "S", "weather", w0, w1, landed, None),
        (6, "S", "weather", w0, w1, landed, json.dumps({"latitude": 1.0})),
        (7, "S", "weather", w0, w1, landed + dt.timedelta(hours=1), good),
    ]
    payloads = spark.createDataFrame(rows, ARCHIVE_PAYLOADS)
    decoded, rejects = decode_archive(payloads, "weather")
    got = sorted((r["payload_id"], r["time"], r["temperature_2m"]) for r in decoded.collect())
    assert got == [(1, dt.datetime(2025, 1, 1, 0), 20.0), (1, dt.datetime(2025, 1, 1, 1), None),
                   (7, dt.datetime(2025, 1, 1, 0), 20.0), (7, dt.datetime(2025, 1, 1, 1), None)]
    reasons = {r["payload_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {3: "ragged", 4: "unparseable", 5: "null", 6: "unparseable"}
    audit = {r["payload_id"]: (r["status"], r["hours"], r["repeat"])
             for r in payload_audit(payloads).collect()}
    assert audit[1] == ("ok", 2, False) and audit[7] == ("ok", 2, True)
    assert audit[2] == ("empty", 0, False) and audit[3] == ("ragged", 1, False)
    assert audit[5] == ("null", None, False)


def test_live_decoders_agree_on_equal_readings(spark):
    # Invented live responses carrying the same readings in both provider shapes.
    flat_body = json.dumps({"current": {"time": "2025-01-01T10:00", "temperature_2m": 22.5,
                                        "relative_humidity_2m": 70, "dew_point_2m": 16.0,
                                        "pressure_msl": 1010.0, "wind_speed_10m": 5.0},
                            "daily": {"temperature_2m_max": [30.0], "temperature_2m_min": [15.0]}})
    when = dt.datetime(2025, 1, 1, 10, 5)
    flat = spark.createDataFrame([(1, 9, when, flat_body), (2, 9, when, flat_body[:30]),
                                  (3, 9, when, json.dumps({"current": {}, "daily": {
                                      "temperature_2m_max": []}}))], LIVE_FLAT)
    current = json.dumps({"temperature": {"degrees": 22.5}, "relativeHumidity": 70,
                          "dewPoint": {"degrees": 16.0},
                          "airPressure": {"meanSeaLevelMillibars": 1010.0},
                          "wind": {"speed": {"value": 5.0}}})
    forecast = json.dumps({"forecastDays": [{"maxTemperature": {"degrees": 30.0},
                                             "minTemperature": {"degrees": 15.0}}]})
    nested = spark.createDataFrame([
        (1, 9, when, current, forecast),
        (2, 9, when, json.dumps({"error": {"code": 429}}), forecast),
        (3, 9, when, current, json.dumps({"forecastDays": []})),
        (4, 9, when, current, None)], LIVE_NESTED)
    measures = ["temperature", "humidity", "dew_point", "pressure", "wind", "max_temp", "min_temp"]
    f = {r["obs_id"]: r for r in decode_live_flat(flat).collect()}
    n = {r["obs_id"]: r for r in decode_live_nested(nested).collect()}
    assert [f[1][m] for m in measures] == [n[1][m] for m in measures]
    assert f[1]["ok"] and not f[2]["ok"] and f[2]["temperature"] is None
    assert f[3]["ok"] and f[3]["max_temp"] is None
    assert n[1]["ok"] and not n[2]["ok"] and n[3]["ok"] and n[3]["max_temp"] is None
    assert not n[4]["ok"]


def test_strict_decode_fails_on_a_bad_payload(spark):
    import pytest

    from stationrain.sources.payloads import BadPayloadError

    # An invented truncated response.
    landed, day = dt.datetime(2025, 1, 1), dt.date(2025, 1, 1)
    payloads = spark.createDataFrame([(1, "S", "weather", day, day, landed, '{"hourly":{"time":[')],
                                     ARCHIVE_PAYLOADS)
    with pytest.raises(BadPayloadError):
        decode_archive(payloads, "weather", strict=True)


def test_a_mistyped_value_is_one_missing_value(spark):
    """Made-up bodies: "n/a" stands where a number belongs."""
    live = spark.createDataFrame(
        [(1, 1, '{"current": {"temperature_2m": "n/a", "pressure_msl": 1010.5}, "daily": {}}')],
        "obs_id long, location_id long, body string").withColumn("requested_at", F.current_timestamp())
    row = decode_live_flat(live).first()
    assert (row["temperature"], row["pressure"], row["ok"]) == (None, 1010.5, True)


def test_a_payload_with_an_unreadable_hour_is_set_aside(spark):
    """Made-up bodies: one hour of the second can't be read."""
    landed, day = dt.datetime(2025, 1, 1), dt.date(2025, 1, 1)
    payloads = spark.createDataFrame(
        [(1, "S", "weather", day, day, landed, _weather(["2025-01-01T00:00"], [20.0])),
         (2, "S", "weather", day, day, landed, _weather(["2025-01-01T00:00", "noon"], [20.0, 21.0]))],
        ARCHIVE_PAYLOADS)
    rows, rejects = decode_archive(payloads, "weather")
    assert [r["payload_id"] for r in rows.collect()] == [1]
    assert [(r["payload_id"], r["reason"]) for r in rejects.collect()] == [(2, "unreadable time")]
