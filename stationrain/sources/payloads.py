"""Decoding of raw provider responses stored as JSON text.

Archive responses hold parallel arrays under ``hourly``; each position is one
local hour.  A body is parsed once with ``from_json``; text that is not a
JSON object lands in a corrupt-record field, which separates "does not
parse" from "parses with missing values".
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationrain.functions.calendar import local_date
from stationrain.schemas import (ARCHIVE_VARIABLES, LIVE_FLAT_BODY, LIVE_NESTED_CURRENT_BODY,
                                 LIVE_NESTED_FORECAST_BODY, archive_body_schema)

_CORRUPT = {"columnNameOfCorruptRecord": "_corrupt_record"}

# Status of an archive payload; only "ok" and "empty" payloads are usable.
OK, EMPTY, NULL_BODY, UNPARSEABLE, RAGGED = "ok", "empty", "null", "unparseable", "ragged"
# Why an otherwise good payload is set aside when it is decoded.
UNREADABLE_TIME = "unreadable time"


def _as_text(schema: T.StructType) -> T.StructType:
    """The schema with numbers read as text, so that a value of another type is
    one missing value and not a broken body."""
    return T.StructType.fromJson(json.loads(schema.json().replace('"double"', '"string"')))


def _with_json(df: DataFrame, body: str, schema: T.StructType, name: str) -> DataFrame:
    """Add the parsed body.  Exploding a single element keeps later filters from
    being pushed below the parse, which would repeat it for each."""
    return df.select("*", F.explode(F.array(F.from_json(body, _as_text(schema), _CORRUPT))).alias(name))


def _parses(body: str, name: str) -> Column:
    """Whether the text parsed as a JSON object."""
    j = F.col(name)
    return F.col(body).isNotNull() & j.isNotNull() & j["_corrupt_record"].isNull()


def classify_archive(payloads: DataFrame, kind: str) -> DataFrame:
    """Payloads of one kind with their parsed arrays, ``status`` and ``hours``.

    Status: ``null`` body; ``unparseable`` text or no ``hourly.time`` array;
    ``ragged`` when the arrays of the kind differ in length; ``empty`` when
    all are empty; otherwise ``ok``.
    """
    variables = ARCHIVE_VARIABLES[kind]
    j, parses = F.col("_json"), _parses("body", "_json")
    parsed = _with_json(payloads.where(F.col("kind") == kind), "body", archive_body_schema(kind), "_json")
    base = parsed.select(
        *[c for c in payloads.columns if c != "body"],
        F.col("body").isNull().alias("_null_body"),
        parses.alias("_parses"),
        j["hourly"]["time"].alias("time"),
        *[j["hourly"][v].alias(v) for v in variables])
    n = F.size("time")
    same = F.lit(True)
    for v in variables:
        same = same & F.col(v).isNotNull() & (F.size(v) == n)
    status = (F.when(F.col("_null_body"), NULL_BODY)
              .when(~F.col("_parses") | F.col("time").isNull(), UNPARSEABLE)
              .when(~same, RAGGED)
              .when(n == 0, EMPTY)
              .otherwise(OK))
    return base.withColumn("status", status).withColumn(
        "hours", F.when(F.col("status").isin(OK, EMPTY, RAGGED), n.cast("int"))
    ).drop("_null_body", "_parses")


class BadPayloadError(ValueError):
    """Raised by a strict decode when a payload is null, broken or ragged."""


def decode_archive(payloads: DataFrame, kind: str,
                   strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """One row per delivered hourly reading of the good payloads of ``kind``,
    and the payloads set aside with their reason.

    Rows: ``payload_id, station_name, landed_at, place`` (in the arrays, from 0),
    ``time`` and the kind's variables.  A payload landed twice gives its rows under each payload_id.
    One with an hour that can't be read is set aside whole: its values can't all
    be placed.  With ``strict=True`` a bad payload fails the decode instead (this runs a
    small job that looks for one).
    """
    variables = ARCHIVE_VARIABLES[kind]
    readable = F.forall("time", lambda t: t.try_cast("timestamp_ntz").isNotNull())
    classified = classify_archive(payloads, kind)
    classified = classified.withColumn("status", F.when(
        (F.col("status") == OK) & ~readable, UNREADABLE_TIME).otherwise(F.col("status")))
    rows = (classified.where(F.col("status") == OK)
            .withColumn("place", F.sequence(F.lit(0), F.size("time") - 1))
            .select("payload_id", "station_name", "landed_at",
                    F.inline(F.arrays_zip(F.col("place"), F.col("time"), *[F.col(v) for v in variables])))
            .withColumns({"time": F.col("time").try_cast("timestamp_ntz"),
                          **{v: F.col(v).try_cast("double") for v in variables}}))
    rejects = (classified.where(~F.col("status").isin(OK, EMPTY))
               .select("payload_id", "station_name", "kind", F.col("status").alias("reason")))
    if strict:
        bad = rejects.limit(1).collect()
        if bad:
            raise BadPayloadError(f"payload {bad[0]['payload_id']} is {bad[0]['reason']}")
    return rows, rejects


def decode_hourly(payloads: DataFrame, kind: str) -> DataFrame:
    """Decoded rows only, in the layout of the hourly archive table."""
    rows, _ = decode_archive(payloads, kind)
    return rows.select("payload_id", "station_name", "time", *ARCHIVE_VARIABLES[kind])


def payload_audit(payloads: DataFrame) -> DataFrame:
    """Status of every landed payload and whether it repeats an earlier landing.

    A payload repeats when one landed earlier (by ``landed_at``, then
    ``payload_id``) for the same station, kind, window and identical body.
    The first landing per group is an aggregation (combined map-side, so a
    file landed very many times costs one row per map task) joined back to
    the payloads; bodies are compared by SHA-256 digest.
    """
    parts = [classify_archive(payloads, kind).select("payload_id", "status", "hours")
             for kind in ARCHIVE_VARIABLES]
    status = parts[0].unionByName(parts[1])
    # Other kinds are listed too, as unparseable: there is no schema for them.
    known = F.coalesce(F.col("kind").isin(list(ARCHIVE_VARIABLES)), F.lit(False))
    group = ["station_name", "kind", "window_start", "window_end", "_digest"]
    keyed = payloads.select("payload_id", "station_name", "kind", "window_start", "window_end",
                            "landed_at", F.sha2("body", 256).alias("_digest"))
    firsts = keyed.where(F.col("_digest").isNotNull()).groupBy(*group).agg(
        F.min(F.struct("landed_at", "payload_id")).alias("_first"))
    repeats = keyed.join(firsts, group, "left").select(
        "payload_id", "station_name", "kind",
        F.coalesce(F.struct("landed_at", "payload_id") != F.col("_first"),
                   F.lit(False)).alias("repeat"))
    others = payloads.where(~known).select(
        "payload_id",
        F.when(F.col("body").isNull(), NULL_BODY).otherwise(UNPARSEABLE).alias("status"),
        F.lit(None).cast("int").alias("hours"))
    return (repeats.join(status.unionByName(others), "payload_id")
            .select("payload_id", "station_name", "kind", "status", "hours", "repeat"))


def decode_live_flat(live: DataFrame) -> DataFrame:
    """Seven measures per request of the first live provider.

    Current temperature, humidity, dew point, pressure and wind come from
    ``current``; max and min temperature from element 0 of the ``daily``
    arrays (null when empty).  ``ok`` is false when the body does not parse.
    """
    j, parses = F.col("_json"), _parses("body", "_json")
    cur, daily = j["current"], j["daily"]

    def when_ok(c: Column) -> Column:
        return F.when(parses, c.try_cast("double"))

    return _with_json(live, "body", LIVE_FLAT_BODY, "_json").select(
        "obs_id", "location_id", "requested_at",
        F.when(parses, cur["time"].try_cast("timestamp_ntz")).alias("observed_at"),
        when_ok(cur["temperature_2m"]).alias("temperature"),
        when_ok(cur["relative_humidity_2m"]).alias("humidity"),
        when_ok(cur["dew_point_2m"]).alias("dew_point"),
        when_ok(cur["pressure_msl"]).alias("pressure"),
        when_ok(cur["wind_speed_10m"]).alias("wind"),
        when_ok(F.get(daily["temperature_2m_max"], 0)).alias("max_temp"),
        when_ok(F.get(daily["temperature_2m_min"], 0)).alias("min_temp"),
        parses.alias("ok"))


def decode_live_nested(live: DataFrame) -> DataFrame:
    """Seven measures per request of the second live provider, from its
    conditions response and its day-forecast response.

    ``ok`` is true when both bodies are present and parse and the conditions
    response carries no ``error`` member.
    """
    parsed = _with_json(_with_json(live, "current_body", LIVE_NESTED_CURRENT_BODY, "_current"),
                        "forecast_body", LIVE_NESTED_FORECAST_BODY, "_forecast")
    c, c_ok = F.col("_current"), _parses("current_body", "_current")
    f, f_ok = F.col("_forecast"), _parses("forecast_body", "_forecast")
    day0 = F.get(f["forecastDays"], 0)

    def cur(value: Column) -> Column:
        return F.when(c_ok, value.try_cast("double"))

    return parsed.select(
        "obs_id", "location_id", "requested_at",
        cur(c["temperature"]["degrees"]).alias("temperature"),
        cur(c["relativeHumidity"]).alias("humidity"),
        cur(c["dewPoint"]["degrees"]).alias("dew_point"),
        cur(c["airPressure"]["meanSeaLevelMillibars"]).alias("pressure"),
        cur(c["wind"]["speed"]["value"]).alias("wind"),
        F.when(f_ok, day0["maxTemperature"]["degrees"].try_cast("double")).alias("max_temp"),
        F.when(f_ok, day0["minTemperature"]["degrees"].try_cast("double")).alias("min_temp"),
        (c_ok & f_ok & c["error"].isNull()).alias("ok"))


def archive_day(payload_rows: DataFrame) -> DataFrame:
    """Add the local calendar day of each decoded reading."""
    return payload_rows.withColumn("date_of_record", local_date(F.col("time")))


# Reference SQL (DuckDB).  JSON functions run only on text that is valid JSON.
def _json(body: str, expr: str) -> str:
    return f"CASE WHEN {body} IS NOT NULL AND json_valid({body}) THEN {expr} END"


def _archive_shape_sql(kind: str) -> tuple[str, str]:
    """(parses, same-length) conditions for archive bodies of ``kind``."""
    parses = (f"coalesce({_json('body', "json_type(body, '$.hourly')")} = 'OBJECT' AND "
              f"{_json('body', "json_type(body, '$.hourly.time')")} = 'ARRAY', false)")
    same = " AND ".join(
        f"coalesce({_json('body', f"json_array_length(body, '$.hourly.{v}')")} = "
        f"{_json('body', "json_array_length(body, '$.hourly.time')")}, false)"
        for v in ARCHIVE_VARIABLES[kind])
    return parses, same


def archive_rows_sql(kind: str) -> str:
    """Decoded readings of the good payloads of ``kind`` with landed_at."""
    parses, same = _archive_shape_sql(kind)
    unnests = ", ".join(
        f"unnest(CAST(json_extract(body, '$.hourly.{v}') AS DOUBLE[])) AS {v}"
        for v in ARCHIVE_VARIABLES[kind])
    return f"""
    SELECT payload_id, station_name, landed_at, place, strptime(t, '%Y-%m-%dT%H:%M') AS time,
           {', '.join(ARCHIVE_VARIABLES[kind])}
    FROM (SELECT payload_id, station_name, landed_at,
                 unnest(range(json_array_length(body, '$.hourly.time')::BIGINT)) AS place,
                 unnest(CAST(json_extract(body, '$.hourly.time') AS VARCHAR[])) AS t, {unnests}
          FROM (SELECT * FROM archive_payloads
                WHERE kind = '{kind}' AND body IS NOT NULL AND json_valid(body)) p
          WHERE {parses} AND {same})
    """


DECODE_ARCHIVE_WEATHER_SQL = f"""
SELECT payload_id, station_name, time, temperature_2m, pressure_msl, wind_speed_10m, precipitation
FROM ({archive_rows_sql('weather')})
"""

DECODE_ARCHIVE_HUMIDITY_SQL = f"""
SELECT payload_id, station_name, time, relative_humidity_2m, dew_point_2m
FROM ({archive_rows_sql('humidity')})
"""


def _status_sql() -> str:
    w_parses, w_same = _archive_shape_sql("weather")
    h_parses, h_same = _archive_shape_sql("humidity")
    n = _json("body", "json_array_length(body, '$.hourly.time')")
    return f"""CASE WHEN body IS NULL THEN 'null'
         WHEN NOT json_valid(body) THEN 'unparseable'
         WHEN kind = 'weather' AND NOT {w_parses} THEN 'unparseable'
         WHEN kind = 'humidity' AND NOT {h_parses} THEN 'unparseable'
         WHEN kind = 'weather' AND NOT ({w_same}) THEN 'ragged'
         WHEN kind = 'humidity' AND NOT ({h_same}) THEN 'ragged'
         WHEN {n} = 0 THEN 'empty' ELSE 'ok' END"""


PAYLOAD_AUDIT_SQL = f"""
WITH s AS (
  SELECT payload_id, station_name, kind, {_status_sql()} AS status,
         {_json('body', "json_array_length(body, '$.hourly.time')")} AS n,
         body IS NOT NULL AND row_number() OVER (
           PARTITION BY station_name, kind, window_start, window_end, body
           ORDER BY landed_at, payload_id) > 1 AS repeat
  FROM archive_payloads)
SELECT payload_id, station_name, kind, status,
       CASE WHEN status IN ('ok', 'ragged', 'empty') THEN CAST(n AS INTEGER) END AS hours, repeat
FROM s
"""


def _dbl(body: str, path: str) -> str:
    return f"CAST(json_extract({body}, '{path}') AS DOUBLE)"


DECODE_LIVE_FLAT_SQL = f"""
WITH l AS (SELECT *, coalesce(body IS NOT NULL AND json_valid(body)
                              AND {_json('body', 'json_type(body)')} = 'OBJECT', false) AS ok
           FROM live_flat)
SELECT obs_id, location_id, requested_at,
       CASE WHEN ok THEN strptime(json_extract_string(body, '$.current.time'), '%Y-%m-%dT%H:%M') END
         AS observed_at,
       CASE WHEN ok THEN {_dbl('body', '$.current.temperature_2m')} END AS temperature,
       CASE WHEN ok THEN {_dbl('body', '$.current.relative_humidity_2m')} END AS humidity,
       CASE WHEN ok THEN {_dbl('body', '$.current.dew_point_2m')} END AS dew_point,
       CASE WHEN ok THEN {_dbl('body', '$.current.pressure_msl')} END AS pressure,
       CASE WHEN ok THEN {_dbl('body', '$.current.wind_speed_10m')} END AS wind,
       CASE WHEN ok THEN {_dbl('body', '$.daily.temperature_2m_max[0]')} END AS max_temp,
       CASE WHEN ok THEN {_dbl('body', '$.daily.temperature_2m_min[0]')} END AS min_temp,
       ok
FROM l
"""

DECODE_LIVE_NESTED_SQL = f"""
WITH l AS (
  SELECT *,
         coalesce(current_body IS NOT NULL AND json_valid(current_body)
                  AND {_json('current_body', 'json_type(current_body)')} = 'OBJECT', false) AS c_ok,
         coalesce(forecast_body IS NOT NULL AND json_valid(forecast_body)
                  AND {_json('forecast_body', 'json_type(forecast_body)')} = 'OBJECT', false) AS f_ok
  FROM live_nested)
SELECT obs_id, location_id, requested_at,
       CASE WHEN c_ok THEN {_dbl('current_body', '$.temperature.degrees')} END AS temperature,
       CASE WHEN c_ok THEN {_dbl('current_body', '$.relativeHumidity')} END AS humidity,
       CASE WHEN c_ok THEN {_dbl('current_body', '$.dewPoint.degrees')} END AS dew_point,
       CASE WHEN c_ok THEN {_dbl('current_body', '$.airPressure.meanSeaLevelMillibars')} END AS pressure,
       CASE WHEN c_ok THEN {_dbl('current_body', '$.wind.speed.value')} END AS wind,
       CASE WHEN f_ok THEN {_dbl('forecast_body', '$.forecastDays[0].maxTemperature.degrees')} END AS max_temp,
       CASE WHEN f_ok THEN {_dbl('forecast_body', '$.forecastDays[0].minTemperature.degrees')} END AS min_temp,
       c_ok AND f_ok AND {_json('current_body', "json_extract(current_body, '$.error')")} IS NULL AS ok
FROM l
"""
