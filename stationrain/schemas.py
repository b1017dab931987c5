"""Declared schemas and column lists of the tables the package reads and writes."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

# Daily panel columns in published order.
PANEL_COLUMNS = [
    "date_of_record", "month", "season", "station_name", "state", "district",
    "avg_temp", "min_temp", "max_temp", "wind_speed", "air_pressure",
    "elevation", "latitude", "longitude", "rainfall",
]
ENRICHED_COLUMNS = PANEL_COLUMNS + ["humidity", "dew_point"]
PANEL_MEASURES = ["avg_temp", "min_temp", "max_temp", "wind_speed", "air_pressure", "rainfall"]
STATION_ATTRIBUTES = ["latitude", "longitude", "state", "district", "elevation"]
KEY = ["station_name", "date_of_record"]

_D = T.DoubleType()
_S = T.StringType()


def _fields(spec):
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


STATION_DAYS = _fields([
    ("sheet_row", T.LongType()), ("date_of_record", T.DateType()), ("month", _S),
    ("season", _S), ("station_name", _S), ("state", _S), ("district", _S),
    ("avg_temp", _D), ("min_temp", _D), ("max_temp", _D), ("wind_speed", _D),
    ("air_pressure", _D), ("elevation", _D), ("latitude", _D), ("longitude", _D),
    ("rainfall", _D),
])

# The panel as a backfill writes it: 15 columns, elevation rounded to an integer.
DAILY_PANEL = _fields([
    ("date_of_record", T.DateType()), ("month", _S), ("season", _S),
    ("station_name", _S), ("state", _S), ("district", _S),
    ("avg_temp", _D), ("min_temp", _D), ("max_temp", _D), ("wind_speed", _D),
    ("air_pressure", _D), ("elevation", T.IntegerType()), ("latitude", _D),
    ("longitude", _D), ("rainfall", _D),
])

# The panel as the legacy sheet and the top-up keep it: elevation as a double.
PANEL_DOUBLE_ELEVATION = T.StructType([
    T.StructField(f.name, T.DoubleType() if f.name == "elevation" else f.dataType, True)
    for f in DAILY_PANEL.fields])

HOURLY_READINGS = _fields([
    ("reading_id", T.LongType()), ("station_name", _S), ("time", T.TimestampNTZType()),
    ("temperature_2m", _D), ("pressure_msl", _D), ("wind_speed_10m", _D),
    ("precipitation", _D), ("relative_humidity_2m", _D), ("dew_point_2m", _D),
    ("fetched_at", T.TimestampNTZType()),
])

HUMIDITY_CACHE = _fields([
    ("date_of_record", T.DateType()), ("station_name", _S), ("humidity", _D),
    ("dew_point", _D), ("cached_at", T.TimestampNTZType()),
])

ARCHIVE_PAYLOADS = _fields([
    ("payload_id", T.LongType()), ("station_name", _S), ("kind", _S),
    ("window_start", T.DateType()), ("window_end", T.DateType()),
    ("landed_at", T.TimestampNTZType()), ("body", _S),
])

ALLOWLIST = _fields([("original", _S), ("code", T.IntegerType())])

LOCATIONS = _fields([
    ("location_id", T.LongType()), ("place_name", _S), ("latitude", _D),
    ("longitude", _D), ("elevation", _D), ("state", _S), ("district", _S), ("season", _S),
])

LIVE_FLAT = _fields([
    ("obs_id", T.LongType()), ("location_id", T.LongType()),
    ("requested_at", T.TimestampNTZType()), ("body", _S),
])

LIVE_NESTED = _fields([
    ("obs_id", T.LongType()), ("location_id", T.LongType()),
    ("requested_at", T.TimestampNTZType()), ("current_body", _S), ("forecast_body", _S),
])

TABLE_SCHEMAS = {
    "station_days": STATION_DAYS,
    "hourly_readings": HOURLY_READINGS,
    "humidity_cache": HUMIDITY_CACHE,
    "archive_payloads": ARCHIVE_PAYLOADS,
    "station_allowlist": ALLOWLIST,
    "state_allowlist": ALLOWLIST,
    "locations": LOCATIONS,
    "live_flat": LIVE_FLAT,
    "live_nested": LIVE_NESTED,
}

# Hourly variables requested from the archive, per payload kind.
ARCHIVE_VARIABLES = {
    "weather": ["temperature_2m", "pressure_msl", "wind_speed_10m", "precipitation"],
    "humidity": ["relative_humidity_2m", "dew_point_2m"],
}

# Variables requested from the first live provider.
LIVE_CURRENT_VARIABLES = ["temperature_2m", "relative_humidity_2m", "dew_point_2m",
                          "pressure_msl", "wind_speed_10m"]
LIVE_DAILY_VARIABLES = ["temperature_2m_max", "temperature_2m_min"]


def archive_body_schema(kind: str) -> T.StructType:
    """``from_json`` schema of an archive response; malformed text lands in ``_corrupt_record``."""
    hourly = T.StructType(
        [T.StructField("time", T.ArrayType(_S))]
        + [T.StructField(v, T.ArrayType(_D)) for v in ARCHIVE_VARIABLES[kind]])
    return T.StructType([T.StructField("hourly", hourly),
                         T.StructField("_corrupt_record", _S)])


LIVE_FLAT_BODY = T.StructType([
    T.StructField("current", T.StructType(
        [T.StructField("time", _S)] + [T.StructField(v, _D) for v in LIVE_CURRENT_VARIABLES])),
    T.StructField("daily", T.StructType(
        [T.StructField("time", T.ArrayType(_S))]
        + [T.StructField(v, T.ArrayType(_D)) for v in LIVE_DAILY_VARIABLES])),
    T.StructField("_corrupt_record", _S),
])

_DEGREES = T.StructType([T.StructField("degrees", _D)])

LIVE_NESTED_CURRENT_BODY = T.StructType([
    T.StructField("temperature", _DEGREES),
    T.StructField("relativeHumidity", _D),
    T.StructField("dewPoint", _DEGREES),
    T.StructField("airPressure", T.StructType([T.StructField("meanSeaLevelMillibars", _D)])),
    T.StructField("wind", T.StructType([T.StructField("speed", T.StructType(
        [T.StructField("value", _D)]))])),
    T.StructField("error", _S),
    T.StructField("_corrupt_record", _S),
])

LIVE_NESTED_FORECAST_BODY = T.StructType([
    T.StructField("forecastDays", T.ArrayType(T.StructType([
        T.StructField("maxTemperature", _DEGREES),
        T.StructField("minTemperature", _DEGREES),
    ]))),
    T.StructField("_corrupt_record", _S),
])


def conform(df, schema: T.StructType):
    """Project ``df`` to the columns of ``schema``, in order, cast to their
    types; a missing column becomes null."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)
