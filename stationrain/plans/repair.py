"""Repairing the history: days without a row and rows without a value.

Training drops every row with a missing value, and a top-up only adds days at
the end of a station's history.  The repair takes what is missing from the
hourly archive and the station catalog, and leaves every present value alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationrain.functions.calendar import month_name, season_of
from stationrain.functions.measures import nan_to_null, round_elevation
from stationrain.operators.catalog import (CATALOG_ATTRIBUTES, STATION_CATALOG_SQL, VALIDATE_STATIONS_SQL,
                                           station_catalog, validate_stations)
from stationrain.operators.merge import keep_first
from stationrain.operators.rollup import (WEATHER_VARIABLES, _sql_latest, daily_weather_of, daily_weather_sql,
                                          latest_readings)
from stationrain.schemas import KEY, PANEL_COLUMNS, PANEL_DOUBLE_ELEVATION, conform
from stationrain.sources.sinks import publish_with_backup

MEASURES = ["avg_temp", "min_temp", "max_temp", "wind_speed", "air_pressure", "rainfall"]


def repaired_panel(panel: DataFrame, hourly: DataFrame, station_labels: DataFrame,
                   state_labels: DataFrame) -> DataFrame:
    """The panel's first row per station and day with its missing values filled,
    and the missing days of valid stations; ``repair`` says ``added``,
    ``completed`` or ``kept``.

    A day is added between a station's first and last one if the archive has
    precipitation for it.  Rainfall is only filled from such days either: a day
    without a reading isn't known to be dry.
    """
    catalog = station_catalog(panel)
    valid = validate_stations(catalog, station_labels, state_labels).select(
        "station_name", F.lit(True).alias("_valid"))
    stations = catalog.join(valid, "station_name", "left").select(
        "station_name", "first_date", "last_date", "_valid", *[F.col(c).alias(f"_{c}") for c in CATALOG_ATTRIBUTES])
    daily = daily_weather_of(latest_readings(hourly, WEATHER_VARIABLES), no_rain_reading=None).select(
        *KEY, *[F.col(m).alias(f"_{m}") for m in MEASURES])
    rows = keep_first(panel.select("sheet_row", *PANEL_COLUMNS), KEY, [F.col("sheet_row").isNull(), "sheet_row"])
    # Both sides are already divided by station and day, so this join moves nothing.
    both = rows.withColumn("_stored", F.lit(True)).join(daily, KEY, "full").join(stations, "station_name", "left")
    day, stored = F.col("date_of_record"), F.col("_stored").isNotNull()
    missing_day = (F.col("_valid") & F.col("_rainfall").isNotNull()
                   & (day > F.col("first_date")) & (day < F.col("last_date")))
    source = {"month": month_name(day), "season": season_of(F.month(day)),
              **{c: F.col(f"_{c}") for c in [*CATALOG_ATTRIBUTES, *MEASURES]},
              "elevation": F.when(stored, F.col("_elevation")).otherwise(round_elevation(F.col("_elevation")))}
    own = {c: nan_to_null(F.col(c)) if dict(rows.dtypes)[c] == "double" else F.col(c) for c in source}
    filled = F.lit(False)
    for c in source:
        filled = filled | (own[c].isNull() & source[c].isNotNull())
    repair = F.when(~stored, "added").when(filled, "completed").otherwise("kept")
    out = both.where(stored | missing_day).select(
        *KEY, *[F.coalesce(own[c], source[c]).alias(c) for c in source], repair.alias("repair"))
    return conform(out, T.StructType([*PANEL_DOUBLE_ELEVATION.fields, T.StructField("repair", T.StringType())]))


def repair_panel(panel: DataFrame, hourly: DataFrame, station_labels: DataFrame, state_labels: DataFrame,
                 publish_path: str) -> dict[str, int]:
    """Publish the repaired panel under ``publish_path``, where earlier versions stay
    as backups.  Returns days added and rows completed, counted while writing."""
    counts = Observation("repair")
    repaired = repaired_panel(panel, hourly, station_labels, state_labels).observe(
        counts, F.count_if(F.col("repair") == "added").alias("days_added"),
        F.count_if(F.col("repair") == "completed").alias("rows_completed"))
    publish_with_backup(repaired, publish_path)
    return {"days_added": 0, "rows_completed": 0} | counts.get


def _reference_sql() -> str:
    season = """CASE WHEN month(date_of_record) IN (12, 1, 2) THEN 'Winter'
                     WHEN month(date_of_record) IN (3, 4, 5) THEN 'Summer'
                     WHEN month(date_of_record) IN (6, 7, 8, 9) THEN 'Monsoon'
                     WHEN date_of_record IS NOT NULL THEN 'Post-Monsoon' END"""
    numbers = [*MEASURES, "elevation", "latitude", "longitude"]
    own = [f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in numbers]
    texts = ["month", "season", "state", "district"]
    sources = {"month": "strftime(date_of_record, '%B')", "season": season, "state": "c.state", "district": "c.district",
               "latitude": "c.latitude", "longitude": "c.longitude", "elevation": "c.elevation",
               **{m: f"d.{m}" for m in MEASURES}}
    columns = [c for c in PANEL_COLUMNS if c not in KEY]
    filled = " OR ".join(f"(p.{c} IS NULL AND {s.replace('date_of_record', 'p.date_of_record')} IS NOT NULL)"
                         for c, s in sources.items())
    old = ", ".join(f"coalesce(p.{c}, {sources[c].replace('date_of_record', 'p.date_of_record')}) AS {c}" for c in columns)
    new = ", ".join(("round_even(c.elevation, 0)" if c == "elevation"
                     else sources[c].replace("date_of_record", "d.date_of_record")) + f" AS {c}" for c in columns)
    return f"""
WITH catalog AS ({STATION_CATALOG_SQL}), valid AS ({VALIDATE_STATIONS_SQL}),
r AS ({_sql_latest(WEATHER_VARIABLES)}),
wet AS (SELECT DISTINCT station_name, date_of_record FROM r
        WHERE precipitation IS NOT NULL AND NOT isnan(precipitation)),
d AS (SELECT w.* REPLACE (CASE WHEN wet.station_name IS NOT NULL THEN rainfall END AS rainfall)
      FROM ({daily_weather_sql('r')}) w LEFT JOIN wet USING (station_name, date_of_record)),
p AS (SELECT station_name, date_of_record, {', '.join(texts + own)}
      FROM (SELECT *, row_number() OVER (PARTITION BY station_name, date_of_record ORDER BY sheet_row) AS rn
            FROM station_days) WHERE rn = 1)
SELECT {', '.join(PANEL_COLUMNS)}, repair FROM (
SELECT p.station_name, p.date_of_record, {old},
       CASE WHEN {filled} THEN 'completed' ELSE 'kept' END AS repair
FROM p LEFT JOIN catalog c ON c.station_name = p.station_name
LEFT JOIN d ON d.station_name = p.station_name AND d.date_of_record = p.date_of_record
UNION ALL
SELECT d.station_name, d.date_of_record, {new}, 'added'
FROM d JOIN valid c ON c.station_name = d.station_name
WHERE d.rainfall IS NOT NULL AND d.date_of_record > c.first_date AND d.date_of_record < c.last_date
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.station_name = d.station_name AND p.date_of_record = d.date_of_record))
"""


REPAIR_PANEL_HISTORY_SQL = _reference_sql()
