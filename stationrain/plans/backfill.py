"""Backfill: roll validated, not yet finished stations up to the daily panel.

The job is resumable.  Stations already present in the output are skipped
whole; each append is committed all-or-nothing by Spark's commit protocol,
so a rerun after a stop completes the panel without repeating rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationrain.functions.calendar import month_name, season_of
from stationrain.functions.measures import round_elevation
from stationrain.operators.catalog import (BACKFILL_END, BACKFILL_START, catalog_audit,
                                           pending_stations, station_catalog, validate_stations)
from stationrain.operators.merge import with_position
from stationrain.operators.rollup import WEATHER_VARIABLES, daily_weather
from stationrain.schemas import DAILY_PANEL, PANEL_DOUBLE_ELEVATION, conform
from stationrain.session import ensure_checkpoint_dir
from stationrain.sources.sinks import append_table, delete_folder
from stationrain.sources.tables import completed_stations


#: Rounds that are rolled up at the same time.
ROUNDS_AT_ONCE = 4


def in_days(hourly: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Readings whose local day lies in ``[start, end]``; the bounds are
    timestamps so the filter reaches the Parquet scan."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return hourly.where((F.col("time") >= F.lit(lo).cast("timestamp_ntz"))
                        & (F.col("time") < F.lit(hi).cast("timestamp_ntz")))


def panel_rows(daily: DataFrame, catalog: DataFrame, elevation_type: str = "int",
               also: Sequence[str] = ()) -> DataFrame:
    """Decorate daily weather with catalog attributes and calendar labels,
    in published column order, followed by the columns named in ``also``."""
    schema = DAILY_PANEL if elevation_type == "int" else PANEL_DOUBLE_ELEVATION
    schema = T.StructType([*schema.fields, *[daily.schema[c] for c in also]])
    attrs = catalog.select("station_name", "state", "district", "elevation", "latitude", "longitude")
    d = F.col("date_of_record")
    return daily.join(attrs, "station_name").select(
        d, month_name(d).alias("month"), season_of(F.month(d)).alias("season"),
        "station_name", "state", "district", "avg_temp", "min_temp", "max_temp",
        "wind_speed", "air_pressure",
        round_elevation(F.col("elevation")).cast(elevation_type).alias("elevation"),
        "latitude", "longitude", "rainfall", *also).transform(lambda df: conform(df, schema))


def backfill_rows(hourly: DataFrame, stations: DataFrame, start: dt.date = BACKFILL_START,
                  end: dt.date = BACKFILL_END) -> DataFrame:
    """Panel rows of ``stations`` (catalog rows) over ``[start, end]``."""
    readings = in_days(hourly, start, end).join(
        stations.select("station_name"), "station_name", "left_semi")
    return panel_rows(daily_weather(readings), stations)


def backfill_audit(catalog: DataFrame, done: DataFrame, station_labels: DataFrame,
                   state_labels: DataFrame) -> dict[str, int]:
    """Counts reported by a backfill run, computed as one small aggregate."""
    return catalog_audit(catalog, station_labels, state_labels, done).first().asDict()


def build_daily(spark: SparkSession, hourly: DataFrame, panel: DataFrame,
                station_labels: DataFrame, state_labels: DataFrame, output_path: str,
                start: dt.date = BACKFILL_START, end: dt.date = BACKFILL_END,
                format: str = "parquet") -> dict[str, int]:
    """Append the daily rows of every valid station not yet in ``output_path``.

    The catalog (and so each station's state for validation) comes from
    ``panel``.  Returns the run's counts: allow-list sizes, stations found,
    skipped, already done and fetched now.
    """
    catalog = station_catalog(panel)
    valid = validate_stations(catalog, station_labels, state_labels)
    done = completed_stations(spark, output_path, format)
    report = backfill_audit(catalog, done, station_labels, state_labels)
    # Pin the pending set before appending to the table it was derived from.
    pending = valid.join(pending_stations(valid, done), "station_name", "left_semi").checkpoint()
    append_table(backfill_rows(hourly, pending, start, end), output_path, format)
    return report


def backfill_in_rounds(spark: SparkSession, hourly: DataFrame, panel: DataFrame,
                       station_labels: DataFrame, state_labels: DataFrame, output_path: str,
                       stations_per_round: int, start: dt.date = BACKFILL_START,
                       end: dt.date = BACKFILL_END, format: str = "parquet",
                       max_rounds: int | None = None) -> int:
    """Run the backfill a bounded batch of stations at a time until none is pending.

    The pending stations that have readings in range are dealt to rounds by name.
    Their readings are first copied once, clustered by round, so that a round reads
    its own files alone and not the whole archive.  Since a round is too small to keep
    a cluster busy, the next ones are rolled up while it is appended.  The loop can be
    stopped anywhere and restarted: pending stations are recomputed from the stored
    output, and each round is one append, in order.  Stations without readings add no
    rows and are in no round.  Returns the number of rounds run.
    """
    if stations_per_round < 1:
        raise ValueError("stations_per_round must be positive")
    readings = in_days(hourly, start, end).select("station_name", "time", "fetched_at", "reading_id", *WEATHER_VARIABLES)
    valid = validate_stations(station_catalog(panel), station_labels, state_labels).checkpoint()
    pending = pending_stations(valid, completed_stations(spark, output_path, format)).join(
        readings.select("station_name").distinct(), "station_name", "left_semi")
    in_round = F.floor((F.col("position") - 1) / stations_per_round).alias("round")
    dealt = with_position(valid.join(pending, "station_name", "left_semi"), [F.col("station_name")]).select(
        *valid.columns, in_round).checkpoint()
    last = dealt.agg(F.max("round")).first()[0]
    rounds = 0 if last is None else last + 1
    if max_rounds is not None:
        rounds = min(rounds, max_rounds)
    if rounds == 0:
        return 0
    copy = f"{ensure_checkpoint_dir(spark)}/rounds-{uuid.uuid4().hex}"
    try:
        # Rebalancing gives each round few files, and splits a round that is far larger than others.
        (readings.join(dealt.where(F.col("round") < rounds).select("station_name", "round"), "station_name")
         .hint("rebalance", F.col("round")).write.partitionBy("round").parquet(copy))

        def rolled_up(number: int) -> DataFrame:
            stations = dealt.where(F.col("round") == number).drop("round")
            own = spark.read.schema(readings.schema).parquet(f"{copy}/round={number}")
            rows = backfill_rows(own, stations, start, end)
            rows.write.parquet(f"{copy}/rows-{number}")
            return spark.read.schema(rows.schema).parquet(f"{copy}/rows-{number}")

        with ThreadPoolExecutor(ROUNDS_AT_ONCE) as pool:
            for rows in pool.map(rolled_up, range(rounds)):
                append_table(rows, output_path, format)
    finally:
        delete_folder(spark, copy)
    return rounds


def _panel_rows_sql(daily: str, elevation_type: str) -> str:
    season = """CASE WHEN month(d.date_of_record) IN (12, 1, 2) THEN 'Winter'
                WHEN month(d.date_of_record) IN (3, 4, 5) THEN 'Summer'
                WHEN month(d.date_of_record) IN (6, 7, 8, 9) THEN 'Monsoon' ELSE 'Post-Monsoon' END"""
    return f"""
SELECT d.date_of_record, strftime(d.date_of_record, '%B') AS month, {season} AS season,
       d.station_name, v.state, v.district, d.avg_temp, d.min_temp, d.max_temp, d.wind_speed,
       d.air_pressure, CAST(round_even(v.elevation, 0) AS {elevation_type}) AS elevation,
       v.latitude, v.longitude, d.rainfall
FROM ({daily}) d JOIN valid v ON d.station_name = v.station_name"""


def _reference_sql() -> str:
    from stationrain.operators.catalog import VALIDATE_STATIONS_SQL
    from stationrain.operators.rollup import daily_weather_sql

    latest = """(SELECT station_name, CAST(time AS DATE) AS date_of_record, time, temperature_2m,
                        pressure_msl, wind_speed_10m, precipitation
                 FROM (SELECT *, row_number() OVER (PARTITION BY station_name, time
                                                    ORDER BY fetched_at DESC, reading_id DESC) AS rn
                       FROM hourly_readings
                       WHERE time >= TIMESTAMP '2015-01-01 00:00:00' AND time < TIMESTAMP '2025-01-01 00:00:00'
                         AND station_name IN (SELECT station_name FROM valid))
                 WHERE rn = 1)"""
    return f"""
WITH valid AS ({VALIDATE_STATIONS_SQL})
{_panel_rows_sql(daily_weather_sql(latest), 'INTEGER')}
"""


BUILD_DAILY_PANEL_SQL = _reference_sql()
