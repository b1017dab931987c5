"""Top-up: extend the panel forward in time, insert-only.

For each valid station the rollup covers the days after its last recorded
day up to the archive lag before ``as_of``.  Existing rows always win over
new ones (keep-first with history first), what is written is sorted by station
and day, and the previous version is kept as a backup.  Running it again
with the same ``as_of`` finds nothing new and writes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationrain.operators.catalog import (ARCHIVE_LAG_DAYS, plan_top_up, station_catalog,
                                           validate_stations)
from stationrain.operators.merge import keep_first
from stationrain.operators.rollup import daily_weather
from stationrain.plans.backfill import panel_rows
from stationrain.schemas import KEY, PANEL_COLUMNS
from stationrain.sources.sinks import publish_added, publish_with_backup, published_versions, read_published


@dataclass
class TopUp:
    """The merged panel, the new rows before de-duplication and the history."""
    panel: DataFrame
    added: DataFrame
    history: DataFrame


def _with_sheet_row(history: DataFrame) -> DataFrame:
    if "sheet_row" in history.columns:
        return history
    return history.withColumn("sheet_row", F.lit(None).cast("long"))


def new_rows(history: DataFrame, hourly: DataFrame, station_labels: DataFrame,
             state_labels: DataFrame, as_of: dt.date,
             lag_days: int = ARCHIVE_LAG_DAYS) -> DataFrame:
    """Daily rows for the days each valid station is missing at its end."""
    catalog = station_catalog(_with_sheet_row(history))
    valid = validate_stations(catalog, station_labels, state_labels)
    plan = plan_top_up(valid, as_of, lag_days).select("station_name", "start_date", "end_date")
    # The upper bound is static and reaches the scan; per-station starts are joined.
    upper = dt.datetime.combine(as_of - dt.timedelta(days=lag_days - 1), dt.time())
    readings = (hourly.where(F.col("time") < F.lit(upper).cast("timestamp_ntz"))
                .join(plan, "station_name")
                .where((F.to_date("time") >= F.col("start_date"))
                       & (F.to_date("time") <= F.col("end_date")))
                .drop("start_date", "end_date"))
    return panel_rows(daily_weather(readings), valid, elevation_type="double")


def top_up_rows(history: DataFrame, hourly: DataFrame, station_labels: DataFrame,
                state_labels: DataFrame, as_of: dt.date,
                lag_days: int = ARCHIVE_LAG_DAYS) -> TopUp:
    """History followed by new rows, first row per key kept, sorted."""
    history = _with_sheet_row(history)
    added = new_rows(history, hourly, station_labels, state_labels, as_of, lag_days)
    old = history.select("sheet_row", *PANEL_COLUMNS).withColumn("_src", F.lit(0))
    new = added.select(F.lit(None).cast("long").alias("sheet_row"), *PANEL_COLUMNS) \
        .withColumn("_src", F.lit(1))
    merged = keep_first(old.unionByName(new), KEY, ["_src", "sheet_row"]).drop("_src")
    merged = merged.orderBy("station_name", "date_of_record", F.col("sheet_row").asc_nulls_last())
    return TopUp(merged, added, history)


def merge_audit(result: TopUp) -> DataFrame:
    """Old rows, added rows (before de-duplication), duplicates removed,
    new total and stations that received rows, in one row."""
    old = result.history.agg(F.count(F.lit(1)).alias("n")).scalar()
    total = result.panel.agg(F.count(F.lit(1)).alias("n")).scalar()
    return result.added.agg(
        old.cast("long").alias("old_rows"),
        F.count(F.lit(1)).alias("added_rows"),
        (old + F.count(F.lit(1)) - total).cast("long").alias("removed"),
        total.cast("long").alias("new_total"),
        F.count_distinct("station_name").alias("stations_updated"))


def top_up(spark: SparkSession, first_panel: DataFrame, hourly: DataFrame,
           station_labels: DataFrame, state_labels: DataFrame, as_of: dt.date,
           publish_path: str, lag_days: int = ARCHIVE_LAG_DAYS) -> dict:
    """Publish the topped-up panel under ``publish_path``, where the previous
    version stays as a backup.  Nothing is written when there are no new rows.
    Returns the merge counts.

    The first run starts from ``first_panel`` and writes it whole, without its
    repeated keys.  Later runs start from the published version and write only
    their new rows: these lie after each station's last day, so they can't repeat
    a key.
    """
    started = bool(published_versions(spark, publish_path))
    history = _with_sheet_row(read_published(spark, publish_path) if started else first_panel)
    added = new_rows(history, hourly, station_labels, state_labels, as_of, lag_days).checkpoint()
    n_added = added.count()
    old_rows = history.count()
    if n_added == 0:
        return {"old_rows": old_rows, "added_rows": 0, "published": False}
    new = added.select(F.lit(None).cast("long").alias("sheet_row"), *PANEL_COLUMNS)
    order = ["station_name", "date_of_record", F.col("sheet_row").asc_nulls_last()]
    if started:
        publish_added(new.orderBy(*order), publish_path)
    else:
        old = history.select("sheet_row", *PANEL_COLUMNS).withColumn("_src", F.lit(0))
        merged = keep_first(old.unionByName(new.withColumn("_src", F.lit(1))), KEY, ["_src", "sheet_row"])
        publish_with_backup(merged.drop("_src").orderBy(*order), publish_path)
    new_total = read_published(spark, publish_path).count()
    return {"old_rows": old_rows, "added_rows": n_added,
            "removed": old_rows + n_added - new_total, "new_total": new_total,
            "stations_updated": added.select("station_name").distinct().count(),
            "published": True}


def _reference_sql() -> dict[str, str]:
    from stationrain.operators.catalog import VALIDATE_STATIONS_SQL
    from stationrain.operators.rollup import daily_weather_sql
    from stationrain.plans.backfill import _panel_rows_sql

    cols = ", ".join(PANEL_COLUMNS)
    latest = """(SELECT h.station_name, CAST(h.time AS DATE) AS date_of_record, h.time, h.temperature_2m,
                        h.pressure_msl, h.wind_speed_10m, h.precipitation
                 FROM (SELECT *, row_number() OVER (PARTITION BY station_name, time
                                                    ORDER BY fetched_at DESC, reading_id DESC) AS rn
                       FROM hourly_readings) h
                 JOIN plan p ON h.station_name = p.station_name
                  AND CAST(h.time AS DATE) BETWEEN p.start_date AND p.end_date
                 WHERE h.rn = 1)"""
    ctes = f"""
WITH valid AS ({VALIDATE_STATIONS_SQL}),
plan AS (SELECT station_name, CAST(last_date + INTERVAL 1 DAY AS DATE) AS start_date,
                DATE '2024-12-31' AS end_date
         FROM valid WHERE last_date + INTERVAL 1 DAY <= DATE '2024-12-31'),
new AS ({_panel_rows_sql(daily_weather_sql(latest), 'DOUBLE')}),
merged AS (SELECT {cols} FROM (
             SELECT *, row_number() OVER (PARTITION BY station_name, date_of_record
                                          ORDER BY src, sheet_row) AS rn
             FROM (SELECT 0 AS src, sheet_row, {cols} FROM station_days
                   UNION ALL SELECT 1, NULL, {cols} FROM new))
           WHERE rn = 1)"""
    return {
        "top_up_panel": f"{ctes}\nSELECT * FROM merged",
        "merge_audit": f"""{ctes}
SELECT (SELECT count(*) FROM station_days) AS old_rows, (SELECT count(*) FROM new) AS added_rows,
       (SELECT count(*) FROM station_days) + (SELECT count(*) FROM new) - (SELECT count(*) FROM merged)
         AS removed,
       (SELECT count(*) FROM merged) AS new_total,
       (SELECT count(DISTINCT station_name) FROM new) AS stations_updated""",
    }


_SQL = _reference_sql()
TOP_UP_PANEL_SQL = _SQL["top_up_panel"]
MERGE_AUDIT_SQL = _SQL["merge_audit"]
