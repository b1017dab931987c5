"""The hourly archive, brought up to date from landed payloads.

Weather and humidity of an hour are requested apart and can be delivered again
later, so each of the two is taken whole from its own latest delivery.  That is
one aggregation, which combines before the shuffle: an hour delivered very often
costs one row per task, and the order in which payloads come doesn't matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationrain.functions.measures import nan_to_null
from stationrain.schemas import ARCHIVE_VARIABLES
from stationrain.sources.payloads import archive_rows_sql, decode_archive
from stationrain.sources.sinks import append_table, publish_with_backup


def _delivery(kind: str, at: str, landed: bool, id: str, place: Column) -> Column:
    """What a row delivers of a kind, led by what it is ranked by."""
    return F.struct(F.col(at).alias("at"), F.lit(landed).alias("landed"), F.col(id).alias("id"),
                    place.cast("int").alias("place"), *[nan_to_null(F.col(v)).alias(v) for v in ARCHIVE_VARIABLES[kind]])


def updated_archive(hourly: DataFrame, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per station and hour with its latest weather and humidity and when
    they came, and the payloads to set aside.

    At equal times a payload beats a stored reading, then the larger id wins, then
    the later place in a payload.  Rows without a station or time are left out.
    """
    deliveries = [hourly.select("station_name", "time", *[
        _delivery(kind, "fetched_at", False, "reading_id", F.lit(0)).alias(kind) for kind in ARCHIVE_VARIABLES])]
    rejects = []
    for kind in ARCHIVE_VARIABLES:
        rows, bad = decode_archive(payloads, kind)
        deliveries.append(rows.select("station_name", "time",
                                      _delivery(kind, "landed_at", True, "payload_id", F.col("place")).alias(kind)))
        rejects.append(bad)
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), deliveries)
    latest = every.where("station_name IS NOT NULL AND time IS NOT NULL").groupBy("station_name", "time").agg(
        *[F.max(kind).alias(kind) for kind in ARCHIVE_VARIABLES])
    return latest.select(
        "station_name", "time", *[F.col(kind)[v].alias(v) for kind, names in ARCHIVE_VARIABLES.items() for v in names],
        *[F.col(kind)["at"].alias(f"{kind}_at") for kind in ARCHIVE_VARIABLES]), reduce(DataFrame.unionByName, rejects)


def update_archive(hourly: DataFrame, payloads: DataFrame, publish_path: str, rejects_path: str) -> None:
    """Publish the updated archive under ``publish_path``, where earlier versions
    stay, and log bad payloads with their reason under ``rejects_path``."""
    archive, rejects = updated_archive(hourly, payloads)
    append_table(rejects.withColumn("set_aside_at", F.localtimestamp()), rejects_path)
    publish_with_backup(archive, publish_path)


def _latest_sql(kind: str) -> str:
    names = ", ".join(ARCHIVE_VARIABLES[kind])
    clean = ", ".join(f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS {v}" for v in ARCHIVE_VARIABLES[kind])
    return f"""
SELECT station_name, time, {clean}, delivered AS {kind}_at
FROM (SELECT *, row_number() OVER (PARTITION BY station_name, time
                                   ORDER BY delivered DESC, landed DESC, id DESC, place DESC) AS rn
      FROM (SELECT station_name, time, {names}, fetched_at AS delivered, 0 AS landed, reading_id AS id, 0 AS place
            FROM hourly_readings
            UNION ALL SELECT station_name, time, {names}, landed_at, 1, payload_id, place
            FROM ({archive_rows_sql(kind)}))
      WHERE station_name IS NOT NULL AND time IS NOT NULL)
WHERE rn = 1"""


UPDATE_HOURLY_ARCHIVE_SQL = f"""
SELECT coalesce(w.station_name, h.station_name) AS station_name, coalesce(w.time, h.time) AS time,
       {', '.join(v for names in ARCHIVE_VARIABLES.values() for v in names)}, weather_at, humidity_at
FROM ({_latest_sql('weather')}) w FULL JOIN ({_latest_sql('humidity')}) h
  ON h.station_name = w.station_name AND h.time = w.time
"""
