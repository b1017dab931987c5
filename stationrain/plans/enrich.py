"""Enrichment: add daily humidity and dew point to every panel row.

Humidity comes from the append-only cache; stations with no cache row at all
get it from landed humidity payloads, which are rolled up and appended to the
cache so that the next run finds them there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationrain.operators.merge import dedupe_humidity_cache, enrichment_coverage, join_humidity
from stationrain.operators.rollup import HUMIDITY_VARIABLES, daily_humidity_of, latest_readings
from stationrain.schemas import KEY
from stationrain.sources.payloads import decode_archive
from stationrain.sources.sinks import append_table, publish_with_backup, read_published
from stationrain.sources.tables import stations_of


@dataclass
class HumiditySources:
    """Daily humidity per station and day, where it came from, and the
    payloads that were set aside."""
    daily: DataFrame
    fetched: DataFrame
    rejects: DataFrame


def humidity_sources(panel: DataFrame, cache: DataFrame, payloads: DataFrame) -> HumiditySources:
    """Daily humidity for the panel: the first cached row per key, and for
    stations without any cache row, days rolled up from humidity payloads.

    A reading delivered in several payloads counts once, from the earliest
    landed payload (then the smaller payload_id).
    """
    cached = dedupe_humidity_cache(cache).select(*KEY, "humidity", "dew_point")
    uncached = stations_of(panel).join(stations_of(cache), "station_name", "left_anti")
    _, rejects = decode_archive(payloads, "humidity")
    rows, _ = decode_archive(payloads.join(uncached, "station_name", "left_semi"), "humidity")
    readings = latest_readings(rows, HUMIDITY_VARIABLES, order=("landed_at", "payload_id"),
                               prefer="min")
    fetched = daily_humidity_of(readings)
    return HumiditySources(cached.unionByName(fetched), fetched, rejects)


def enriched_panel(panel: DataFrame, cache: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every panel row, duplicates included, with humidity and dew point."""
    return join_humidity(panel, humidity_sources(panel, cache, payloads).daily)


def enrich_daily(spark: SparkSession, panel: DataFrame, cache: DataFrame | None,
                 payloads: DataFrame, output_path: str, cache_append_path: str,
                 rejects_path: str) -> dict:
    """Write the enriched panel as a new table and extend the humidity cache.

    Fails when there is no humidity cache at all.  Newly derived daily
    humidity is appended to ``cache_append_path`` (stamped with the append
    time), payloads set aside go to ``rejects_path``, and the input panel is
    left untouched.  The enriched panel is published under ``output_path``,
    where earlier versions stay as backups.  Returns rows with humidity, total
    rows and the number of stations without humidity.
    """
    if cache is None:
        raise FileNotFoundError("no humidity cache: run the humidity fetch first")
    sources = humidity_sources(panel, cache, payloads)
    fetched = sources.fetched.checkpoint()
    append_table(fetched.select("date_of_record", "station_name", "humidity", "dew_point",
                                F.localtimestamp().alias("cached_at")), cache_append_path)
    append_table(sources.rejects.withColumn("set_aside_at", F.localtimestamp()), rejects_path)
    cached = dedupe_humidity_cache(cache).select(*KEY, "humidity", "dew_point")
    enriched = join_humidity(panel, cached.unionByName(fetched))
    publish_with_backup(enriched, output_path)
    report = enrichment_coverage(read_published(spark, output_path)).first().asDict()
    return report


# Reference SQL (DuckDB) for the enriched panel and its reports.
def _humidity_daily_sql() -> str:
    from stationrain.operators.merge import DEDUPE_HUMIDITY_CACHE_SQL
    from stationrain.operators.rollup import _sql_mean
    from stationrain.sources.payloads import archive_rows_sql

    return f"""
    cache_first AS ({DEDUPE_HUMIDITY_CACHE_SQL}),
    uncached AS (SELECT DISTINCT station_name FROM station_days
                 WHERE station_name NOT IN (SELECT station_name FROM humidity_cache
                                            WHERE station_name IS NOT NULL)),
    hrows AS (SELECT r.* FROM ({archive_rows_sql('humidity')}) r
              WHERE r.station_name IN (SELECT station_name FROM uncached)),
    hlatest AS (SELECT station_name, CAST(time AS DATE) AS date_of_record,
                       relative_humidity_2m, dew_point_2m
                FROM (SELECT *, row_number() OVER (PARTITION BY station_name, time
                                                   ORDER BY landed_at, payload_id) AS rn FROM hrows)
                WHERE rn = 1),
    hday AS (SELECT station_name, date_of_record,
                    {_sql_mean('relative_humidity_2m')} AS humidity,
                    {_sql_mean('dew_point_2m')} AS dew_point
             FROM hlatest GROUP BY station_name, date_of_record),
    daily AS (SELECT station_name, date_of_record, humidity, dew_point FROM cache_first
              UNION ALL SELECT station_name, date_of_record, humidity, dew_point FROM hday),
    enriched AS (SELECT p.*, d.humidity, d.dew_point FROM station_days p LEFT JOIN daily d
                 ON p.station_name = d.station_name AND p.date_of_record = d.date_of_record)"""


ENRICHED_PANEL_CTE = _humidity_daily_sql()

ENRICH_DAILY_PANEL_SQL = f"""
WITH {ENRICHED_PANEL_CTE}
SELECT * FROM enriched
"""

ENRICHMENT_COVERAGE_SQL = f"""
WITH {ENRICHED_PANEL_CTE}
SELECT count(humidity) AS with_humidity, count(*) AS total,
       CASE WHEN count(*) > 0 THEN count(humidity) / count(*) END AS share,
       (SELECT count(*) FROM (SELECT station_name FROM enriched GROUP BY station_name
                              HAVING count(humidity) = 0)) AS stations_without
FROM enriched
"""

MISSING_HUMIDITY_STATIONS_SQL = f"""
WITH {ENRICHED_PANEL_CTE},
missing AS (SELECT DISTINCT station_name FROM station_days
            WHERE station_name NOT IN (SELECT station_name FROM humidity_cache WHERE station_name IS NOT NULL)
              AND station_name NOT IN (SELECT station_name FROM hday))
SELECT row_number() OVER (ORDER BY station_name) AS position, station_name FROM missing
"""
