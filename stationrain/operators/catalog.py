"""Station catalog, allow-list validation, resume sets and fetch plans.

The catalog holds one row per station.  It is an aggregation over the panel
with map-side partial aggregation, so a station with a large share of the
rows costs no more than any other.  Joins against the catalog and the
allow-lists are left to adaptive execution: it broadcasts them when their
runtime size is small and falls back to a shuffle join (with skew splitting)
when it is not.  Only the state allow-list, whose size is bounded by the
number of states, is broadcast explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationrain.functions.measures import nan_to_null
from stationrain.schemas import ARCHIVE_VARIABLES, LIVE_CURRENT_VARIABLES, LIVE_DAILY_VARIABLES
from stationrain.sources.tables import read_labels, stations_of

CATALOG_ATTRIBUTES = ["latitude", "longitude", "state", "district", "elevation"]
BACKFILL_START = dt.date(2015, 1, 1)
BACKFILL_END = dt.date(2024, 12, 31)
ARCHIVE_LAG_DAYS = 7


def _first_present(col: str, dtype: str, order: str) -> Column:
    value = nan_to_null(F.col(col)) if dtype == "double" else F.col(col)
    place = F.struct(F.col(order).isNull(), F.col(order), value)  # rows without a number come last
    return F.min_by(value, F.when(value.isNotNull(), place)).alias(col)


def station_catalog(panel: DataFrame, order: str = "sheet_row") -> DataFrame:
    """One row per station: each attribute taken on its own from the first row
    (lowest ``order``) where it has a value; first and last day; row count."""
    types = dict(panel.dtypes)
    return (panel.where(F.col("station_name").isNotNull())
            .groupBy("station_name")
            .agg(*[_first_present(c, types[c], order) for c in CATALOG_ATTRIBUTES],
                 F.min("date_of_record").alias("first_date"),
                 F.max("date_of_record").alias("last_date"),
                 F.count(F.lit(1)).alias("rows")))


def validate_stations(catalog: DataFrame, station_labels: DataFrame,
                      state_labels: DataFrame) -> DataFrame:
    """Catalog stations whose name and catalog state are both allow-listed.

    Labels compare exactly (case, spaces, code points); null never matches;
    district is not checked.
    """
    stations = read_labels(station_labels).withColumnRenamed("original", "station_name")
    states = read_labels(state_labels).withColumnRenamed("original", "state")
    return (catalog.join(stations, "station_name", "left_semi")
            .join(F.broadcast(states), "state", "left_semi")
            .select(*catalog.columns))


def pending_stations(valid: DataFrame, done: DataFrame) -> DataFrame:
    """Valid stations with no stored row yet, whatever dates are stored."""
    return valid.select("station_name").join(stations_of(done), "station_name", "left_anti")


def already_fetched(valid: DataFrame, done: DataFrame) -> DataFrame:
    """Valid stations that already have a stored row (a resumed run skips them)."""
    return valid.select("station_name").join(stations_of(done), "station_name", "left_semi")


def catalog_audit(catalog: DataFrame, station_labels: DataFrame, state_labels: DataFrame,
                  done: DataFrame) -> DataFrame:
    """Counts explaining a backfill run, in one row.

    valid_states and valid_stations are the distinct labels of each
    allow-list; found the catalog stations; skipped those failing
    validation; done the valid ones already stored; to_fetch the rest.
    """
    valid = validate_stations(catalog, station_labels, state_labels).select(
        "station_name", F.lit(True).alias("_valid"))
    stored = stations_of(done).withColumn("_done", F.lit(True))
    flags = (catalog.select("station_name")
             .join(valid, "station_name", "left")
             .join(stored, "station_name", "left"))
    n_states = read_labels(state_labels).agg(F.count(F.lit(1))).scalar()
    n_stations = read_labels(station_labels).agg(F.count(F.lit(1))).scalar()
    return flags.agg(
        n_states.cast("long").alias("valid_states"),
        n_stations.cast("long").alias("valid_stations"),
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("_valid").isNull()).alias("skipped"),
        F.count_if(F.col("_valid") & F.col("_done").isNotNull()).alias("done"),
        F.count_if(F.col("_valid") & F.col("_done").isNull()).alias("to_fetch"))


def plan_backfill(valid: DataFrame, start: dt.date = BACKFILL_START,
                  end: dt.date = BACKFILL_END) -> DataFrame:
    """The one fixed backfill range for every valid station."""
    return valid.select("station_name", "latitude", "longitude",
                        F.lit(start).cast("date").alias("start_date"),
                        F.lit(end).cast("date").alias("end_date"))


def plan_top_up(valid: DataFrame, as_of: dt.date, lag_days: int = ARCHIVE_LAG_DAYS) -> DataFrame:
    """Days still to fetch per valid station: from the day after its last day
    to ``as_of - lag_days``.  Stations already up to date give no row; gaps
    inside the history are not planned."""
    start = F.date_add(F.col("last_date"), 1)
    end = F.date_sub(F.lit(as_of).cast("date"), lag_days)
    return (valid.select("station_name", "latitude", "longitude",
                         start.alias("start_date"), end.alias("end_date"))
            .where(F.col("start_date") <= F.col("end_date")))


def plan_enrichment(catalog: DataFrame, cache: DataFrame) -> DataFrame:
    """For each station with no cached humidity at all, its whole history range."""
    return (catalog.join(stations_of(cache), "station_name", "left_anti")
            .select("station_name", "latitude", "longitude",
                    F.col("first_date").alias("start_date"),
                    F.col("last_date").alias("end_date")))


def archive_requests(plans: dict[str, DataFrame]) -> DataFrame:
    """One archive request description per planned station range and kind.

    ``plans`` maps a payload kind (``weather`` or ``humidity``) to a plan with
    ``station_name, latitude, longitude, start_date, end_date``.
    """
    parts = []
    for kind, plan in plans.items():
        parts.append(plan.select(
            "station_name", F.lit(kind).alias("kind"), "latitude", "longitude",
            F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
            F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
            F.lit(",".join(ARCHIVE_VARIABLES[kind])).alias("variables"),
            F.lit("auto").alias("timezone")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def live_requests(locations: DataFrame) -> DataFrame:
    """Two request descriptions per location, one for each live provider."""
    flat = locations.select(
        "location_id", F.lit("flat").alias("provider"), "latitude", "longitude",
        F.lit(",".join(LIVE_CURRENT_VARIABLES)).alias("current"),
        F.lit(",".join(LIVE_DAILY_VARIABLES)).alias("daily"),
        F.lit("auto").alias("timezone"),
        F.lit(None).cast("string").alias("units"),
        F.lit(None).cast("int").alias("days"))
    nested = locations.select(
        "location_id", F.lit("nested").alias("provider"), "latitude", "longitude",
        F.lit(None).cast("string").alias("current"),
        F.lit(None).cast("string").alias("daily"),
        F.lit(None).cast("string").alias("timezone"),
        F.lit("METRIC").alias("units"),
        F.lit(1).cast("int").alias("days"))
    return flat.unionByName(nested)


# Reference SQL (DuckDB) for the catalog family.
STATION_CATALOG_SQL = """
SELECT station_name,
       arg_min(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END, sheet_row)
         FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude)) AS latitude,
       arg_min(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END, sheet_row)
         FILTER (WHERE longitude IS NOT NULL AND NOT isnan(longitude)) AS longitude,
       arg_min(state, sheet_row) FILTER (WHERE state IS NOT NULL) AS state,
       arg_min(district, sheet_row) FILTER (WHERE district IS NOT NULL) AS district,
       arg_min(CASE WHEN isnan(elevation) THEN NULL ELSE elevation END, sheet_row)
         FILTER (WHERE elevation IS NOT NULL AND NOT isnan(elevation)) AS elevation,
       min(date_of_record) AS first_date, max(date_of_record) AS last_date,
       count(*) AS rows
FROM station_days WHERE station_name IS NOT NULL GROUP BY station_name
"""

VALIDATE_STATIONS_SQL = f"""
WITH catalog AS ({STATION_CATALOG_SQL})
SELECT station_name, latitude, longitude, state, district, elevation, first_date, last_date
FROM catalog
WHERE station_name IN (SELECT original FROM station_allowlist WHERE original IS NOT NULL)
  AND state IN (SELECT original FROM state_allowlist WHERE original IS NOT NULL)
"""

PENDING_STATIONS_SQL = f"""
WITH valid AS ({VALIDATE_STATIONS_SQL})
SELECT station_name FROM valid
WHERE station_name NOT IN (SELECT station_name FROM humidity_cache WHERE station_name IS NOT NULL)
"""

ALREADY_FETCHED_SQL = f"""
WITH valid AS ({VALIDATE_STATIONS_SQL})
SELECT station_name FROM valid
WHERE station_name IN (SELECT station_name FROM humidity_cache WHERE station_name IS NOT NULL)
"""

CATALOG_AUDIT_SQL = f"""
WITH catalog AS ({STATION_CATALOG_SQL}), valid AS ({VALIDATE_STATIONS_SQL}),
     done AS (SELECT DISTINCT station_name FROM humidity_cache WHERE station_name IS NOT NULL)
SELECT (SELECT count(DISTINCT original) FROM state_allowlist) AS valid_states,
       (SELECT count(DISTINCT original) FROM station_allowlist) AS valid_stations,
       (SELECT count(*) FROM catalog) AS found,
       (SELECT count(*) FROM catalog) - (SELECT count(*) FROM valid) AS skipped,
       (SELECT count(*) FROM valid WHERE station_name IN (SELECT station_name FROM done)) AS done,
       (SELECT count(*) FROM valid WHERE station_name NOT IN (SELECT station_name FROM done)) AS to_fetch
"""

PLAN_BACKFILL_SQL = f"""
WITH valid AS ({VALIDATE_STATIONS_SQL})
SELECT station_name, latitude, longitude, DATE '2015-01-01' AS start_date, DATE '2024-12-31' AS end_date
FROM valid
"""

PLAN_TOP_UP_SQL = f"""
WITH valid AS ({VALIDATE_STATIONS_SQL})
SELECT station_name, latitude, longitude,
       CAST(last_date + INTERVAL 1 DAY AS DATE) AS start_date,
       CAST(DATE '2025-01-07' - INTERVAL 7 DAY AS DATE) AS end_date
FROM valid
WHERE last_date + INTERVAL 1 DAY <= DATE '2025-01-07' - INTERVAL 7 DAY
"""

PLAN_ENRICHMENT_SQL = f"""
WITH catalog AS ({STATION_CATALOG_SQL})
SELECT station_name, latitude, longitude, first_date AS start_date, last_date AS end_date
FROM catalog
WHERE station_name NOT IN (SELECT station_name FROM humidity_cache WHERE station_name IS NOT NULL)
"""

ARCHIVE_REQUESTS_SQL = f"""
WITH top_up AS ({PLAN_TOP_UP_SQL}), enrich AS ({PLAN_ENRICHMENT_SQL})
SELECT station_name, 'weather' AS kind, latitude, longitude,
       strftime(start_date, '%Y-%m-%d') AS start_date, strftime(end_date, '%Y-%m-%d') AS end_date,
       'temperature_2m,pressure_msl,wind_speed_10m,precipitation' AS variables, 'auto' AS timezone
FROM top_up
UNION ALL
SELECT station_name, 'humidity', latitude, longitude,
       strftime(start_date, '%Y-%m-%d'), strftime(end_date, '%Y-%m-%d'),
       'relative_humidity_2m,dew_point_2m', 'auto'
FROM enrich
"""

LIVE_REQUESTS_SQL = """
SELECT location_id, 'flat' AS provider, latitude, longitude,
       'temperature_2m,relative_humidity_2m,dew_point_2m,pressure_msl,wind_speed_10m' AS current,
       'temperature_2m_max,temperature_2m_min' AS daily, 'auto' AS timezone,
       CAST(NULL AS VARCHAR) AS units, CAST(NULL AS INTEGER) AS days
FROM locations
UNION ALL
SELECT location_id, 'nested', latitude, longitude, NULL, NULL, NULL, 'METRIC', 1
FROM locations
"""
