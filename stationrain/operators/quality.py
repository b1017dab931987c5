"""Panel summaries and data-quality reports.

All reports are aggregations with map-side combining; none gathers a
station's rows into one task except ``history_gaps``, whose window holds one
row per distinct day of a station and is therefore bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationrain.functions.calendar import date_features, month_name, season_of
from stationrain.functions.measures import nan_to_null, rain_flag
from stationrain.operators.catalog import station_catalog
from stationrain.operators.merge import keep_first
from stationrain.schemas import KEY, PANEL_COLUMNS


def dataset_summary(panel: DataFrame) -> DataFrame:
    """Rows (repeats included), exact distinct stations, first and last day."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station_name").alias("stations"),
        F.min("date_of_record").alias("first_date"),
        F.max("date_of_record").alias("last_date"))


def dataset_summary_approx(hourly: DataFrame, live: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct estimates (relative
    standard deviation ``rsd``) of stations and live locations."""
    readings = hourly.agg(F.count(F.lit(1)).alias("readings"),
                          F.approx_count_distinct("station_name", rsd).alias("stations_approx"))
    requests = live.agg(F.count(F.lit(1)).alias("requests"),
                        F.approx_count_distinct("location_id", rsd).alias("locations_approx"))
    return readings.select(
        "readings", "stations_approx",
        requests.select("requests").scalar().alias("requests"),
        requests.select("locations_approx").scalar().alias("locations_approx"))


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a value (not null, not NaN) in every one of ``columns``
    (default: the 15 panel columns).  Other columns are not checked."""
    cols = columns or PANEL_COLUMNS
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        value = nan_to_null(F.col(c)) if types[c] in ("double", "float") else F.col(c)
        cond = cond & value.isNotNull()
    return df.where(cond)


def calendar_features(panel: DataFrame) -> DataFrame:
    """Calendar labels and date parts of each panel row, and whether the
    stored month and season equal the derived ones."""
    d = F.col("date_of_record")
    parts = date_features(d)
    derived_month, derived_season = month_name(d), season_of(F.month(d))
    matches = F.coalesce((F.col("month") == derived_month) & (F.col("season") == derived_season),
                         F.lit(False))
    return panel.select(
        "sheet_row", "date_of_record", derived_month.alias("month_name"),
        derived_season.alias("season"), *[parts[k].alias(k) for k in
                                          ("year", "month_num", "day", "day_of_year")],
        matches.alias("stored_matches"))


def rain_flags(panel: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Rain-day flag per panel row (strictly above ``threshold`` mm)."""
    return panel.select("sheet_row", "rainfall", rain_flag(F.col("rainfall"), threshold).alias("rain"))


def panel_duplicate_keys(panel: DataFrame) -> DataFrame:
    """Keys with two or more rows: copies, distinct versions (ignoring
    sheet_row, null equals null, NaN equals NaN), the row a keep-first merge
    keeps and the number of distinct rainfall values."""
    others = [c for c in PANEL_COLUMNS if c not in KEY]
    version = F.struct(*[F.col(c) for c in others])
    per_version = panel.groupBy(*KEY, version.alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("sheet_row").alias("_first"))
    per_key = per_version.groupBy(*KEY).agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("_first").alias("kept_sheet_row"),
        F.count_distinct(nan_to_null(F.col("_v.rainfall"))).alias("rainfall_values"))
    return per_key.where(F.col("copies") >= 2).select(
        *KEY, F.col("copies").cast("long"), "distinct_versions", "kept_sheet_row", "rainfall_values")


def station_attribute_conflicts(panel: DataFrame) -> DataFrame:
    """Stations whose rows disagree on an attribute that the catalog reduces
    to one value.  Values are compared as text (doubles in their shortest
    round-trip form); ``chosen`` is the catalog's value."""
    attrs = ["state", "district", "latitude", "longitude", "elevation"]
    types = dict(panel.dtypes)
    entries = [F.struct(F.lit(a).alias("attribute"),
                        (nan_to_null(F.col(a)) if types[a] == "double" else F.col(a))
                        .cast("string").alias("value")) for a in attrs]
    long = (panel.select("station_name", "sheet_row", F.explode(F.array(*entries)).alias("_e"))
            .select("station_name", "sheet_row", "_e.attribute", "_e.value")
            .where(F.col("value").isNotNull()))
    per_value = long.groupBy("station_name", "attribute", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("sheet_row").alias("_first"))
    per_attr = per_value.groupBy("station_name", "attribute").agg(
        F.count(F.lit(1)).alias("values"),
        F.min_by("value", "_first").alias("chosen"),
        (F.sum("_n") - F.min_by("_n", "_first")).alias("rows_differing"))
    return per_attr.where(F.col("values") > 1).select(
        "station_name", "attribute", "values", "chosen", F.col("rows_differing").cast("long"))


def history_gaps(panel: DataFrame) -> DataFrame:
    """Runs of missing days strictly inside each station's history."""
    days = panel.select(*KEY).where(F.col("date_of_record").isNotNull()).distinct()
    w = Window.partitionBy("station_name").orderBy("date_of_record")
    with_prev = days.withColumn("_prev", F.lag("date_of_record").over(w))
    gaps = with_prev.where(F.datediff("date_of_record", "_prev") > 1)
    return gaps.select(
        "station_name", F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date_of_record", 1).alias("gap_end"),
        (F.datediff("date_of_record", "_prev") - 1).cast("int").alias("days"))


def state_season_rainfall(panel: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Rain climate per catalog state and season: days with a rainfall value,
    rain days above ``threshold`` mm, mean daily rainfall and stations.
    One row per key is used (the lowest sheet_row)."""
    catalog = station_catalog(panel).select("station_name", "state")
    rows = keep_first(panel.select(*KEY, "sheet_row", "rainfall"), KEY, ["sheet_row"])
    rain = nan_to_null(F.col("rainfall"))
    joined = rows.join(catalog, "station_name").withColumn(
        "season", season_of(F.month("date_of_record")))
    return joined.groupBy("state", "season").agg(
        F.count(rain).alias("days"),
        F.count_if(rain > F.lit(threshold)).alias("rain_days"),
        F.avg(rain.cast("decimal(30,10)")).cast("double").alias("mean_rainfall"),
        F.count_distinct("station_name").alias("stations"))


def station_rain_climatology(panel: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Each station's rain normal per calendar month over its whole history:
    days with a rainfall value, rain days above ``threshold`` mm, their share
    and the mean daily rainfall.  One row per key is used (the lowest
    sheet_row), so re-entered days do not count twice."""
    rows = keep_first(panel.select(*KEY, "sheet_row", "rainfall"), KEY, ["sheet_row"])
    rain = nan_to_null(F.col("rainfall"))
    return rows.groupBy("station_name", F.month("date_of_record").alias("month_num")).agg(
        F.count(rain).alias("days"),
        F.count_if(rain > F.lit(threshold)).alias("rain_days"),
        F.try_divide(F.count_if(rain > F.lit(threshold)).cast("double"),
                     F.count(rain).cast("double")).alias("rain_day_share"),
        F.avg(rain.cast("decimal(30,10)")).cast("double").alias("mean_rainfall"))


def wet_spells(panel: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Runs of consecutive rain days (above ``threshold`` mm) per station: how
    many, the longest, and the first day of the earliest longest run.  A day
    without a row or without rainfall ends a run.  One row per key is used.

    Rain days of a station are numbered in date order; within a run, date
    minus number is constant (gaps and islands).  The window holds one row
    per rain day of a station, bounded by the calendar."""
    rows = keep_first(panel.select(*KEY, "sheet_row", "rainfall"), KEY, ["sheet_row"])
    wet = rows.where(nan_to_null(F.col("rainfall")) > F.lit(threshold)).select(*KEY)
    w = Window.partitionBy("station_name").orderBy("date_of_record")
    runs = (wet.withColumn("_run", F.date_sub("date_of_record", F.row_number().over(w)))
            .groupBy("station_name", "_run")
            .agg(F.min("date_of_record").alias("start"), F.count(F.lit(1)).alias("days")))
    return runs.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("wet_spells"),
        F.max("days").alias("longest_spell_days"),
        F.min_by("start", F.struct(-F.col("days"), F.col("start"))).alias("longest_spell_start"))


# Reference SQL (DuckDB).
_SEASON_SQL = """CASE WHEN month({d}) IN (12, 1, 2) THEN 'Winter'
     WHEN month({d}) IN (3, 4, 5) THEN 'Summer'
     WHEN month({d}) IN (6, 7, 8, 9) THEN 'Monsoon' ELSE 'Post-Monsoon' END"""

DATASET_SUMMARY_SQL = """
SELECT count(*) AS rows, count(DISTINCT station_name) AS stations,
       min(date_of_record) AS first_date, max(date_of_record) AS last_date
FROM station_days
"""

_DATA_COLUMNS_PRESENT = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in (
        "avg_temp", "min_temp", "max_temp", "wind_speed", "air_pressure", "elevation",
        "latitude", "longitude", "rainfall") else "")
    for c in PANEL_COLUMNS)

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM station_days WHERE {_DATA_COLUMNS_PRESENT}
"""

CALENDAR_FEATURES_SQL = f"""
SELECT sheet_row, date_of_record, strftime(date_of_record, '%B') AS month_name,
       {_SEASON_SQL.format(d='date_of_record')} AS season,
       CAST(year(date_of_record) AS INTEGER) AS year, CAST(month(date_of_record) AS INTEGER) AS month_num,
       CAST(day(date_of_record) AS INTEGER) AS day, CAST(dayofyear(date_of_record) AS INTEGER) AS day_of_year,
       coalesce(month = strftime(date_of_record, '%B')
                AND season = {_SEASON_SQL.format(d='date_of_record')}, false) AS stored_matches
FROM station_days
"""

RAIN_FLAGS_SQL = """
SELECT sheet_row, rainfall,
       CASE WHEN rainfall IS NULL OR isnan(rainfall) THEN NULL
            WHEN rainfall > 1.0 THEN 1 ELSE 0 END AS rain
FROM station_days
"""

HISTORY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station_name, date_of_record FROM station_days),
     p AS (SELECT station_name, date_of_record,
                  lag(date_of_record) OVER (PARTITION BY station_name ORDER BY date_of_record) AS prev
           FROM d)
SELECT station_name, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(date_of_record - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', prev, date_of_record) - 1 AS INTEGER) AS days
FROM p WHERE date_diff('day', prev, date_of_record) > 1
"""

PANEL_DUPLICATE_KEYS_SQL = """
WITH v AS (
  SELECT station_name, date_of_record, count(*) AS n, min(sheet_row) AS first_row,
         any_value(rainfall) AS rainfall
  FROM station_days
  GROUP BY station_name, date_of_record, month, season, state, district, avg_temp, min_temp,
           max_temp, wind_speed, air_pressure, elevation, latitude, longitude, rainfall
)
SELECT station_name, date_of_record, sum(n)::BIGINT AS copies, count(*) AS distinct_versions,
       min(first_row) AS kept_sheet_row,
       count(DISTINCT CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END) AS rainfall_values
FROM v GROUP BY station_name, date_of_record HAVING sum(n) >= 2
"""

STATE_SEASON_RAINFALL_SQL = f"""
WITH catalog AS (
  SELECT station_name, arg_min(state, sheet_row) FILTER (WHERE state IS NOT NULL) AS state
  FROM station_days GROUP BY station_name
), firsts AS (
  SELECT station_name, date_of_record,
         CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END AS rainfall
  FROM (SELECT *, row_number() OVER (PARTITION BY station_name, date_of_record ORDER BY sheet_row) AS rn
        FROM station_days) WHERE rn = 1
)
SELECT c.state, {_SEASON_SQL.format(d='f.date_of_record')} AS season,
       count(f.rainfall) AS days, count(*) FILTER (WHERE f.rainfall > 1.0) AS rain_days,
       avg(f.rainfall) AS mean_rainfall, count(DISTINCT f.station_name) AS stations
FROM firsts f JOIN catalog c USING (station_name)
GROUP BY 1, 2
"""

STATION_ATTRIBUTE_CONFLICTS_SQL = """
WITH long AS (
  SELECT station_name, sheet_row, 'state' AS attribute, state AS value FROM station_days WHERE state IS NOT NULL
  UNION ALL SELECT station_name, sheet_row, 'district', district FROM station_days WHERE district IS NOT NULL
  UNION ALL SELECT station_name, sheet_row, 'latitude', CAST(latitude AS VARCHAR) FROM station_days
            WHERE latitude IS NOT NULL AND NOT isnan(latitude)
  UNION ALL SELECT station_name, sheet_row, 'longitude', CAST(longitude AS VARCHAR) FROM station_days
            WHERE longitude IS NOT NULL AND NOT isnan(longitude)
  UNION ALL SELECT station_name, sheet_row, 'elevation', CAST(elevation AS VARCHAR) FROM station_days
            WHERE elevation IS NOT NULL AND NOT isnan(elevation)
), per AS (
  SELECT station_name, attribute, count(DISTINCT value) AS values,
         arg_min(value, sheet_row) AS chosen, count(*) AS n
  FROM long GROUP BY 1, 2
)
SELECT p.station_name, p.attribute, p.values, p.chosen,
       (SELECT count(*) FROM long l WHERE l.station_name = p.station_name
          AND l.attribute = p.attribute AND l.value <> p.chosen) AS rows_differing
FROM per p WHERE p.values > 1
"""

STATION_RAIN_CLIMATOLOGY_SQL = """
WITH firsts AS (
  SELECT station_name, date_of_record,
         CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END AS rainfall
  FROM (SELECT *, row_number() OVER (PARTITION BY station_name, date_of_record ORDER BY sheet_row) AS rn
        FROM station_days) WHERE rn = 1
)
SELECT station_name, CAST(month(date_of_record) AS INTEGER) AS month_num,
       count(rainfall) AS days, count(*) FILTER (WHERE rainfall > 1.0) AS rain_days,
       CASE WHEN count(rainfall) > 0
            THEN (count(*) FILTER (WHERE rainfall > 1.0)) / count(rainfall) END AS rain_day_share,
       avg(rainfall) AS mean_rainfall
FROM firsts GROUP BY 1, 2
"""

WET_SPELLS_SQL = """
WITH firsts AS (
  SELECT station_name, date_of_record,
         CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END AS rainfall
  FROM (SELECT *, row_number() OVER (PARTITION BY station_name, date_of_record ORDER BY sheet_row) AS rn
        FROM station_days) WHERE rn = 1
), wet AS (SELECT station_name, date_of_record FROM firsts WHERE rainfall > 1.0),
runs AS (
  SELECT station_name, min(date_of_record) AS start, count(*) AS days
  FROM (SELECT station_name, date_of_record,
               date_of_record - CAST(row_number() OVER (PARTITION BY station_name
                                                        ORDER BY date_of_record) AS INTEGER) AS run
        FROM wet)
  GROUP BY station_name, run
), longest AS (SELECT station_name, max(days) AS mx FROM runs GROUP BY station_name)
SELECT r.station_name, count(*) AS wet_spells, max(r.days) AS longest_spell_days,
       min(CASE WHEN r.days = l.mx THEN r.start END) AS longest_spell_start
FROM runs r JOIN longest l USING (station_name)
GROUP BY r.station_name
"""
