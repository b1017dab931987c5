"""Rollup of hourly readings to one row per station and local day.

A reading delivered more than once for a station and hour counts once: the
delivery with the latest ``fetched_at`` wins, then the larger ``reading_id``.
The keep-latest step is an aggregation per (station, hour) that combines
map-side, so even an hour delivered a huge number of times reaches the
shuffle as one row per map task; the daily aggregation then shuffles about
one row per station-day and map task.  A station that holds a large share
of all readings still spreads over its days and hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrain.functions.measures import nan_to_null, round_tenth, tenths_mean, tenths_sum

WEATHER_VARIABLES = ["temperature_2m", "pressure_msl", "wind_speed_10m", "precipitation"]
HUMIDITY_VARIABLES = ["relative_humidity_2m", "dew_point_2m"]


def latest_readings(hourly: DataFrame, variables: list[str],
                    order: tuple[str, ...] = ("fetched_at", "reading_id"),
                    prefer: str = "max") -> DataFrame:
    """One reading per station and time, with its local day.

    ``order`` ranks deliveries of the same hour; ``prefer`` says whether the
    largest (``max``) or the smallest (``min``) rank wins.
    """
    pick = F.max if prefer == "max" else F.min
    r = (hourly.where(F.col("station_name").isNotNull() & F.col("time").isNotNull())
         .select("station_name", "time", *order,
                 *[nan_to_null(F.col(v)).alias(v) for v in variables])
         .withColumn("date_of_record", F.to_date("time")))
    chosen = r.groupBy("station_name", "date_of_record", "time").agg(
        pick(F.struct(*order, *variables)).alias("_r"))
    return chosen.select("station_name", "date_of_record", "time",
                         *[F.col("_r")[v].alias(v) for v in variables])


def daily_weather_of(readings: DataFrame, keys: tuple[str, ...] = ("station_name", "date_of_record"),
                     no_rain_reading: float | None = 0.0) -> DataFrame:
    """Daily weather from already de-duplicated readings, grouped by ``keys``.

    Means ignore nulls and are null without values; rainfall is the sum,
    ``no_rain_reading`` when the day has no precipitation reading.  Partial days
    are kept.
    """
    return readings.groupBy(*keys).agg(
        tenths_mean(F.col("temperature_2m")).alias("avg_temp"),
        round_tenth(F.min("temperature_2m")).alias("min_temp"),
        round_tenth(F.max("temperature_2m")).alias("max_temp"),
        tenths_mean(F.col("wind_speed_10m")).alias("wind_speed"),
        tenths_mean(F.col("pressure_msl")).alias("air_pressure"),
        tenths_sum(F.col("precipitation"), no_rain_reading).alias("rainfall"),
        F.count(F.lit(1)).alias("readings"))


def daily_weather(hourly: DataFrame) -> DataFrame:
    """Daily weather per station and local day, with the number of readings."""
    return daily_weather_of(latest_readings(hourly, WEATHER_VARIABLES))


def daily_humidity_of(readings: DataFrame, keys: tuple[str, ...] = ("station_name", "date_of_record")
                      ) -> DataFrame:
    """Daily mean humidity and dew point from de-duplicated readings."""
    return readings.groupBy(*keys).agg(
        tenths_mean(F.col("relative_humidity_2m")).alias("humidity"),
        tenths_mean(F.col("dew_point_2m")).alias("dew_point"))


def daily_humidity(hourly: DataFrame) -> DataFrame:
    """Daily mean relative humidity and dew point per station and local day."""
    return daily_humidity_of(latest_readings(hourly, HUMIDITY_VARIABLES))


def hourly_day_coverage(hourly: DataFrame) -> DataFrame:
    """Completeness of each station-day of hourly readings.

    deliveries: rows; hours: distinct times; redelivered: the difference;
    revised: hours delivered with differing values (null equals null, NaN
    equals NaN); temp/precip/humidity_hours: hours whose chosen reading has a
    value for that measure.  Two aggregations, both partial-aggregatable.
    """
    measures = WEATHER_VARIABLES + HUMIDITY_VARIABLES
    r = (hourly.where(F.col("station_name").isNotNull() & F.col("time").isNotNull())
         .withColumn("date_of_record", F.to_date("time")))
    values = F.struct(*[F.col(m) for m in measures])
    per_hour = r.groupBy("station_name", "date_of_record", "time").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(values).alias("lo"),
        F.max(values).alias("hi"),
        F.max(F.struct("fetched_at", "reading_id", *measures)).alias("chosen"))
    return per_hour.groupBy("station_name", "date_of_record").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("hours"),
        (F.sum("n") - F.count(F.lit(1))).alias("redelivered"),
        F.count_if(~F.col("lo").eqNullSafe(F.col("hi"))).alias("revised"),
        F.count(nan_to_null(F.col("chosen.temperature_2m"))).alias("temp_hours"),
        F.count(nan_to_null(F.col("chosen.precipitation"))).alias("precip_hours"),
        F.count(nan_to_null(F.col("chosen.relative_humidity_2m"))).alias("humidity_hours"))


# Reference SQL (DuckDB) for the daily weather rollup.  Readings are summed as
# integers in units of 1/10000 and rounded half to even in integer arithmetic.
def _half_even_sql(n: str, d: str) -> str:
    """DuckDB: ``n / d`` rounded half to even, for integers with ``d > 0``."""
    r = f"(((({n}) % ({d})) + ({d})) % ({d}))"
    q = f"((({n}) - {r}) // ({d}))"
    return (f"CASE WHEN 2 * {r} > ({d}) THEN {q} + 1 WHEN 2 * {r} < ({d}) THEN {q} "
            f"ELSE {q} + ((({q}) % 2) + 2) % 2 END")


def _sql_mean(col: str) -> str:
    s = f"sum(CAST(round(CASE WHEN isnan({col}) THEN NULL ELSE {col} END * 100000000) AS BIGINT))"
    n = f"count(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"
    return f"CASE WHEN {n} > 0 THEN ({_half_even_sql(s, f'({n} * 10000000)')}) / 10.0 END"


def _sql_round(expr: str) -> str:
    return f"({_half_even_sql(f'CAST(round(({expr}) * 100000000) AS BIGINT)', '10000000')}) / 10.0"


def _sql_sum(col: str) -> str:
    s = f"sum(CAST(round(CASE WHEN isnan({col}) THEN NULL ELSE {col} END * 100000000) AS BIGINT))"
    return f"coalesce(({_half_even_sql(s, '10000000')}) / 10.0, 0.0)"


def _sql_latest(variables: list[str]) -> str:
    return f"""
    SELECT station_name, CAST(time AS DATE) AS date_of_record, time, {', '.join(variables)}
    FROM (SELECT *, row_number() OVER (PARTITION BY station_name, time
                                       ORDER BY fetched_at DESC, reading_id DESC) AS rn
          FROM hourly_readings WHERE station_name IS NOT NULL AND time IS NOT NULL)
    WHERE rn = 1"""


def _nn(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


DAILY_WEATHER_SQL = f"""
WITH r AS ({_sql_latest(WEATHER_VARIABLES)})
SELECT station_name, date_of_record,
       {_sql_mean('temperature_2m')} AS avg_temp,
       {_sql_round(f"min({_nn('temperature_2m')})")} AS min_temp,
       {_sql_round(f"max({_nn('temperature_2m')})")} AS max_temp,
       {_sql_mean('wind_speed_10m')} AS wind_speed,
       {_sql_mean('pressure_msl')} AS air_pressure,
       {_sql_sum('precipitation')} AS rainfall,
       count(*) AS readings
FROM r GROUP BY station_name, date_of_record
"""

DAILY_HUMIDITY_SQL = f"""
WITH r AS ({_sql_latest(HUMIDITY_VARIABLES)})
SELECT station_name, date_of_record,
       {_sql_mean('relative_humidity_2m')} AS humidity,
       {_sql_mean('dew_point_2m')} AS dew_point
FROM r GROUP BY station_name, date_of_record
"""


def daily_weather_sql(readings: str) -> str:
    """DuckDB daily weather over a relation of de-duplicated readings."""
    return f"""
SELECT station_name, date_of_record,
       {_sql_mean('temperature_2m')} AS avg_temp,
       {_sql_round(f"min({_nn('temperature_2m')})")} AS min_temp,
       {_sql_round(f"max({_nn('temperature_2m')})")} AS max_temp,
       {_sql_mean('wind_speed_10m')} AS wind_speed,
       {_sql_mean('pressure_msl')} AS air_pressure,
       {_sql_sum('precipitation')} AS rainfall,
       count(*) AS readings
FROM {readings} GROUP BY station_name, date_of_record"""


HOURLY_DAY_COVERAGE_SQL = """
WITH r AS (
  SELECT *, CAST(time AS DATE) AS date_of_record,
         row_number() OVER (PARTITION BY station_name, time ORDER BY fetched_at DESC, reading_id DESC) AS rn
  FROM hourly_readings WHERE station_name IS NOT NULL AND time IS NOT NULL
), h AS (
  SELECT station_name, date_of_record, time, count(*) AS n,
         count(DISTINCT (coalesce(CAST(temperature_2m AS VARCHAR), '~'), coalesce(CAST(pressure_msl AS VARCHAR), '~'),
                         coalesce(CAST(wind_speed_10m AS VARCHAR), '~'), coalesce(CAST(precipitation AS VARCHAR), '~'),
                         coalesce(CAST(relative_humidity_2m AS VARCHAR), '~'), coalesce(CAST(dew_point_2m AS VARCHAR), '~'))) AS versions,
         max(CASE WHEN rn = 1 THEN temperature_2m IS NOT NULL AND NOT isnan(temperature_2m) END) AS t,
         max(CASE WHEN rn = 1 THEN precipitation IS NOT NULL AND NOT isnan(precipitation) END) AS p,
         max(CASE WHEN rn = 1 THEN relative_humidity_2m IS NOT NULL AND NOT isnan(relative_humidity_2m) END) AS rh
  FROM r GROUP BY 1, 2, 3)
SELECT station_name, date_of_record, sum(n)::BIGINT AS deliveries, count(*) AS hours,
       (sum(n) - count(*))::BIGINT AS redelivered, count(*) FILTER (WHERE versions > 1) AS revised,
       count(*) FILTER (WHERE t) AS temp_hours,
       count(*) FILTER (WHERE p) AS precip_hours,
       count(*) FILTER (WHERE rh) AS humidity_hours
FROM h GROUP BY 1, 2
"""
