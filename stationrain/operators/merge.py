"""Keep-first merges, set differences and ordered listings.

"First" is always explicit: every keep-first takes an ordering, and ties are
broken on the row values, so results never depend on partitioning.  The
keep-first is an aggregation (``min`` of a struct led by the ordering), which
combines map-side before the shuffle, instead of a window that would sort
every row of a key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationrain.schemas import KEY
from stationrain.sources.tables import stations_of


def keep_first(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The first whole row per key under ``order`` (ascending), ties broken on values."""
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranked = df.select(*keys, F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                                       *[F.col(c) for c in rest]).alias("_r"))
    first = ranked.groupBy(*keys).agg(F.min("_r").alias("_r"))
    return first.select(*[F.col(k) for k in keys], *[F.col("_r")[c].alias(c) for c in rest]) \
        .select(*df.columns)


def union_batches(*frames: DataFrame, priority: str = "_batch") -> DataFrame:
    """Union by column name, earlier inputs first; ``priority`` records the input index."""
    out = None
    for i, f in enumerate(frames):
        f = f.withColumn(priority, F.lit(i))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out


def dedupe_humidity_cache(cache: DataFrame) -> DataFrame:
    """One cache row per station and day: the first appended (earliest ``cached_at``)."""
    return keep_first(cache, KEY, ["cached_at"])


def join_humidity(panel: DataFrame, daily_humidity: DataFrame) -> DataFrame:
    """Attach humidity and dew point to every panel row by station and day.

    ``daily_humidity`` must be unique per key (see ``dedupe_humidity_cache``),
    so the panel keeps its row count; unmatched rows get nulls.
    """
    right = daily_humidity.select(*KEY, "humidity", "dew_point")
    return panel.join(right, KEY, "left").select(*panel.columns, "humidity", "dew_point")


def missing_stations(stations: DataFrame, with_data: DataFrame) -> DataFrame:
    """Stations of ``stations`` that have no row in ``with_data``."""
    return stations_of(stations).join(stations_of(with_data), "station_name", "left_anti")


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in a global order without a single-task window.

    The rows are range-partitioned and sorted once and checkpointed together
    with their partition and in-partition index, so the counting pass and
    the final pass see the same partitions.  A row's position is the number
    of rows in earlier partitions (a table with one row per partition) plus
    its place in its own partition.  The result is in global order: its
    partitions are the sorted ranges, each sorted by position.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_id", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    ordered = ordered.withColumn("_part", F.shiftright("_id", 33)) \
        .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
                        .cast("long"))
            .drop("_id", "_part", "_local", "_offset")
            .sortWithinPartitions(name))


def sort_history(panel: DataFrame) -> DataFrame:
    """The panel ordered by station, then day (nulls last), then sheet row,
    with each row's 1-based position."""
    order = [F.col("station_name").asc_nulls_last(), F.col("date_of_record").asc_nulls_last(),
             F.col("sheet_row").asc_nulls_last()]
    return with_position(panel, order).select(
        "position", "sheet_row", "station_name", "date_of_record", "rainfall")


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    """Rows with humidity, all rows, their share and stations with no humidity."""
    per_station = enriched.groupBy("station_name").agg(
        F.count("humidity").alias("h"), F.count(F.lit(1)).alias("n"))
    return per_station.agg(
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("with_humidity"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        F.try_divide(F.sum("h").cast("double"), F.sum("n").cast("double")).alias("share"),
        F.count_if(F.col("h") == 0).alias("stations_without"))


# Reference SQL (DuckDB).
DEDUPE_HUMIDITY_CACHE_SQL = """
SELECT date_of_record, station_name, humidity, dew_point, cached_at
FROM (SELECT *, row_number() OVER (PARTITION BY station_name, date_of_record
                                   ORDER BY cached_at, humidity NULLS FIRST, dew_point NULLS FIRST) AS rn
      FROM humidity_cache)
WHERE rn = 1
"""

JOIN_HUMIDITY_SQL = f"""
WITH h AS ({DEDUPE_HUMIDITY_CACHE_SQL})
SELECT p.sheet_row, p.station_name, p.date_of_record, h.humidity, h.dew_point
FROM station_days p LEFT JOIN h
  ON p.station_name = h.station_name AND p.date_of_record = h.date_of_record
"""

SORT_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY station_name NULLS LAST, date_of_record NULLS LAST,
                                   sheet_row NULLS LAST) AS position,
       sheet_row, station_name, date_of_record, rainfall
FROM station_days
"""
