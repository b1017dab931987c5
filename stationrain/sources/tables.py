"""Scans of the station tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from stationrain.functions.measures import nan_to_null
from stationrain.schemas import STATION_DAYS, TABLE_SCHEMAS

# Text that pandas-style CSV exports use for a missing value.
MISSING_MARKERS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "-NaN", "-nan"]


class Tables:
    """The station tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def clean_doubles(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every DOUBLE column."""
    return df.select([
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType)
        else F.col(f.name) for f in df.schema.fields])


def read_daily(spark: SparkSession, path: str, format: str = "parquet",
               schema: T.StructType = STATION_DAYS) -> DataFrame:
    """Scan a daily panel with its declared schema.

    Parquet is read with the schema directly.  CSV is read as text and each
    column is cast to its declared type; missing-value markers and text that
    does not cast become null.  In both cases NaN becomes null.
    """
    if format == "parquet":
        return clean_doubles(spark.read.schema(schema).parquet(path))
    if format != "csv":
        raise ValueError(f"unsupported format {format!r}")
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    cols = []
    for f in schema.fields:
        if f.name in raw.columns:
            text = F.col(f"`{f.name}`")
            if isinstance(f.dataType, T.StringType):
                cols.append(F.when(text.isin(MISSING_MARKERS), None).otherwise(text).alias(f.name))
            else:
                cols.append(F.when(F.trim(text).isin(MISSING_MARKERS), None)
                            .otherwise(F.trim(text)).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return clean_doubles(raw.select(cols))


def read_labels(labels: DataFrame, column: str = "original") -> DataFrame:
    """Distinct non-null labels of an allow-list, exactly as written."""
    return labels.select(F.col(column).alias("original")).where(F.col("original").isNotNull()).distinct()


def read_mapping(spark: SparkSession, path: str, column: str = "original",
                 format: str = "parquet") -> DataFrame:
    """Distinct labels of an allow-list file (CSV with header, or Parquet)."""
    if format == "csv":
        df = spark.read.option("header", True).csv(path)
    else:
        df = spark.read.parquet(path)
    return read_labels(df.select(F.col(column).cast("string").alias(column)), column)


def completed_stations(spark: SparkSession, path: str, format: str = "parquet",
                       column: str = "station_name") -> DataFrame:
    """Distinct non-null stations with at least one row in an output table.

    A missing output means nothing is done yet: the result is empty, not an error.
    """
    empty = spark.createDataFrame([], T.StructType([T.StructField("station_name", T.StringType())]))
    try:
        if format == "csv":
            df = spark.read.option("header", True).csv(path)
        else:
            df = spark.read.parquet(path)
        # Resolve the column now so that a missing folder fails here.
        df = df.select(F.col(column).cast("string").alias("station_name"))
        df.schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return empty
        raise
    return stations_of(df)


def stations_of(df: DataFrame) -> DataFrame:
    """Distinct non-null ``station_name`` values of a table."""
    return df.select("station_name").where(F.col("station_name").isNotNull()).distinct()


# Reference SQL (DuckDB).
READ_DAILY_PANEL_SQL = """
SELECT sheet_row, date_of_record, month, season, station_name, state, district,
""" + ",\n".join(
    f"       CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    for c in ["avg_temp", "min_temp", "max_temp", "wind_speed", "air_pressure", "elevation",
              "latitude", "longitude", "rainfall"]) + "\nFROM station_days\n"

STATION_LABELS_SQL = "SELECT DISTINCT original FROM station_allowlist WHERE original IS NOT NULL"
STATE_LABELS_SQL = "SELECT DISTINCT original FROM state_allowlist WHERE original IS NOT NULL"
COMPLETED_STATIONS_SQL = ("SELECT DISTINCT station_name FROM humidity_cache "
                          "WHERE station_name IS NOT NULL")
