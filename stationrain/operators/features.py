"""Model features: complete rows, derived columns, label codes and the split.

Feature preparation exists once and serves training, evaluation and serving.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationrain.functions.calendar import date_features
from stationrain.functions.measures import nan_to_null, temp_range
from stationrain.operators.merge import keep_first
from stationrain.operators.quality import drop_incomplete
from stationrain.schemas import ENRICHED_COLUMNS, KEY, PANEL_COLUMNS

# Model inputs in model order.  Categorical labels are replaced by codes.
FEATURES_17 = ["avg_temp", "min_temp", "max_temp", "temp_range", "humidity", "dew_point",
               "wind_speed", "air_pressure", "elevation", "latitude", "longitude",
               "season", "state", "district", "year", "month_num", "day_of_year"]
FEATURES_15 = [f for f in FEATURES_17 if f not in ("humidity", "dew_point")]
LAGS = ["rain_yesterday", "rain_mean_7"]
FEATURE_SETS = {"17": FEATURES_17, "15": FEATURES_15, "19": FEATURES_17 + LAGS}
#: The features that each variable of the archive gives.
FETCHED = {"temperature": ["avg_temp", "min_temp", "max_temp", "temp_range"], "pressure": ["air_pressure"],
           "wind": ["wind_speed"], "humidity": ["humidity", "dew_point"]}
#: Feature sets without those of one variable.
WITHOUT = {variable: f"17 without {variable}" for variable in FETCHED}
FEATURE_SETS |= {WITHOUT[v]: [f for f in FEATURES_17 if f not in names] for v, names in FETCHED.items()}
DATA_COLUMNS = {"17": ENRICHED_COLUMNS, "15": PANEL_COLUMNS, "19": ENRICHED_COLUMNS}
CATEGORICAL = ["season", "state", "district"]
LABEL = "rainfall"
SPLIT_SEED = 42
TEST_SIZE = 0.2


def code_column(name: str) -> str:
    return f"{name}_code" if name in CATEGORICAL else name


def vector_columns(feature_set: str) -> list[str]:
    """Column names fed to the model, categorical features as their codes."""
    return [code_column(f) for f in FEATURE_SETS[feature_set]]


def with_derived(df: DataFrame, date: Column | None = None) -> DataFrame:
    """Add ``temp_range`` and the date-part features."""
    d = date if date is not None else F.col("date_of_record")
    parts = date_features(d)
    return df.withColumns({
        "temp_range": temp_range(F.col("max_temp"), F.col("min_temp")),
        "year": parts["year"], "month_num": parts["month_num"],
        "day_of_year": parts["day_of_year"]})


def prepare_rows(panel: DataFrame, feature_set: str = "17") -> DataFrame:
    """Complete rows (no null or NaN in any data column) with derived features
    and the label; repeated keys stay separate rows."""
    complete = drop_incomplete(panel, DATA_COLUMNS[feature_set])
    return with_derived(complete).withColumn("label", F.col(LABEL))


def pinned(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the checkpoint folder.  Used where a plan
    reads the same derived rows several times (label codes per column plus
    the rows themselves), which would otherwise re-derive them each time."""
    return df.checkpoint(eager=True)


def label_codes(prepared: DataFrame, columns: list[str] = CATEGORICAL,
                pin: bool = True) -> DataFrame:
    """Code 0..k-1 per distinct label of each categorical column, in ascending
    string order.  The window is partitioned by column and holds distinct
    labels only."""
    if pin:
        prepared = pinned(prepared)
    parts = [prepared.select(F.lit(c).alias("column_name"), F.col(c).alias("label")).distinct()
             for c in columns]
    labels = parts[0]
    for p in parts[1:]:
        labels = labels.unionByName(p)
    w = Window.partitionBy("column_name").orderBy("label")
    return labels.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_codes(df: DataFrame, codes: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Add ``<column>_code`` columns from a label-code table (inner joins:
    labels without a code drop out; callers check counts where that matters).

    Seasons and states are few, so a shuffle join would crowd all rows into a
    few tasks: their codes are broadcast.  Districts grow with the stations;
    their join is planned from measured sizes.
    """
    out = df
    for c in columns:
        table = codes.where(F.col("column_name") == c).select(
            F.col("label").alias(c), F.col("code").alias(code_column(c)))
        out = out.join(table if c == "district" else F.broadcast(table), c)
    return out


def feature_table(prepared: DataFrame, feature_set: str = "17") -> DataFrame:
    """sheet_row, the ordered features (codes for labels) and the label.
    The prepared rows are read four times (three code tables and the rows),
    so they are materialised once first."""
    prepared = pinned(prepared)
    coded = apply_codes(prepared, label_codes(prepared, pin=False))
    return coded.select("sheet_row", *vector_columns(feature_set), "label")


def rain_lags(panel: DataFrame) -> DataFrame:
    """Rainfall of the day before each row, and the mean of the seven days before.

    A station's day counts once, by its first row in the sheet; missing days and
    values are left out.  A window holds one row per day of a station, which the
    calendar bounds, however often a day is repeated.
    """
    days = keep_first(panel.select("sheet_row", *KEY, nan_to_null(F.col(LABEL)).alias("rain")), KEY, ["sheet_row"])
    by_day = Window.partitionBy("station_name").orderBy(F.unix_date("date_of_record"))
    lags = days.select(*KEY, F.max("rain").over(by_day.rangeBetween(-1, -1)).alias("rain_yesterday"),
                       F.avg("rain").over(by_day.rangeBetween(-7, -1)).alias("rain_mean_7"))
    return panel.select("sheet_row", *KEY).join(lags, KEY, "left").select(
        "sheet_row", *KEY, "rain_yesterday", "rain_mean_7")


def with_rain_lags(prepared: DataFrame, panel: DataFrame) -> DataFrame:
    """The prepared rows whose recent rainfall in ``panel`` is known, with it."""
    lags = rain_lags(panel).dropna(subset=LAGS).select("sheet_row", *LAGS)
    return prepared.join(lags, "sheet_row")


RAIN_LAGS_SQL = """
WITH days AS (SELECT station_name, date_of_record,
                     CASE WHEN isnan(arg_min(struct_pack(r := rainfall), sheet_row).r) THEN NULL
                          ELSE arg_min(struct_pack(r := rainfall), sheet_row).r END AS rain
              FROM station_days GROUP BY ALL)
SELECT s.sheet_row, s.station_name, s.date_of_record,
       (SELECT max(rain) FROM days d WHERE d.station_name = s.station_name
          AND d.date_of_record = s.date_of_record - 1) AS rain_yesterday,
       (SELECT avg(rain) FROM days d WHERE d.station_name = s.station_name
          AND d.date_of_record BETWEEN s.date_of_record - 7 AND s.date_of_record - 1) AS rain_mean_7
FROM station_days s
"""


def split_hash(seed: int = SPLIT_SEED) -> Column:
    """A 60-bit hash of the seed and the row's key."""
    text = F.concat_ws("|", F.lit(str(seed)), F.col("station_name"),
                       F.date_format("date_of_record", "yyyy-MM-dd"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def holdout_split(df: DataFrame, seed: int = SPLIT_SEED, test_size: float = TEST_SIZE,
                  exact: bool = False, order: list[str] | None = None) -> DataFrame:
    """Add ``split`` ('train' or 'test').

    By default membership depends only on the seed and (station_name,
    date_of_record): it is stable across runs, does not move when rows are
    added, and rows sharing a key share a split; about ``test_size`` of the
    keys are test rows.  With ``exact=True`` exactly ceil(test_size * rows)
    rows are test rows: those with the smallest hash, ties broken by
    ``order`` (columns that identify a row, default ``sheet_row``).
    """
    if exact:
        return _exact_split(df, seed, test_size, order or ["sheet_row"])
    bound = int(test_size * (1 << 60))
    return df.withColumn("split", F.when(split_hash(seed) < F.lit(bound), "test").otherwise("train"))


_BUCKET_BITS = 16


def _exact_split(df: DataFrame, seed: int, test_size: float, order: list[str]) -> DataFrame:
    """Exact-count split.  Rows are grouped into 2^16 hash buckets; bucket
    sizes (a bounded table) locate the bucket where the test share ends.
    Rows below it are test rows and rows above it train rows without any
    shuffle; only the boundary bucket (about 1/65536 of the rows) is ranked."""
    import math

    hashed = df.withColumn("_h", split_hash(seed)).withColumn(
        "_b", F.shiftright("_h", 60 - _BUCKET_BITS))
    sizes = sorted((r["_b"], r["n"]) for r in hashed.groupBy("_b").agg(
        F.count(F.lit(1)).alias("n")).collect())
    wanted = math.ceil(test_size * sum(n for _, n in sizes))
    boundary, take, seen = -1, 0, 0
    for b, n in sizes:
        if seen + n >= wanted:
            boundary, take = b, wanted - seen
            break
        seen += n
    plain = hashed.where(F.col("_b") != boundary).withColumn(
        "split", F.when(F.col("_b") < boundary, "test").otherwise("train"))
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", *order))
    edge = hashed.where(F.col("_b") == boundary).withColumn(
        "split", F.when(rank <= take, "test").otherwise("train"))
    return plain.unionByName(edge).drop("_h", "_b")


# Reference SQL (DuckDB).
LABEL_CODES_SQL_TEMPLATE = """WITH rows AS ({rows})
SELECT column_name, label, CAST(row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT 'season' AS column_name, season AS label FROM rows
      UNION SELECT DISTINCT 'state', state FROM rows
      UNION SELECT DISTINCT 'district', district FROM rows)
"""

HOLDOUT_SPLIT_SQL_TEMPLATE = """WITH rows AS ({rows})
SELECT sheet_row, station_name, date_of_record,
       CASE WHEN ('0x' || substr(md5('42|' || station_name || '|' || strftime(date_of_record, '%Y-%m-%d')), 1, 15))::BIGINT
                 < CAST(0.2 * 1152921504606846976 AS BIGINT) THEN 'test' ELSE 'train' END AS split
FROM rows
"""


def _complete_sql(columns: list[str]) -> str:
    doubles = {"avg_temp", "min_temp", "max_temp", "wind_speed", "air_pressure", "elevation",
               "latitude", "longitude", "rainfall", "humidity", "dew_point"}
    return " AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in doubles else "")
                        for c in columns)


def _feature_sql(source_cte: str, source: str, feature_set: str) -> str:
    rows = f"SELECT * FROM {source} WHERE {_complete_sql(DATA_COLUMNS[feature_set])}"
    derived = {"temp_range": "max_temp - min_temp AS temp_range",
               "season": "sc.code AS season_code", "state": "tc.code AS state_code",
               "district": "dc.code AS district_code",
               "year": "CAST(year(date_of_record) AS INTEGER) AS year",
               "month_num": "CAST(month(date_of_record) AS INTEGER) AS month_num",
               "day_of_year": "CAST(dayofyear(date_of_record) AS INTEGER) AS day_of_year"}
    cols = ", ".join(derived.get(f, f"r.{f}") for f in FEATURE_SETS[feature_set])
    codes = LABEL_CODES_SQL_TEMPLATE.format(rows="SELECT * FROM rows").replace(
        "WITH rows AS (SELECT * FROM rows)", "WITH r0 AS (SELECT 1)", 1)
    return f"""
WITH {source_cte + ',' if source_cte else ''} rows AS ({rows}), codes AS ({codes})
SELECT r.sheet_row, {cols}, r.rainfall AS label
FROM rows r
JOIN codes sc ON sc.column_name = 'season' AND sc.label = r.season
JOIN codes tc ON tc.column_name = 'state' AND tc.label = r.state
JOIN codes dc ON dc.column_name = 'district' AND dc.label = r.district
"""


def _reference_sql():
    from stationrain.plans.enrich import ENRICHED_PANEL_CTE

    complete17 = f"SELECT * FROM enriched WHERE {_complete_sql(DATA_COLUMNS['17'])}"
    return {
        "feature_table": _feature_sql(ENRICHED_PANEL_CTE, "enriched", "17"),
        "feature_table_legacy": _feature_sql("", "station_days", "15"),
        "label_codes": f"WITH {ENRICHED_PANEL_CTE} " + LABEL_CODES_SQL_TEMPLATE.format(
            rows=complete17).replace("WITH rows AS", ", rows AS", 1).lstrip(),
        "holdout_split": f"WITH {ENRICHED_PANEL_CTE} " + HOLDOUT_SPLIT_SQL_TEMPLATE.format(
            rows=complete17).replace("WITH rows AS", ", rows AS", 1).lstrip(),
    }


_SQL = _reference_sql()
FEATURE_TABLE_SQL = _SQL["feature_table"]
FEATURE_TABLE_LEGACY_SQL = _SQL["feature_table_legacy"]
LABEL_CODES_SQL = _SQL["label_codes"]
HOLDOUT_SPLIT_SQL = _SQL["holdout_split"]
