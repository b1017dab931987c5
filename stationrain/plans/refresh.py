"""Keeping the training panel and the rainfall model up to date.

The panel is extended in time from hourly readings, and each of its days gets
humidity from the first source that covers it: the humidity cache, landed
humidity payloads for stations without a cache row, then the hourly readings
themselves, without which recent days could not be trained on.  Days already
published keep their values; a run adds days or changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationrain.operators.catalog import ARCHIVE_LAG_DAYS
from stationrain.operators.features import CATEGORICAL
from stationrain.operators.merge import enrichment_coverage, join_humidity, keep_first
from stationrain.operators.metrics import regression_metrics
from stationrain.operators.model import RainModel, save_model
from stationrain.operators.rollup import DAILY_HUMIDITY_SQL, daily_humidity
from stationrain.plans.enrich import ENRICHED_PANEL_CTE, humidity_sources
from stationrain.plans.top_up import TOP_UP_PANEL_SQL, new_rows
from stationrain.schemas import ENRICHED_COLUMNS, KEY, PANEL_COLUMNS
from stationrain.sources.sinks import (append_table, new_version, publish_added, publish_with_backup,
                                       published_versions, read_published)


def humidity_by_day(panel: DataFrame, cache: DataFrame, payloads: DataFrame,
                    hourly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Humidity and dew point per station and day, both from the first source that
    has a row for it, and the payloads to set aside."""
    sources = humidity_sources(panel, cache, payloads)
    columns = [*KEY, "humidity", "dew_point"]
    ranked = sources.daily.select(*columns, F.lit(0).alias("_source")).unionByName(
        daily_humidity(hourly).select(*columns, F.lit(1).alias("_source")))
    return keep_first(ranked, KEY, ["_source"]).drop("_source"), sources.rejects


def refresh_panel(spark: SparkSession, first_panel: DataFrame, hourly: DataFrame, cache: DataFrame,
                  payloads: DataFrame, station_labels: DataFrame, state_labels: DataFrame, as_of: dt.date,
                  publish_path: str, rejects_path: str, lag_days: int = ARCHIVE_LAG_DAYS) -> dict:
    """Publish the training panel under ``publish_path`` as of a date; the versions
    before stay there as backups.

    The first run starts from ``first_panel``, later ones from the published
    version, to which they add days.  Without new days nothing is published.
    Returns the added rows, rows with humidity, all rows and the stations without any.
    """
    started = bool(published_versions(spark, publish_path))
    history = read_published(spark, publish_path) if started else first_panel
    days = new_rows(history, hourly, station_labels, state_labels, as_of, lag_days).join(
        history.select(*KEY), KEY, "left_anti").select(F.lit(None).cast("long").alias("sheet_row"), *PANEL_COLUMNS)
    added = days.checkpoint()
    report = {"as_of": as_of.isoformat(), "added_rows": added.count()}
    if not started or report["added_rows"]:
        rows = added if started else keep_first(
            history.select("sheet_row", *PANEL_COLUMNS), KEY, ["sheet_row"]).unionByName(added)
        humidity, rejects = humidity_by_day(history, cache, payloads, hourly)
        append_table(rejects.withColumn("set_aside_at", F.localtimestamp()), rejects_path)
        rows = join_humidity(rows, humidity)
        (publish_added if started else publish_with_backup)(rows.select("sheet_row", *ENRICHED_COLUMNS), publish_path)
    return report | enrichment_coverage(read_published(spark, publish_path)).first().asDict()


REFRESH_TRAINING_PANEL_SQL = f"""
WITH {ENRICHED_PANEL_CTE},
panel AS ({TOP_UP_PANEL_SQL}),
archive AS ({DAILY_HUMIDITY_SQL})
SELECT p.*, CASE WHEN d.station_name IS NULL THEN a.humidity ELSE d.humidity END AS humidity,
       CASE WHEN d.station_name IS NULL THEN a.dew_point ELSE d.dew_point END AS dew_point
FROM panel p
LEFT JOIN daily d ON d.station_name = p.station_name AND d.date_of_record = p.date_of_record
LEFT JOIN archive a ON a.station_name = p.station_name AND a.date_of_record = p.date_of_record
"""


def known_rows(prepared: DataFrame, models: list[RainModel]) -> DataFrame:
    """The rows whose labels all models have codes for."""
    for model in models:
        codes = model.label_codes(prepared.sparkSession)
        for name in CATEGORICAL:
            labels = codes.where(F.col("column_name") == name).select(F.col("label").alias(name))
            prepared = prepared.join(labels, name, "left_semi")
    return prepared


def contest(current: RainModel, new: RainModel, prepared: DataFrame, publish_root: str) -> DataFrame:
    """Errors of both models on the test rows of ``prepared`` that both can judge.

    The new model is saved as the latest version under ``publish_root`` unless its
    error is the larger one; then nothing is written.  The model it replaces is
    never touched.
    """
    spark = prepared.sparkSession
    test = known_rows(prepared.where("split = 'test'"), [current, new]).checkpoint()
    reports = [regression_metrics(model.predict(test), by=[]).select(
        F.lit(name).alias("model"), F.col("rows").alias("test_rows"), "mae", "rmse", "r2")
        for name, model in (("current", current), ("new", new))]
    report = reports[0].unionByName(reports[1]).checkpoint()
    errors = {r["model"]: r["rmse"] for r in report.collect()}
    better = errors["new"] is None or errors["new"] <= errors["current"]
    if better:
        save_model(new, new_version(publish_root))
    return report.withColumn("published", F.col("model") == F.lit("new" if better else "current"))
