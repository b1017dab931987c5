"""A rainfall model that learns from single hours.

Live scoring feeds the model current readings, while it learned from daily means.
Here each hour of the archive is a learning row with the rainfall of its day, so the
model sees in training what it gets in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrain.functions.calendar import season_of
from stationrain.operators.catalog import CATALOG_ATTRIBUTES
from stationrain.operators.features import LABEL, holdout_split, with_derived
from stationrain.operators.metrics import regression_metrics
from stationrain.operators.model import ForestSettings, RainModel, fit_rain_model, save_model
from stationrain.operators.rollup import HUMIDITY_VARIABLES, WEATHER_VARIABLES, daily_weather_of, latest_readings
from stationrain.plans.refresh import known_rows
from stationrain.schemas import KEY
from stationrain.sources.sinks import new_version

#: Features that an hour's own readings stand for.
HOURLY = {"avg_temp": "temperature_2m", "humidity": "relative_humidity_2m", "dew_point": "dew_point_2m",
          "air_pressure": "pressure_msl", "wind_speed": "wind_speed_10m"}


def hourly_rows(hourly: DataFrame, catalog: DataFrame) -> DataFrame:
    """One learning row per station and time, with its ``hour`` and ``split``.

    Left out are hours without one of the readings, days without any precipitation
    reading and stations without an attribute in ``catalog``.  The split goes by
    station and day, so a day's hours never stand on both sides.
    """
    latest = latest_readings(hourly, WEATHER_VARIABLES + HUMIDITY_VARIABLES)
    daily = daily_weather_of(latest, no_rain_reading=None).where(F.col(LABEL).isNotNull()).select(
        *KEY, "min_temp", "max_temp", F.col(LABEL).alias("label"))
    second = F.hour("time") * 3600 + F.minute("time") * 60 + F.second("time")
    hours = latest.select(*KEY, F.hour("time").alias("hour"), second.cast("long").alias("sheet_row"),
                          *[F.col(reading).alias(feature) for feature, reading in HOURLY.items()]).dropna(subset=[*HOURLY])
    stations = catalog.select("station_name", *CATALOG_ATTRIBUTES).dropna()
    rows = hours.join(daily, KEY).join(stations, "station_name").withColumn(
        "season", season_of(F.month("date_of_record")))
    return holdout_split(with_derived(rows))


def train_on_hours(current: RainModel, rows: DataFrame, save_root: str,
                   settings: ForestSettings | None = None) -> DataFrame:
    """Fit a model on ``rows``, save it as a new version under ``save_root`` and report
    its errors and those of the ``current`` model for each hour of the day.

    Both are judged on the test rows whose labels both know.
    """
    rows = rows.checkpoint()
    live = fit_rain_model(rows, "17", settings)
    save_model(live, new_version(save_root))
    test = known_rows(rows.where("split = 'test'"), [current, live]).checkpoint()
    reports = [regression_metrics(model.predict(test), by=["hour"]).select(
        F.lit(name).alias("model"), "hour", "rows", "mae", "rmse", "r2")
        for name, model in (("current", current), ("live", live))]
    return reports[0].unionByName(reports[1])
