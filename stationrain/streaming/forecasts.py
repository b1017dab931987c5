"""One current rainfall forecast for each place and day, as live requests arrive.

Requests of both providers are read as one stream.  Each micro-batch is scored,
brought down to the newest request of a place and day, and merged with what is
published for the days that it touches; only those days are written again.  The
table's version carries the number of the batch that made it, in the same step, so
a batch replayed after a failure is neither lost nor counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationrain.functions.measures import rain_verdict
from stationrain.operators.model import RainModel
from stationrain.operators.serving import MEASURES, by_known_labels, serving_rows
from stationrain.plans.scoring import DECODERS
from stationrain.schemas import LIVE_FLAT, LIVE_NESTED
from stationrain.sources.sinks import publish_slices, published_progress, published_versions, read_published
from stationrain.streaming.common import file_stream, write_batch

FORECASTS = ("location_id bigint, forecast_date date, provider string, obs_id bigint, requested_at timestamp_ntz, "
             "prediction double, verdict string, requests bigint")
#: Where each provider's requests land and what they look like.
LANDING = {"flat": ("live_flat.parquet", LIVE_FLAT), "nested": ("live_nested.parquet", LIVE_NESTED)}


def latest_forecasts(rows: DataFrame) -> DataFrame:
    """The newest row of each place and day, with all its ``requests`` added up.

    At equal times the first provider wins, then the larger ``obs_id``.
    """
    newest = F.max(F.struct("requested_at", (F.col("provider") == "flat").alias("first_provider"), "obs_id",
                            "provider", "prediction", "verdict")).alias("_newest")
    return rows.groupBy("location_id", "forecast_date").agg(
        newest, F.sum("requests").cast("long").alias("requests")).select(
        "location_id", "forecast_date",
        *[f"_newest.{c}" for c in ("provider", "obs_id", "requested_at", "prediction", "verdict")], "requests")


def score_requests(decoded: DataFrame, model: RainModel, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A forecast row for each request that can be scored, and the others with their
    reason; ``decoded`` names the ``provider`` of each request.

    A place whose labels the model never saw can't be scored.  Its requests are set
    aside too: failing would hold up the forecasts of all other places.
    """
    scored, quarantined = [], []
    for provider in DECODERS:
        rows, quarantine = serving_rows(decoded.where(F.col("provider") == provider), locations)
        rows, unknown = by_known_labels(model, rows)
        scored.append(model.predict(rows).select(
            "location_id", F.to_date("requested_at").alias("forecast_date"), F.lit(provider).alias("provider"), "obs_id",
            "requested_at", "prediction", rain_verdict(F.col("prediction"), 0.0).alias("verdict"),
            F.lit(1).cast("long").alias("requests")))
        quarantined += [aside.select(F.lit(provider).alias("provider"), "obs_id", "reason")
                        for aside in (quarantine, unknown)]
    return reduce(DataFrame.unionByName, scored), reduce(DataFrame.unionByName, quarantined)


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """The current forecasts; empty before the first one."""
    if not published_versions(spark, path):
        return spark.createDataFrame([], FORECASTS)
    return read_published(spark, path)


def publish_forecasts(spark: SparkSession, folder: str, model: RainModel, locations: DataFrame, path: str,
                      quarantine_sink: str, available_now: bool = True,
                      files_per_batch: int | None = 100) -> StreamingQuery:
    """Start keeping the forecasts under ``path`` up to date with requests landing in
    ``folder``.  The stream's progress is stored under ``path`` too: the table and
    its progress belong together."""
    columns = ["obs_id", "location_id", "requested_at", *MEASURES.values(), "ok"]
    requests = reduce(DataFrame.unionByName, [
        DECODERS[provider](file_stream(spark, folder, name, schema, files_per_batch)).select(
            F.lit(provider).alias("provider"), *columns) for provider, (name, schema) in LANDING.items()])

    def process(batch: DataFrame, batch_id: int) -> None:
        done = published_progress(spark, path)
        if done is not None and batch_id <= done:
            return
        # Decoded once, written to two sinks.
        batch = batch.persist()
        try:
            scored, quarantine = score_requests(batch, model, locations)
            write_batch(quarantine, quarantine_sink, batch_id)
            new = latest_forecasts(scored).checkpoint()
            # A list of days is bounded by the calendar, and reaches the scan as a filter.
            days = [r["forecast_date"] for r in new.select("forecast_date").distinct().collect()]
            stored = read_forecasts(spark, path).where(F.col("forecast_date").isin(days))
            publish_slices(latest_forecasts(stored.unionByName(new)), path, "forecast_date", batch_id)
        finally:
            batch.unpersist()

    writer = requests.writeStream.foreachBatch(process).option("checkpointLocation", f"{path}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
