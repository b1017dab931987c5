"""Ready-to-run jobs over a folder of station tables.

Every function here takes a ``SparkSession`` and the folder holding the
tables (``<folder>/<table>.parquet``) and returns a ``DataFrame``.  Jobs that
write (backfills, enrichment, top-ups, models, streams) keep their outputs
in a working folder under ``spark.checkpoint.dir`` that is specific to the
input folder, so a second run resumes from the first one's state.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationrain.operators import catalog as cat
from stationrain.operators import features as feat
from stationrain.operators import merge, quality, rollup
from stationrain.operators.model import (ForestSettings, RainModel, fit_rain_model, latest_version,
                                         load_model)
from stationrain.operators.serving import (SCORED_COLUMNS, SCORED_SCHEMA, feature_rows,
                                           serving_rows)
from stationrain.plans import (archive, backfill, enrich, live_model, monitoring, refresh, repair, scoring,
                               top_up, training)
from stationrain.schemas import (ARCHIVE_VARIABLES, DAILY_PANEL, ENRICHED_COLUMNS, PANEL_COLUMNS,
                                 STATION_DAYS)
from stationrain.session import workspace
from stationrain.sources import payloads as pay
from stationrain.sources.sinks import (append_table, log_report, path_exists, publish_with_backup,
                                       published_versions, read_published)
from stationrain.sources.tables import Tables, completed_stations as completed, read_daily, \
    read_labels
from stationrain.streaming.common import read_sink
from stationrain.streaming.forecasts import publish_forecasts, read_forecasts
from stationrain.streaming.ingest import HUMIDITY_ROWS, ingest_stream, read_ingested
from stationrain.streaming.scoring import score_stream

TOP_UP_AS_OF = dt.date(2025, 1, 7)
SCORED_STREAM_COLUMNS = SCORED_COLUMNS
# Landed files that one micro-batch takes, so that a backlog is worked off in parts.
FILES_PER_BATCH = 1000
_log = logging.getLogger(__name__)


# ---------------------------------------------------------------- inputs

def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_daily(spark, _tables(spark, folder).path("station_days"))


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.station_catalog(_panel(spark, folder))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cat.validate_stations(_catalog(spark, folder), t.station_allowlist, t.state_allowlist)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return enrich.enriched_panel(t.station_days, t.humidity_cache, t.archive_payloads)


def _prepared(spark: SparkSession, folder: str, feature_set: str) -> DataFrame:
    panel = _enriched(spark, folder) if feature_set == "17" else _tables(spark, folder).station_days
    return training.prepared_split(panel, feature_set)


def _bundle_path(spark: SparkSession, folder: str, feature_set: str) -> str:
    return workspace(spark, folder, "models", f"rain{feature_set}")


# Loaded models, one per Spark application and bundle folder, with the version read.
_LOADED: dict[tuple[str, str], tuple[str, RainModel]] = {}


def _remember(spark: SparkSession, path: str, version: str, model: RainModel) -> RainModel:
    _LOADED[(spark.sparkContext.applicationId, path)] = (version, model)
    return model


def _model(spark: SparkSession, folder: str, feature_set: str = "17") -> RainModel:
    """The latest saved model for these tables; without one, training runs first
    and is logged."""
    path = _bundle_path(spark, folder, feature_set)
    key = (spark.sparkContext.applicationId, path)
    saved = latest_version(spark, path)
    if key in _LOADED and saved is not None and _LOADED[key][0] == saved:
        return _LOADED[key][1]
    if saved is None:
        _log.warning("no saved model under %s: training one first", path)
        training.train(_prepared(spark, folder, feature_set), feature_set, path, ForestSettings())
        saved = latest_version(spark, path)
    return _remember(spark, path, saved, load_model(saved, spark))


# ---------------------------------------------------------------- scans and labels

def read_daily_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The daily panel with its declared schema; NaN becomes null."""
    return _panel(spark, folder).select(*STATION_DAYS.fieldNames())


def station_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labels of the station allow-list, exactly as written."""
    return read_labels(_tables(spark, folder).station_allowlist)


def state_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labels of the state allow-list, exactly as written."""
    return read_labels(_tables(spark, folder).state_allowlist)


def completed_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with at least one row in the humidity cache (the output resumed here)."""
    return completed(spark, _tables(spark, folder).path("humidity_cache"))


def _report(spark: SparkSession, folder: str, job: str, report: dict) -> None:
    log_report(spark, report, workspace(spark, folder, job, "reports"))


def run_reports(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """``reported_at`` and the counts (JSON) of all runs of ``job``: ``backfill``,
    ``enrich``, ``top_up``, ``training_panel`` or ``repair``."""
    return spark.read.parquet(workspace(spark, folder, job, "reports")).orderBy("reported_at")


# ---------------------------------------------------------------- payloads

def _set_aside(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> None:
    """Log rows that a job set aside, with their reason and when, for inspection."""
    append_table(rows.withColumn("set_aside_at", F.localtimestamp()),
                 workspace(spark, folder, name, "set_aside"))


def _decode_archive(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    rows, rejects = pay.decode_archive(_tables(spark, folder).archive_payloads, kind)
    _set_aside(spark, folder, f"decode_{kind}", rejects)
    return rows.select("payload_id", "station_name", "time", *ARCHIVE_VARIABLES[kind])


def decode_archive_weather(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered hourly weather reading of the good payloads;
    bad payloads are stored aside with their reason."""
    return _decode_archive(spark, folder, "weather")


def decode_archive_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered hourly humidity reading of the good payloads;
    bad payloads are stored aside with their reason."""
    return _decode_archive(spark, folder, "humidity")


def payload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every landed payload (ok, empty, null, unparseable, ragged)."""
    return pay.payload_audit(_tables(spark, folder).archive_payloads)


def decode_live_flat(spark: SparkSession, folder: str) -> DataFrame:
    """The seven live measures of each first-provider response."""
    return pay.decode_live_flat(_tables(spark, folder).live_flat)


def decode_live_nested(spark: SparkSession, folder: str) -> DataFrame:
    """The seven live measures of each second-provider request."""
    return pay.decode_live_nested(_tables(spark, folder).live_nested)


# ---------------------------------------------------------------- rollups

def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather per station and local day from hourly readings."""
    return rollup.daily_weather(_tables(spark, folder).hourly_readings)


def daily_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean humidity and dew point per station and local day."""
    return rollup.daily_humidity(_tables(spark, folder).hourly_readings)


def hourly_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of each station-day of hourly readings."""
    return rollup.hourly_day_coverage(_tables(spark, folder).hourly_readings)


# ---------------------------------------------------------------- catalog and plans

def station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per panel station with first non-null attributes and its day range."""
    return _catalog(spark, folder)


def validate_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog stations whose name and state are both allow-listed."""
    return _valid(spark, folder).drop("rows")


def pending_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Valid stations without a row in the humidity cache."""
    return cat.pending_stations(_valid(spark, folder), _tables(spark, folder).humidity_cache)


def already_fetched_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Valid stations already present in the humidity cache."""
    return cat.already_fetched(_valid(spark, folder), _tables(spark, folder).humidity_cache)


def catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Allow-list sizes and station counts of a run resumed against the humidity cache."""
    t = _tables(spark, folder)
    return cat.catalog_audit(_catalog(spark, folder), t.station_allowlist, t.state_allowlist,
                             t.humidity_cache)


def plan_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed backfill range for every valid station."""
    return cat.plan_backfill(_valid(spark, folder))


def plan_top_up(spark: SparkSession, folder: str) -> DataFrame:
    """Days still to fetch per valid station as of the top-up date."""
    return cat.plan_top_up(_valid(spark, folder), TOP_UP_AS_OF)


def plan_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """History range of every station with no cached humidity."""
    return cat.plan_enrichment(_catalog(spark, folder), _tables(spark, folder).humidity_cache)


def archive_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Archive request descriptions for the top-up and the enrichment plans."""
    return cat.archive_requests({"weather": plan_top_up(spark, folder),
                                 "humidity": plan_enrichment(spark, folder)})


def live_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request descriptions for both live providers per location."""
    return cat.live_requests(_tables(spark, folder).locations)


# ---------------------------------------------------------------- panel reports

def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct stations and day range of the panel."""
    return quality.dataset_summary(_panel(spark, folder))


def dataset_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and approximate distinct stations and locations of the largest tables."""
    t = _tables(spark, folder)
    return quality.dataset_summary_approx(t.hourly_readings, t.live_flat)


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows with a value in every data column."""
    return quality.drop_incomplete(_panel(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar labels and date parts of each panel row."""
    return quality.calendar_features(_tables(spark, folder).station_days)


def rain_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Rain-day flag per panel row at the 1.0 mm evaluation threshold."""
    return quality.rain_flags(_tables(spark, folder).station_days)


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing days inside each station's history."""
    return quality.history_gaps(_tables(spark, folder).station_days)


def station_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose rows disagree on an attribute."""
    return quality.station_attribute_conflicts(_panel(spark, folder))


def panel_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Panel keys with several rows and whether the copies differ."""
    return quality.panel_duplicate_keys(_tables(spark, folder).station_days)


def state_season_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    """Days, rain days and mean rainfall per catalog state and season."""
    return quality.state_season_rainfall(_panel(spark, folder))


def station_rain_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's monthly rain normal over its whole history."""
    return quality.station_rain_climatology(_tables(spark, folder).station_days)


def wet_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive rain days per station: count, longest and its start."""
    return quality.wet_spells(_tables(spark, folder).station_days)


def live_request_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: stale, undecodable and repeated first-provider requests."""
    from stationrain.operators.serving import request_staleness

    return request_staleness(pay.decode_live_flat(_tables(spark, folder).live_flat))


def sort_history(spark: SparkSession, folder: str) -> DataFrame:
    """The panel in published order with positions."""
    return merge.sort_history(_tables(spark, folder).station_days)


# ---------------------------------------------------------------- humidity

def dedupe_humidity_cache(spark: SparkSession, folder: str) -> DataFrame:
    """First appended cache row per station and day."""
    return merge.dedupe_humidity_cache(_tables(spark, folder).humidity_cache)


def join_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Each panel row with the first cached humidity of its key."""
    t = _tables(spark, folder)
    joined = merge.join_humidity(t.station_days, merge.dedupe_humidity_cache(t.humidity_cache))
    return joined.select("sheet_row", "station_name", "date_of_record", "humidity", "dew_point")


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the enriched panel received humidity."""
    return merge.enrichment_coverage(_enriched(spark, folder))


def missing_humidity_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted panel stations without any humidity after enrichment."""
    t = _tables(spark, folder)
    panel = t.station_days
    sources = enrich.humidity_sources(panel, t.humidity_cache, t.archive_payloads)
    missing = merge.missing_stations(panel, sources.daily)
    return merge.with_position(missing, [F.col("station_name")]).select(
        "position", "station_name")


def enrich_daily_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Run the enrichment job and return the enriched panel it wrote."""
    t = _tables(spark, folder)
    ws = workspace(spark, folder, "enrich")
    added = f"{ws}/humidity_cache_added"
    cache = t.humidity_cache
    if path_exists(spark, added):
        cache = cache.unionByName(spark.read.parquet(added).select(*cache.columns))
    out = f"{ws}/daily_enriched"
    _report(spark, folder, "enrich", enrich.enrich_daily(
        spark, t.station_days, cache, t.archive_payloads, out, added, f"{ws}/payloads_set_aside"))
    return read_published(spark, out)


# ---------------------------------------------------------------- backfill and top-up

def build_daily_panel(spark: SparkSession, folder: str, start: dt.date = cat.BACKFILL_START,
                      end: dt.date = cat.BACKFILL_END) -> DataFrame:
    """Run the resumable backfill of the days from ``start`` to ``end`` into the working
    folder of that range and return the panel."""
    t = _tables(spark, folder)
    out = workspace(spark, folder, "backfill", f"daily_panel_{start}_{end}")
    _report(spark, folder, "backfill", backfill.build_daily(
        spark, t.hourly_readings, _panel(spark, folder), t.station_allowlist, t.state_allowlist, out, start, end))
    return read_sink(spark, out, DAILY_PANEL)


def backfill_in_rounds(spark: SparkSession, folder: str, stations_per_round: int = 2) -> DataFrame:
    """Run the backfill a bounded batch of stations per round; same end state."""
    t = _tables(spark, folder)
    out = workspace(spark, folder, "backfill_rounds", "daily_panel")
    backfill.backfill_in_rounds(spark, t.hourly_readings, _panel(spark, folder),
                                t.station_allowlist, t.state_allowlist, out, stations_per_round)
    return read_sink(spark, out, DAILY_PANEL)


def _top_up_inputs(spark: SparkSession, folder: str, history: DataFrame, as_of: dt.date) -> top_up.TopUp:
    t = _tables(spark, folder)
    return top_up.top_up_rows(history, t.hourly_readings, t.station_allowlist,
                              t.state_allowlist, as_of)


def top_up_panel(spark: SparkSession, folder: str, as_of: dt.date = TOP_UP_AS_OF) -> DataFrame:
    """Top the published panel up to the archive's lag before ``as_of``, keeping a
    backup, and return it in order."""
    t = _tables(spark, folder)
    ws = workspace(spark, folder, "top_up")
    published = f"{ws}/panel"
    _report(spark, folder, "top_up", top_up.top_up(
        spark, t.station_days, t.hourly_readings, t.station_allowlist, t.state_allowlist, as_of, published))
    if not published_versions(spark, published):
        return t.station_days.select(*PANEL_COLUMNS)
    return read_published(spark, published).select(*PANEL_COLUMNS).orderBy("station_name", "date_of_record")


def refresh_training_panel(spark: SparkSession, folder: str, as_of: dt.date = TOP_UP_AS_OF) -> DataFrame:
    """The panel up to the archive's lag before ``as_of``, each day with humidity from
    whichever source covers it; the version before stays as a backup."""
    t = _tables(spark, folder)
    ws = workspace(spark, folder, "training_panel")
    _report(spark, folder, "training_panel", refresh.refresh_panel(
        spark, t.station_days, t.hourly_readings, t.humidity_cache, t.archive_payloads, t.station_allowlist,
        t.state_allowlist, as_of, f"{ws}/panel", f"{ws}/payloads_set_aside"))
    return read_published(spark, f"{ws}/panel").select(*ENRICHED_COLUMNS)


def repair_panel_history(spark: SparkSession, folder: str) -> DataFrame:
    """The panel with its missing days and values taken from the hourly archive and
    the station catalog; the versions before stay as backups."""
    t = _tables(spark, folder)
    published = workspace(spark, folder, "repair", "panel")
    _report(spark, folder, "repair", repair.repair_panel(
        t.station_days, t.hourly_readings, t.station_allowlist, t.state_allowlist, published))
    return read_published(spark, published)


def update_hourly_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour's latest weather and humidity, from stored readings and landed payloads."""
    t = _tables(spark, folder)
    ws = workspace(spark, folder, "hourly_archive")
    archive.update_archive(t.hourly_readings, t.archive_payloads, f"{ws}/hours", f"{ws}/payloads_set_aside")
    return read_published(spark, f"{ws}/hours")


def merge_audit(spark: SparkSession, folder: str, as_of: dt.date = TOP_UP_AS_OF) -> DataFrame:
    """Counts the top-up reports for the panel as given."""
    return top_up.merge_audit(_top_up_inputs(spark, folder, _tables(spark, folder).station_days, as_of))


def publish_with_backup_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the panel as read as a new table version, keeping the previous one."""
    published = workspace(spark, folder, "publish", "panel")
    publish_with_backup(_tables(spark, folder).station_days, published)
    return read_published(spark, published)


# ---------------------------------------------------------------- features and model

def label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code per season, state and district label of the complete enriched rows."""
    return feat.label_codes(feat.prepare_rows(_enriched(spark, folder), "17"))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 ordered model features and the label per complete enriched row."""
    return feat.feature_table(feat.prepare_rows(_enriched(spark, folder), "17"), "17")


def feature_table_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 legacy features and the label per complete panel row."""
    return feat.feature_table(feat.prepare_rows(_tables(spark, folder).station_days, "15"), "15")


def rain_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Yesterday's rainfall and the mean of the seven days before, per panel row."""
    return feat.rain_lags(_tables(spark, folder).station_days)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 80/20 split of the complete enriched rows."""
    return _prepared(spark, folder, "17").select(
        "sheet_row", "station_name", "date_of_record", "split")


def _train(spark: SparkSession, folder: str, feature_set: str) -> DataFrame:
    path = _bundle_path(spark, folder, feature_set)
    model, report = training.train(_prepared(spark, folder, feature_set), feature_set, path)
    _remember(spark, path, latest_version(spark, path), model)
    return report


def train_rain_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the 17-feature forest; fit quality per split."""
    return _train(spark, folder, "17")


def train_rain_model_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the 15-feature forest under its own name; fit quality per split."""
    return _train(spark, folder, "15")


def evaluate_rain_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Amount errors per split of the saved model, without refitting."""
    return training.evaluate_amount(_model(spark, folder), _prepared(spark, folder, "17"))


def evaluate_rain_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Rain versus no rain scores per split of the saved model."""
    return training.evaluate_occurrence(_model(spark, folder), _prepared(spark, folder, "17"))


def choose_rain_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Rain versus no rain under the live, the evaluation and the best cut-off, which
    is stored with the saved model."""
    model = _model(spark, folder)
    saved = latest_version(spark, _bundle_path(spark, folder, "17"))
    return training.compare_cutoffs(model, _prepared(spark, folder, "17"), f"{saved}/rain_cutoffs")


def value_of_fetched_variables(spark: SparkSession, folder: str) -> DataFrame:
    """What each variable of the archive adds to the rainfall model."""
    return training.value_of_variables(_prepared(spark, folder, "17"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance ranking of the saved 17-feature model."""
    _model(spark, folder)
    saved = latest_version(spark, _bundle_path(spark, folder, "17"))
    return spark.read.parquet(f"{saved}/importance").select(
        "rank", "feature", "importance").orderBy("rank")


def predict_panel_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction of the saved model per complete enriched row."""
    return training.predictions(_model(spark, folder), _prepared(spark, folder, "17"))


def station_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station test error of the saved model."""
    return training.station_errors(_model(spark, folder), _prepared(spark, folder, "17"))


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the model before saving and after loading it in a fresh session."""
    model = _model(spark, folder)
    return training.round_trip(spark, model, _prepared(spark, folder, "17"),
                               workspace(spark, folder, "models", "round_trip_rain17"))


def compare_rain_models(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of forests and boosted trees, with and without recent rainfall, on the
    same rows; the best one is saved apart from the model in use."""
    prepared = feat.with_rain_lags(_prepared(spark, folder, "17"), _tables(spark, folder).station_days)
    return training.compare(prepared, workspace(spark, folder, "models", "best_candidate"))


def refresh_rain_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the panel brought up to date, compare with the model in use on rows
    that neither learned from, and publish the new model unless it is worse."""
    current = _model(spark, folder)
    panel = refresh_training_panel(spark, folder).withColumn("sheet_row", F.lit(None).cast("long"))
    prepared = training.prepared_split(panel, "17").checkpoint()
    return refresh.contest(current, fit_rain_model(prepared, "17"), prepared,
                           workspace(spark, folder, "models", "refreshed"))


def train_live_rain_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model that learns from single hours, as live scoring feeds it;
    its errors and those of the model in use, per hour of the day."""
    rows = live_model.hourly_rows(_tables(spark, folder).hourly_readings, _catalog(spark, folder))
    return live_model.train_on_hours(_model(spark, folder), rows, workspace(spark, folder, "models", "live"))


def backtest_rain_model(spark: SparkSession, folder: str) -> DataFrame:
    """Errors in each year of a forest that learned from all earlier years."""
    return monitoring.backtest(feat.prepare_rows(_enriched(spark, folder), "17"))


# ---------------------------------------------------------------- live scoring

def _live(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = _tables(spark, folder)
    return {"flat": t.live_flat, "nested": t.live_nested}


def live_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Where live conditions differ from the rows that the model learned from."""
    return monitoring.live_feature_drift(_live(spark, folder), feat.prepare_rows(_enriched(spark, folder), "17"))


def forecast_error_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of live predictions against the archived rainfall, by hours left in the day."""
    t = _tables(spark, folder)
    return monitoring.live_forecast_errors(_model(spark, folder), _live(spark, folder), t.locations,
                                           t.location_stations, t.archive_payloads)


def live_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Serving feature rows of first-provider requests, before scoring."""
    t = _tables(spark, folder)
    rows, _ = serving_rows(pay.decode_live_flat(t.live_flat), t.locations)
    return feature_rows(_model(spark, folder), rows)


def _score_live(spark: SparkSession, folder: str, provider: str) -> DataFrame:
    t = _tables(spark, folder)
    live = t.live_flat if provider == "flat" else t.live_nested
    scored, quarantine = scoring.score_live(_model(spark, folder), live, t.locations, provider)
    _set_aside(spark, folder, f"score_{provider}", quarantine)
    return scored


def score_live_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted rainfall and verdict per decodable first-provider request;
    the others are stored in a quarantine table with their reason."""
    return _score_live(spark, folder, "flat")


def score_live_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted rainfall and verdict per decodable second-provider request;
    the others are stored in a quarantine table with their reason."""
    return _score_live(spark, folder, "nested")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _scored_stream(spark: SparkSession, folder: str, provider: str) -> DataFrame:
    t = _tables(spark, folder)
    table = "live_flat" if provider == "flat" else "live_nested"
    ws = workspace(spark, folder, f"score_{provider}_stream")
    _run(score_stream(spark, t.folder, f"{table}.parquet", provider, _model(spark, folder),
                      t.locations, f"{ws}/scored", f"{ws}/quarantine", f"{ws}/_checkpoint"))
    if not path_exists(spark, f"{ws}/scored"):
        return spark.createDataFrame([], SCORED_SCHEMA)
    return spark.read.parquet(f"{ws}/scored").select(*SCORED_STREAM_COLUMNS)


def score_live_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score first-provider requests as a stream; the scored rows written so far."""
    return _scored_stream(spark, folder, "flat")


def score_nested_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score second-provider requests as a stream; the scored rows written so far."""
    return _scored_stream(spark, folder, "nested")


def publish_place_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the requests of both providers into one current forecast per place and
    day; requests that can't be scored are stored aside with their reason."""
    ws = workspace(spark, folder, "place_forecasts")
    t = _tables(spark, folder)
    _run(publish_forecasts(spark, t.folder, _model(spark, folder), t.locations, f"{ws}/forecasts", f"{ws}/quarantine"))
    return read_forecasts(spark, f"{ws}/forecasts")


def ingest_weather_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed weather payloads into new panel rows; the rows appended so far."""
    t = _tables(spark, folder)
    ws = workspace(spark, folder, "ingest_weather")
    valid = _valid(spark, folder).checkpoint()
    _run(ingest_stream(spark, t.folder, "archive_payloads.parquet", "weather",
                       t.station_days, f"{ws}/panel_added", f"{ws}/set_aside",
                       f"{ws}/_checkpoint", valid=valid, files_per_batch=FILES_PER_BATCH))
    return read_ingested(spark, f"{ws}/panel_added", DAILY_PANEL)


def ingest_humidity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed humidity payloads into new cache rows; the rows appended so far."""
    t = _tables(spark, folder)
    ws = workspace(spark, folder, "ingest_humidity")
    _run(ingest_stream(spark, t.folder, "archive_payloads.parquet", "humidity",
                       t.humidity_cache, f"{ws}/cache_added", f"{ws}/set_aside",
                       f"{ws}/_checkpoint", files_per_batch=FILES_PER_BATCH))
    return read_ingested(spark, f"{ws}/cache_added", HUMIDITY_ROWS)

