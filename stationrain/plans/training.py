"""Training and evaluation of the rainfall forest.

Training fits on the prepared rows of the ``train`` split and saves the model
bundle; evaluation reloads a bundle, rebuilds the same rows and split and
reports without refitting.  Prepared rows are checkpointed around the fit:
the forest scans them many times, and the checkpoint also cuts the lineage
back to JSON decoding and joins should an executor be lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationrain.functions.measures import rain_flag
from stationrain.operators.features import WITHOUT, holdout_split, prepare_rows
from stationrain.operators.metrics import (classification_metrics, confusion_counts,
                                           regression_metrics, with_gap)
from stationrain.operators.model import (BoostingSettings, ForestSettings, RainModel, fit_indexer,
                                         fit_rain_model, load_model, save_model)
from stationrain.sources.sinks import append_table, new_version


def prepared_split(panel: DataFrame, feature_set: str = "17", seed: int = 42,
                   test_size: float = 0.2) -> DataFrame:
    """Complete rows with derived features, label and split."""
    return holdout_split(prepare_rows(panel, feature_set), seed, test_size)


def train(prepared: DataFrame, feature_set: str, bundle_root: str,
          settings: ForestSettings | None = None) -> tuple[RainModel, DataFrame]:
    """Fit, save the bundle (with its importance ranking) as a new version
    under ``bundle_root`` and report rows, MAE, RMSE and R² per split."""
    prepared = prepared.checkpoint()
    model = fit_rain_model(prepared, feature_set, settings)
    save_model(model, new_version(bundle_root))
    report = regression_metrics(model.predict(prepared)).orderBy("split")
    return model, report


#: Models that are compared: their features and how they learn.
CANDIDATES = {
    "forest": ("17", ForestSettings()),
    "forest_lagged": ("19", ForestSettings()),
    "boosted": ("17", BoostingSettings()),
    "boosted_lagged": ("19", BoostingSettings()),
}


def compare(prepared: DataFrame, best_root: str, candidates: dict = CANDIDATES) -> DataFrame:
    """Fit all candidates on the same training rows, report their errors per split
    and save the one with the lowest test RMSE as a new version under ``best_root``.

    ``prepared`` has the features of all candidates.  Of equal errors the first
    name wins; without test rows no model is best.
    """
    prepared = prepared.checkpoint()
    indexer = fit_indexer(prepared)
    models, reports = {}, []
    for name, (feature_set, settings) in candidates.items():
        models[name] = fit_rain_model(prepared, feature_set, settings, indexer)
        report = with_gap(regression_metrics(models[name].predict(prepared)))
        reports.append(report.select(F.lit(name).alias("model"), "split", "rows", "mae", "rmse", "r2", "gap"))
    report = reduce(DataFrame.unionByName, reports).checkpoint()
    best = report.where("split = 'test' AND rmse IS NOT NULL").orderBy("rmse", "model").first()
    if best is None:
        return report.withColumn("best", F.lit(False))
    save_model(models[best["model"]], new_version(best_root))
    return report.withColumn("best", F.col("model") == best["model"])


def evaluate_amount(model: RainModel, prepared: DataFrame) -> DataFrame:
    """Amount errors per split of a saved model and the train-minus-test R² gap."""
    return with_gap(regression_metrics(model.predict(prepared))).orderBy("split")


def evaluate_occurrence(model: RainModel, prepared: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Rain versus no rain per split: confusion counts and derived scores."""
    scored = model.predict(prepared)
    return classification_metrics(confusion_counts(scored, threshold)).select(
        "split", "tn", "fp", "fn", "tp", "actual_rain_days", "predicted_rain_days", "total",
        "accuracy", "precision", "recall", "f1", "binary_r2").orderBy("split")


#: Amounts above which a day is called rainy: by the live verdict and in evaluations.
CUTOFFS = {"live": 0.0, "evaluation": 1.0}


def best_cutoff(scored: DataFrame, threshold: float = 1.0) -> float:
    """The predicted amount above which calling a day rainy gives the highest F1 on
    the train rows, among ``CUTOFFS`` and all their predictions; the largest if equal.

    A day was rainy above ``threshold``.  Rows are counted for each prediction and
    summed from the highest down, range by range, so no task holds them all.
    """
    spark = scored.sparkSession
    rainy = rain_flag(F.col("label"), threshold)
    fixed = spark.createDataFrame([(c, 0, 0) for c in CUTOFFS.values()], "cutoff double, rainy long, dry long")
    counts = scored.where("split = 'train'").select(
        F.col("prediction").alias("cutoff"), rainy.cast("long").alias("rainy"), (1 - rainy).cast("long").alias("dry"))
    ordered = (counts.unionByName(fixed).groupBy("cutoff").agg(F.sum("rainy").alias("rainy"), F.sum("dry").alias("dry"))
               .orderBy("cutoff").withColumn("_range", F.spark_partition_id()).checkpoint())
    # One row for each range of predictions.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy("_range").agg(F.sum("rainy").alias("_rainy"), F.sum("dry").alias("_dry"))
    starts = ranges.select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_rainy", "_dry")])
    totals = ranges.agg(F.sum("_rainy").alias("rainy"), F.sum("_dry").alias("dry")).first()
    upto = Window.partitionBy("_range").orderBy("cutoff")
    called = ordered.join(F.broadcast(starts), "_range").select(
        "cutoff", (totals["rainy"] - F.col("_rainy") - F.sum("rainy").over(upto)).alias("tp"),
        (totals["dry"] - F.col("_dry") - F.sum("dry").over(upto)).alias("fp"))
    f1 = F.coalesce(F.try_divide(2.0 * F.col("tp"), F.col("tp") + F.col("fp") + totals["rainy"]), F.lit(0.0))
    return called.agg(F.max(F.struct(f1.alias("f1"), "cutoff"))["cutoff"]).first()[0]


def compare_cutoffs(model: RainModel, prepared: DataFrame, store_path: str, threshold: float = 1.0) -> DataFrame:
    """Rain versus no rain per split under ``CUTOFFS`` and the best cut-off, which is
    added to the log of chosen ones under ``store_path``."""
    scored = model.predict(prepared).select("split", "label", "prediction").checkpoint()
    cutoffs = {**CUTOFFS, "chosen": best_cutoff(scored, threshold)}
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(cutoff).alias("cutoff"))
                                for name, cutoff in cutoffs.items()])).alias("_cutoff")
    # As flags, both sides are compared with the same threshold.
    flags = scored.select("split", named, rain_flag(F.col("label"), threshold).alias("label"), "prediction").select(
        "split", "_cutoff.*", "label", (F.col("prediction") > F.col("_cutoff.cutoff")).cast("int").alias("prediction"))
    report = classification_metrics(confusion_counts(flags, 0.5, by=["name", "split", "cutoff"])).select(
        "name", "split", "cutoff", "tn", "fp", "fn", "tp", "precision", "recall", "f1")
    append_table(scored.sparkSession.createDataFrame([(cutoffs["chosen"],)], "cutoff double").withColumn(
        "chosen_at", F.localtimestamp()).coalesce(1), store_path)
    return report


def value_of_variables(prepared: DataFrame, settings: ForestSettings | None = None) -> DataFrame:
    """Test errors of forests that learn from the same rows, each without the
    features of one fetched variable, and how much R² its absence costs."""
    prepared = prepared.checkpoint()
    indexer = fit_indexer(prepared)
    test, reports = prepared.where("split = 'test'"), []
    for left_out, feature_set in {"none": "17", **WITHOUT}.items():
        model = fit_rain_model(prepared, feature_set, settings, indexer)
        reports.append(regression_metrics(model.predict(test), by=[]).select(
            F.lit(left_out).alias("left_out"), F.col("rows").alias("test_rows"), "mae", "rmse", "r2"))
    report = reduce(DataFrame.unionByName, reports).checkpoint()
    full = report.where("left_out = 'none'").first()["r2"]
    return report.withColumn("r2_loss", F.lit(full).cast("double") - F.col("r2"))


def predictions(model: RainModel, prepared: DataFrame) -> DataFrame:
    """sheet_row, split, actual rainfall and the model's prediction."""
    return model.predict(prepared).select(
        "sheet_row", "split", F.col("label").alias("actual"), "prediction")


def station_errors(model: RainModel, prepared: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Per-station test error: rows, MAE, RMSE and confusion counts."""
    # Stored, so that both reports below read one scoring of the panel.
    scored = model.predict(prepared.where(F.col("split") == "test")).select(
        "station_name", "split", "label", "prediction").checkpoint()
    errors = regression_metrics(scored, by=["station_name"]).select(
        "station_name", "rows", "mae", "rmse")
    a = rain_flag(F.col("label"), threshold)
    p = rain_flag(F.col("prediction"), threshold)
    counts = scored.groupBy("station_name").agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"))
    return errors.join(counts, "station_name")


def round_trip(spark: SparkSession, model: RainModel, prepared: DataFrame, path: str) -> DataFrame:
    """Save ``model`` as a new version under ``path``, load it in a fresh
    session and give both predictions per prepared row."""
    path = new_version(path)
    save_model(model, path)
    fresh = spark.newSession()
    loaded = load_model(path, fresh)
    before = model.predict(prepared).select(*prepared.columns, F.col("prediction").alias("prediction_saved"))
    return loaded.predict(before).select(
        "sheet_row", "prediction_saved", F.col("prediction").alias("prediction_loaded"))
