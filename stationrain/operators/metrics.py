"""Evaluation aggregates over scored rows (a label and a prediction).

Sums are taken as decimals, which are exact, so a metric does not change with
partitioning: a reloaded model reports exactly the figures of the run that
trained it.  Each report is one aggregation, grouped by ``split``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationrain.functions.measures import rain_flag

_EXACT = "decimal(38,12)"


def _exact_sum(col: Column) -> Column:
    return F.sum(col.cast(_EXACT)).cast("double")


def r2_of(n: Column, sse: Column, sst: Column) -> Column:
    """R² = 1 - SSE/SST; 1.0 for a perfect fit on constant labels, 0.0 for
    an imperfect one; null below two rows."""
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(sst == 0, F.when(sse == 0, 1.0).otherwise(0.0))
            .otherwise(1.0 - sse / sst))


def regression_metrics(scored: DataFrame, by: list[str] | None = None, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """rows, MAE, RMSE and R² per group."""
    by = by if by is not None else ["split"]
    err = F.col(prediction) - F.col(label)
    y = F.col(label)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        _exact_sum(F.abs(err)).alias("_sae"),
        _exact_sum(err * err).alias("_sse"),
        _exact_sum(y).alias("_sy"),
        _exact_sum(y * y).alias("_syy"),
        (F.min(y) == F.max(y)).alias("_constant"))
    n = F.col("rows").cast("double")
    sst = F.when(F.col("_constant"), 0.0).otherwise(
        F.greatest(F.col("_syy") - F.col("_sy") * F.col("_sy") / n, F.lit(0.0)))
    return agg.select(
        *by, "rows",
        F.try_divide(F.col("_sae"), n).alias("mae"),
        F.sqrt(F.try_divide(F.col("_sse"), n)).alias("rmse"),
        r2_of(F.col("rows"), F.col("_sse"), sst).alias("r2"))


def with_gap(report: DataFrame, metric: str = "r2", name: str = "gap") -> DataFrame:
    """Add train minus test of ``metric`` to every row of a per-split report."""
    # A report has a row for each split, so one window holds it all.
    whole = Window.partitionBy(F.lit(0))
    train, test = (F.max(F.when(F.col("split") == split, F.col(metric))).over(whole)
                   for split in ("train", "test"))
    return report.withColumn(name, train - test)


def confusion_counts(scored: DataFrame, threshold: float = 1.0, by: list[str] | None = None,
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """TN, FP, FN, TP (always present), actual and predicted rain days, total."""
    by = by if by is not None else ["split"]
    a = rain_flag(F.col(label), threshold)
    p = rain_flag(F.col(prediction), threshold)
    agg = scored.groupBy(*by).agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"))
    return agg.withColumns({
        "actual_rain_days": F.col("fn") + F.col("tp"),
        "predicted_rain_days": F.col("fp") + F.col("tp"),
        "total": F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")})


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy; precision, recall and F1 of the rain class (0 when a
    denominator is 0); R² of the 0/1 flags, all from the confusion counts."""
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "total"))
    positives = (fn + tp).cast("double")
    sse = (fp + fn).cast("double")
    sst = positives * (n - fn - tp).cast("double") / n.cast("double")
    return counts.withColumns({
        "accuracy": _ratio(tn + tp, n),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        "binary_r2": r2_of(n, sse, sst)})
