"""The rainfall model: label encoders, feature assembly and a regression forest.

The model is a stock MLlib ``PipelineModel`` (``StringIndexer``,
``SQLTransformer``, ``VectorAssembler`` and a forest or boosted trees), so
it loads with the engine's own code.  The encoders are fitted on all
prepared rows and the trees on the training rows only.  A bundle folder
holds the pipeline plus its metadata, label codes and importances.

A forest has more nodes the more rows it learned from.  A large one is trained,
stored and applied a group of trees at a time, so that Spark's driver never holds
it whole; each group is a forest of its own that Spark loads by itself.  One that
would take many groups is grown by Spark's tasks instead and stored as a table of
nodes (see ``operators.forest``).
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationrain.operators.features import (CATEGORICAL, FEATURE_SETS, SPLIT_SEED, TEST_SIZE,
                                            code_column, vector_columns)
from stationrain.operators.forest import Forest, Growth, THRESHOLD_ROWS, candidates, grow_forest
from stationrain.session import ensure_checkpoint_dir


@dataclass
class ForestSettings:
    """Regression-forest settings; ``features_per_split`` defaults to
    floor(sqrt(number of features))."""
    num_trees: int = 150
    max_depth: int = 16
    min_rows_per_leaf: int = 20
    features_per_split: int | None = None
    seed: int = 42
    max_bins: int = 32
    partitions: int | None = None
    # Caching node ids per row avoids shipping deep trees to executors on
    # every pass; the histogram budget sets how many nodes share one pass.
    cache_node_ids: bool = True
    checkpoint_interval: int = 10
    max_memory_mb: int = 512
    # Tree nodes of one group; training takes about 1.5 KB of the driver's memory for each.
    nodes_at_once: int = 100_000
    # A forest that would take more groups is grown by Spark's tasks.
    most_groups: int = 4

    def most_nodes(self, rows: int) -> int:
        """Nodes that a tree over ``rows`` rows can't exceed."""
        return max(1, 2 * min(2 ** self.max_depth, rows // self.min_rows_per_leaf))

    def regressor(self, n_features: int) -> tuple[RandomForestRegressor, dict]:
        """The estimator and what a saved model tells about it."""
        k = self.features_per_split or int(math.floor(math.sqrt(n_features)))
        forest = RandomForestRegressor(
            featuresCol="features", labelCol="label", predictionCol="prediction",
            numTrees=self.num_trees, maxDepth=self.max_depth,
            minInstancesPerNode=self.min_rows_per_leaf, featureSubsetStrategy=str(k),
            maxBins=self.max_bins, seed=self.seed, cacheNodeIds=self.cache_node_ids,
            checkpointInterval=self.checkpoint_interval, maxMemoryInMB=self.max_memory_mb)
        return forest, {"num_trees": self.num_trees, "max_depth": self.max_depth,
                        "min_rows_per_leaf": self.min_rows_per_leaf, "features_per_split": k}


@dataclass
class BoostingSettings:
    """Gradient-boosted trees: each round fits a shallow tree to what the rounds
    before left over, and adds ``step`` of it."""
    rounds: int = 30
    max_depth: int = 3
    min_rows_per_leaf: int = 20
    step: float = 0.2
    seed: int = 42
    partitions: int | None = None

    def regressor(self, n_features: int) -> tuple[GBTRegressor, dict]:
        """The estimator and what a saved model tells about it."""
        boosted = GBTRegressor(
            featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=self.rounds,
            maxDepth=self.max_depth, minInstancesPerNode=self.min_rows_per_leaf, stepSize=self.step,
            seed=self.seed, maxMemoryInMB=512)
        return boosted, {"rounds": self.rounds, "max_depth": self.max_depth,
                         "min_rows_per_leaf": self.min_rows_per_leaf, "step": self.step}


@dataclass
class TreeGroups:
    """A forest stored as several: where, the trees of each, and its importances."""
    folder: str
    trees: list[int]
    importances: list[float]

    def load(self, spark: SparkSession, number: int) -> RandomForestRegressionModel:
        return RandomForestRegressionModel.read().session(spark).load(f"{self.folder}/{number:03d}")

    def save(self, spark: SparkSession, folder: str) -> None:
        for k in range(len(self.trees)):
            self.load(spark, k).write().save(f"{folder}/{k:03d}")

    def described(self) -> dict:
        return {"tree_groups": self.trees, "importances": self.importances}

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the mean over the trees of all groups."""
        total, parts = F.lit(0.0), [f"_trees_{k}" for k in range(len(self.trees))]
        for k, (part, trees) in enumerate(zip(parts, self.trees)):
            df = self.load(df.sparkSession, k).setPredictionCol(part).transform(df)
            total += F.col(part) * trees
        return df.withColumn("prediction", total / sum(self.trees)).drop(*parts)


@dataclass
class RainModel:
    """A fitted pipeline with the feature set, split settings and codes.

    The trees are the pipeline's last stage, or stored in ``groups``.
    """
    pipeline: PipelineModel
    feature_set: str
    split_seed: int = SPLIT_SEED
    test_size: float = TEST_SIZE
    extra: dict = field(default_factory=dict)
    groups: TreeGroups | Forest | None = None

    @property
    def features(self) -> list[str]:
        return FEATURE_SETS[self.feature_set]

    @property
    def forest(self):
        return self.pipeline.stages[-1]

    def encode(self, df: DataFrame) -> DataFrame:
        """Apply the encoders and assemble features; an unseen label fails."""
        return PipelineModel(self.pipeline.stages[:ENCODER_STAGES]).transform(df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``: the mean over trees, not clipped or rounded."""
        scored = self.pipeline.transform(df)
        if self.groups:
            scored = self.groups.apply(scored)
        return scored.drop("features", *[f"{c}_idx" for c in CATEGORICAL])

    def label_codes(self, spark: SparkSession) -> DataFrame:
        """The encoders as (column_name, label, code)."""
        indexer = self.pipeline.stages[0]
        rows = [(c, label, i) for c, labels in zip(CATEGORICAL, indexer.labelsArray)
                for i, label in enumerate(labels)]
        return spark.createDataFrame(rows, "column_name string, label string, code int")

    def importance(self, spark: SparkSession) -> DataFrame:
        """Impurity-based importance per named feature, ranked, all features."""
        values = self.groups.importances if self.groups else self.forest.featureImportances.toArray().tolist()
        raw = spark.createDataFrame([(f, float(v)) for f, v in zip(self.features, values)],
                                    "feature string, importance double")
        return rank_importance(raw)


def rank_importance(importance: DataFrame) -> DataFrame:
    """Rank features by importance, descending, ties by name; all features kept.

    The table has one row per model feature, so a single ordered window is fine.
    """
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return importance.select(F.row_number().over(w).cast("int").alias("rank"),
                             "feature", "importance").orderBy("rank")


def fit_indexer(prepared: DataFrame) -> StringIndexerModel:
    """The label encoders of all prepared rows, codes in ascending string order."""
    return StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                         stringOrderType="alphabetAsc", handleInvalid="error").fit(prepared)


#: Stages before the trees.
ENCODER_STAGES = 3


def encoder_stages(indexer: StringIndexerModel, feature_set: str):
    """The stages that turn labels into a feature vector."""
    # Codes enter the forest as ordinal numbers, not as categories.
    casts = ", ".join(f"CAST({c}_idx AS INT) AS {code_column(c)}" for c in CATEGORICAL)
    to_int = SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")
    assembler = VectorAssembler(inputCols=vector_columns(feature_set), outputCol="features",
                                handleInvalid="error")
    return [indexer, to_int, assembler]


TRAINING_PARTITION_ROWS = 500_000


def fit_rain_model(prepared: DataFrame, feature_set: str = "17",
                   settings: ForestSettings | BoostingSettings | None = None,
                   indexer: StringIndexerModel | None = None) -> RainModel:
    """Fit encoders on all rows of ``prepared`` (or take a fitted ``indexer``) and
    the trees on its ``split == 'train'`` rows.

    The training rows are hash-partitioned and sorted on their key and sheet
    row, so that the forest does not depend on how the input happened to be
    partitioned, and copies of one key still spread over partitions.
    """
    settings = settings or ForestSettings()
    stages = encoder_stages(indexer or fit_indexer(prepared), feature_set)
    encode = PipelineModel(stages)
    rows = prepared.where(F.col("split") == "train")
    # From the data alone: the forest's sampling depends on the partitions.
    n_rows = rows.count()
    n_parts = settings.partitions or max(8, math.ceil(n_rows / TRAINING_PARTITION_ROWS))
    key = ["station_name", "date_of_record", "sheet_row"]
    encoded = encode.transform(rows).select(*key, "features", "label")
    train = encoded.repartition(n_parts, *key).sortWithinPartitions(*key)
    n_features = len(FEATURE_SETS[feature_set])
    regressor, described = settings.regressor(n_features)
    most_nodes = settings.num_trees * settings.most_nodes(n_rows) if isinstance(settings, ForestSettings) else 0
    if most_nodes and most_nodes > settings.most_groups * settings.nodes_at_once:
        return RainModel(encode, feature_set, extra=described, groups=fit_by_tasks(encoded, settings, n_features, n_rows))
    if most_nodes and most_nodes > settings.nodes_at_once:
        groups = fit_in_groups(train.checkpoint(), settings, n_features, settings.most_nodes(n_rows))
        return RainModel(encode, feature_set, extra=described, groups=groups)
    return RainModel(PipelineModel([*stages, regressor.fit(train)]), feature_set, extra=described)


def fit_in_groups(train: DataFrame, settings: ForestSettings, n_features: int, tree_nodes: int) -> TreeGroups:
    """Train the forest's trees in groups of ``nodes_at_once`` nodes and store each.

    ``tree_nodes`` is what a tree may have at most; after the first group, the size
    of the trees so far tells how many fit into the next one.
    """
    folder = f"{ensure_checkpoint_dir(train.sparkSession)}/stationrain/trees-{uuid.uuid4().hex}"
    trees, nodes, importances = [], 0, [0.0] * n_features
    while (done := sum(trees)) < settings.num_trees:
        size = min(settings.num_trees - done, max(1, int(settings.nodes_at_once // tree_nodes)))
        # Groups draw their rows and features independently.
        group = replace(settings, num_trees=size, seed=settings.seed + 1_000_003 * done)
        forest = group.regressor(n_features)[0].fit(train)
        forest.write().save(f"{folder}/{len(trees):03d}")
        importances = [a + float(b) * size / settings.num_trees
                       for a, b in zip(importances, forest.featureImportances.toArray())]
        trees.append(size)
        nodes += forest.totalNumNodes
        tree_nodes = 1.1 * nodes / sum(trees)
        del forest  # frees it on the driver too
    return TreeGroups(folder, trees, importances)


def fit_by_tasks(train: DataFrame, settings: ForestSettings, n_features: int, n_rows: int) -> Forest:
    """Grow the forest's trees by Spark's tasks and store them."""
    # A row's random number comes from its content, not from its place in a partition,
    # so rows are dealt such that all cores have the same share.
    cores, values = train.sparkSession.sparkContext.defaultParallelism, vector_to_array("features")
    parts = settings.partitions or cores * math.ceil(max(2, n_rows / TRAINING_PARTITION_ROWS / cores))
    rows = train.repartition(parts, "station_name", "date_of_record", "sheet_row").select(F.xxhash64("station_name", "date_of_record", "sheet_row", "label", values).alias("number"),
                        values.alias("features"), "label").checkpoint()
    # As in Spark's own forests, a part of the rows gives the candidate thresholds.
    share = min(1.0, THRESHOLD_ROWS / n_rows)
    some = rows.where(F.pmod(F.xxhash64("number"), F.lit(1 << 30)) < int(share * (1 << 30))).select("features").toArrow()
    some = some["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    total, low, high = rows.agg(F.sum(F.abs("label")), F.min("label"), F.max("label")).first()
    how = Growth(settings.max_depth, settings.min_rows_per_leaf,
                 settings.features_per_split or int(math.sqrt(n_features)), settings.seed,
                 [candidates(column, settings.max_bins) for column in some.T],
                 # The sum of all drawn labels stays below 2 ** 53 units.
                 2.0 ** (math.ceil(math.log2(4 * total + 1)) - 52), low, high)
    folder = f"{ensure_checkpoint_dir(train.sparkSession)}/stationrain/trees-{uuid.uuid4().hex}"
    return grow_forest(rows, settings.num_trees, how, n_rows, folder)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The most recent complete bundle under ``root`` (its metadata is
    written last), or ``root`` itself when it holds a bundle directly."""
    from stationrain.sources.sinks import path_exists

    if path_exists(spark, f"{root}/meta"):
        return root
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(base) if st.isDirectory()
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "meta")))
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def save_model(model: RainModel, path: str) -> None:
    """Write the bundle into the new folder ``path``: pipeline, label codes,
    importances and, last, the metadata that marks the bundle complete.
    Existing bundles are never replaced; save each version to its own folder
    (see ``sources.sinks.new_version``)."""
    spark = SparkSession.getActiveSession()
    model.pipeline.write().save(f"{path}/pipeline")
    stored = {}
    if model.groups:
        model.groups.save(spark, f"{path}/trees")
        stored = model.groups.described()
    model.label_codes(spark).coalesce(1).write.parquet(f"{path}/label_codes")
    model.importance(spark).coalesce(1).write.parquet(f"{path}/importance")
    meta = {"feature_set": model.feature_set, "features": model.features,
            "split_seed": model.split_seed, "test_size": model.test_size, **stored, **model.extra}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.parquet(f"{path}/meta")


def load_model(path: str, spark: SparkSession | None = None) -> RainModel:
    """Read a bundle written by ``save_model``; ``path`` may also be a folder
    of versions, in which case the latest complete one is read."""
    spark = spark or SparkSession.getActiveSession()
    resolved = latest_version(spark, path)
    if resolved is None:
        raise FileNotFoundError(f"no saved model under {path}")
    path = resolved
    pipeline = PipelineModel.read().session(spark).load(f"{path}/pipeline")
    meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
    groups = None
    for key, stored in (("tree_groups", TreeGroups), ("grown_trees", Forest)):
        if key in meta:
            groups = stored(f"{path}/trees", meta[key], meta["importances"])
    extra = {k: v for k, v in meta.items() if k not in (
        "feature_set", "features", "split_seed", "test_size", "tree_groups", "grown_trees", "importances")}
    return RainModel(pipeline, meta["feature_set"], meta["split_seed"], meta["test_size"], extra, groups)
