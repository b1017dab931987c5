"""A regression forest of any size, grown and applied by many tasks.

Every tree draws the rows it learns from with replacement.  Nodes with many rows are
split on sums that all tasks add up; once a node's rows fit one task, that task grows
the rest below it.  So no task holds all rows, and Spark's driver holds only the first
splits.  What was learned is a plain table with one row per node, which is applied a
few trees at a time.

Nodes are numbered from the root, 1; below node k are 2k (values up to the threshold)
and 2k + 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationrain.session import share_library

#: Drawn rows of a node that one task takes; each needs about 100 bytes there.
ROWS_AT_ONCE = 1_500_000
#: Trees that are stored together.
TREES_AT_ONCE = 10
#: Nodes that are read and sent to the executors together, if they are more than ``TREES_AT_ONCE`` have.
NODES_AT_ONCE = 500_000
#: Rows from which the candidate thresholds are taken.
THRESHOLD_ROWS = 50_000
#: Rows that are summed together; what is worked out for them stays in the processor's cache.
ROWS_SUMMED = 16_384

NODES = "tree int, node int, feature int, threshold double, value double, gain double"
_FIRST_SPLITS = "tree int, node int, feature int, cut int, value double, gain double, left double, right double"
# How often a row is drawn: the Poisson distribution around 1.
_DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Growth:
    """How trees grow; ``thresholds`` are the candidates of each feature, ascending."""
    max_depth: int
    min_rows: int
    tried: int
    seed: int
    thresholds: list[np.ndarray]
    unit: float
    low: float
    high: float

    @property
    def bins(self) -> int:
        return max(map(len, self.thresholds)) + 1

    def features_tried(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """The features that each node may be split by, drawn for each anew."""
        key = _mixed(np.uint64(self.seed) + _STEP * (np.uint64(tree << 32) + nodes.astype(np.uint64)))
        order = _mixed(key[:, None] + _STEP * np.arange(1, len(self.thresholds) + 1, dtype=np.uint64))
        return np.argsort(order, axis=1)[:, :self.tried]

    def draws(self, tree: int, numbers: np.ndarray) -> np.ndarray:
        """How often ``tree`` draws each row, told by the row's random number alone."""
        start = _mixed(np.array([self.seed + 1_000_003 * (tree + 1)], np.uint64))
        share = (_mixed(numbers ^ start) >> np.uint64(11)) * 2.0 ** -53
        return np.searchsorted(_DRAWN, share, side="right").astype(np.uint8)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers (the last steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def candidates(values: np.ndarray, most: int) -> np.ndarray:
    """Thresholds between the distinct values, or between quantiles if there are over ``most``."""
    distinct = np.unique(values)
    if len(distinct) > most:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, most), method="nearest"))
    return (distinct[1:] + distinct[:-1]) / 2


def label_sums(bins: np.ndarray, draws: np.ndarray, drawn_labels: np.ndarray, at: np.ndarray,
               tried: np.ndarray, n_bins: int) -> np.ndarray:
    """Drawn rows and their labels' sum, by node (``at`` tells a row's), feature tried and bin."""
    nodes, k = tried.shape
    cells = nodes * n_bins
    sums, step = np.zeros((2, k, cells)), max(ROWS_SUMMED, 4 * cells)
    first = np.arange(min(step, len(at))) * bins.shape[1]
    for start in range(0, len(at), step):
        some = slice(start, start + step)
        node, values = at[some], bins[some].ravel()
        for j in range(k):
            cell = node * n_bins + values.take(first[:len(node)] + tried[:, j].take(node))
            sums[0, j] += np.bincount(cell, draws[some], cells)
            sums[1, j] += np.bincount(cell, drawn_labels[some], cells)
    return sums.reshape(2, k, nodes, n_bins).swapaxes(1, 2)


def best_splits(sums: np.ndarray, tried: np.ndarray, min_rows: int) -> dict[str, np.ndarray]:
    """The split of each node that lowers its squared error most; feature -1 without one."""
    n, total = (side[:, 0].sum(axis=-1)[:, None, None] for side in sums)
    left, left_total = sums.cumsum(axis=-1)
    right, right_total = n - left, total - left_total
    allowed = (left >= min_rows) & (right >= min_rows)
    before = total ** 2 / np.maximum(n, 1)
    gain = np.where(allowed, left_total ** 2 / np.maximum(left, 1) + right_total ** 2 / np.maximum(right, 1) - before, 0)
    flat = gain.reshape(len(gain), -1)
    best, each = flat.argmax(axis=1), np.arange(len(gain))
    # Less is rounding.
    found = flat[each, best] > 1e-12 * before[:, 0, 0]
    feature, cut = np.divmod(best, sums.shape[-1])
    return {"feature": np.where(found, tried[each, feature], -1), "cut": cut,
            "gain": np.where(found, flat[each, best], 0.0), "value": total[:, 0, 0] / np.maximum(n[:, 0, 0], 1),
            **{name: side.reshape(len(gain), -1)[each, best] for name, side in (
                ("left", left), ("right", right), ("left_total", left_total), ("right_total", right_total))}}


def grow(bins: np.ndarray, draws: np.ndarray, labels: np.ndarray, tree: int, root: int, how: Growth) -> pa.RecordBatch:
    """All nodes from ``root`` down, for the rows that reach it."""
    draws, drawn_labels = draws.astype(float), draws * labels
    ids, n, total = np.array([root]), np.array([draws.sum()]), np.array([drawn_labels.sum()])
    # The place of each row's node among those that may still be split.
    grown, at = [], np.zeros(len(labels), np.int64)
    for depth in range(root.bit_length() - 1, how.max_depth + 1):
        feature, cut, gain = np.full(len(ids), -1), np.zeros(len(ids), int), np.zeros(len(ids))
        large = (n >= 2 * how.min_rows) & (depth < how.max_depth)
        grown.append((ids, feature, cut, total / n, gain))
        if not large.any():
            break
        tried = how.features_tried(tree, ids[large])
        split = best_splits(label_sums(bins, draws, drawn_labels, at, tried, how.bins), tried, how.min_rows)
        feature[large], cut[large], gain[large] = split["feature"], split["cut"], split["gain"]
        parted = split["feature"] >= 0
        sizes = np.column_stack([split["left"], split["right"]])
        go_on = (sizes >= 2 * how.min_rows) & (depth + 1 < how.max_depth) & parted[:, None]
        places = np.where(go_on.ravel(), np.cumsum(go_on) - 1, -1)
        value = bins.ravel().take(np.arange(len(at)) * bins.shape[1] + np.maximum(split["feature"], 0).take(at))
        at = places.take(2 * at + (value > split["cut"].take(at)))
        stay = np.flatnonzero(at >= 0)
        if len(stay) < len(at):
            bins, draws, drawn_labels, at = (a.take(stay, axis=0) for a in (bins, draws, drawn_labels, at))
        ids = (2 * ids[large][parted][:, None] + [0, 1]).ravel()
        if not len(ids):
            break
        n = sizes[parted].ravel()
        total = np.column_stack([split["left_total"], split["right_total"]])[parted].ravel()
    return node_rows(np.int32(tree), *map(np.concatenate, zip(*grown)), how)


def node_rows(tree, node, feature, cut, value, gain, how: Growth) -> pa.RecordBatch:
    """Nodes as rows of the table, with real thresholds and values within the labels' range."""
    inner = feature >= 0
    threshold = np.full(len(node), np.nan)
    padded = np.array([np.pad(t, (0, how.bins - len(t))) for t in how.thresholds])
    threshold[inner] = padded[feature[inner], cut[inner]]
    return pa.RecordBatch.from_pydict({
        "tree": np.broadcast_to(tree, len(node)).astype(np.int32), "node": node.astype(np.int32),
        "feature": feature.astype(np.int32), "threshold": threshold,
        "value": np.clip(value, how.low, how.high), "gain": gain.astype(float)})


def place(bins: np.ndarray, splits: dict[int, tuple[int, int]]) -> np.ndarray:
    """The node that each row has reached after a tree's first ``splits``."""
    at, rows = np.ones(len(bins), np.int64), np.arange(len(bins))
    if not splits:
        return at
    feature, cut = np.full(2 * max(splits) + 2, -1), np.zeros(2 * max(splits) + 2, int)
    for node, (f, c) in splits.items():
        feature[node], cut[node] = f, c
    while (inner := feature[at] >= 0).any():
        at = np.where(inner, 2 * at + (bins[rows, feature[at]] > cut[at]), at)
    return at


def _binned(batches: Iterator[pa.RecordBatch], how: Growth) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _matrix(batch["features"], len(how.thresholds))
        bins = np.empty(values.shape, np.uint8)
        for k, thresholds in enumerate(how.thresholds):
            bins[:, k] = np.searchsorted(thresholds, values[:, k], side="left")
        # Rounded so that sums are exact, and the same in any order.
        labels = np.rint(batch["label"].to_numpy() / how.unit) * how.unit
        yield pa.RecordBatch.from_pydict({"number": batch["number"], "label": labels, "bins": _blobs(bins)})


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blobs(bins: np.ndarray) -> pa.Array:
    """One binary value for each row of ``bins``."""
    ends = np.arange(len(bins) + 1, dtype=np.int32) * bins.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(bins), [None, pa.py_buffer(ends), pa.py_buffer(bins.tobytes())])


def _rows(batches: Iterator[pa.RecordBatch], how: Growth) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers, labels and bins of a partition's rows."""
    parts = [(b["number"].to_numpy().view(np.uint64), b["label"].to_numpy(),
              np.frombuffer(b"".join(b["bins"].to_pylist()), np.uint8).reshape(-1, len(how.thresholds)))
             for b in batches if b.num_rows]
    if not parts:
        return np.empty(0, np.uint64), np.empty(0), np.empty((0, len(how.thresholds)), np.uint8)
    return tuple(map(np.concatenate, zip(*parts)))


def split_large(rows: DataFrame, splits: list[dict], large: dict[int, list[int]], how: Growth) -> list:
    """The best split of each ``large`` node (by tree), from sums over all partitions."""
    def summed(batches):
        numbers, labels, bins = _rows(batches, how)
        for tree, nodes in large.items():
            draws, at, ids = how.draws(tree, numbers), place(bins, splits[tree]), np.array(sorted(nodes))
            here = np.searchsorted(ids, at)
            chosen = (draws > 0) & (ids[np.minimum(here, len(ids) - 1)] == at)
            sums = label_sums(bins[chosen], draws[chosen], draws[chosen] * labels[chosen], here[chosen],
                              how.features_tried(tree, ids), how.bins)
            yield pa.RecordBatch.from_pydict({
                "tree": np.full(len(ids), tree, np.int32), "node": ids.astype(np.int32),
                "sums": [sums[:, k].tobytes() for k in range(len(ids))]})

    def best(key, table):
        tree, node = (k.as_py() for k in key)
        tried = how.features_tried(tree, np.array([node]))
        sums = sum(np.frombuffer(s, float) for s in table["sums"].to_pylist()).reshape(2, 1, how.tried, how.bins)
        split = best_splits(sums, tried, how.min_rows)
        return pa.table({"tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()),
                         "feature": split["feature"].astype(np.int32), "cut": split["cut"].astype(np.int32),
                         **{c: split[c] for c in ("value", "gain", "left", "right")}})

    return rows.mapInArrow(summed, "tree int, node int, sums binary").groupBy("tree", "node").applyInArrow(
        best, _FIRST_SPLITS).collect()


def grow_forest(train: DataFrame, num_trees: int, how: Growth, n_rows: int, folder: str,
                rows_at_once: int = ROWS_AT_ONCE) -> Forest:
    """Grow ``num_trees`` trees on ``train`` (``number``, ``features``, ``label``) and store
    their nodes under the new ``folder``."""
    spark = train.sparkSession
    share_library(spark)
    rows = train.mapInArrow(lambda batches: _binned(batches, how), "number long, label double, bins binary").checkpoint()
    splits, first = [{} for _ in range(num_trees)], []
    large = {tree: [1] for tree in range(num_trees)} if n_rows > rows_at_once and how.max_depth else {}
    while large:
        found, large = split_large(rows, splits, large, how), {}
        for r in found:
            first.append((r.tree, r.node, r.feature, r.cut, r.value, r.gain))
            if r.feature < 0:
                continue
            splits[r.tree][r.node] = (r.feature, r.cut)
            for child, size in ((2 * r.node, r.left), (2 * r.node + 1, r.right)):
                if size > rows_at_once and child.bit_length() <= how.max_depth:
                    large.setdefault(r.tree, []).append(child)
    # Large nodes that nothing splits are leaves.
    done = {(tree, node) for tree, node, *_ in first}

    def dealt(batches):
        numbers, labels, bins = _rows(batches, how)
        for tree in range(num_trees):
            draws = how.draws(tree, numbers)
            at = np.where(draws > 0, place(bins, splits[tree]), 0)
            for root in np.unique(at[at > 0]).tolist():
                if (tree, root) not in done:
                    own = at == root
                    yield pa.RecordBatch.from_pydict({
                        "tree": np.array([tree], np.int32), "root": np.array([root], np.int32),
                        "draws": [draws[own].tobytes()], "labels": [labels[own].tobytes()],
                        # Feature by feature, which compresses well.
                        "bins": [bins[own].T.tobytes()]})

    def grown(key, table):
        tree, root = (k.as_py() for k in key)
        draws, labels = (np.concatenate([np.frombuffer(b, kind) for b in table[name].to_pylist()])
                         for name, kind in (("draws", np.uint8), ("labels", float)))
        bins = np.concatenate([np.frombuffer(b, np.uint8).reshape(len(how.thresholds), -1).T
                               for b in table["bins"].to_pylist()])
        return pa.Table.from_batches([grow(bins, draws, labels, tree, root, how)])

    # Few trees for each task, so that none has much longer than the others.
    tasks = max(2 * spark.sparkContext.defaultParallelism, math.ceil(num_trees * n_rows / rows_at_once))
    nodes = rows.mapInArrow(dealt, "tree int, root int, draws binary, labels binary, bins binary").repartition(
        tasks, "tree", "root").groupBy("tree", "root").applyInArrow(grown, NODES)
    if first:
        columns = [np.array(c) for c in zip(*first)]
        nodes = nodes.unionByName(spark.createDataFrame(pa.Table.from_batches([node_rows(*columns, how)]), NODES))
    store_nodes(nodes.withColumn("part", F.floor(F.col("tree") / TREES_AT_ONCE).cast("int")), folder)
    return Forest(folder, num_trees, importances(spark.read.parquet(folder), len(how.thresholds)))


def store_nodes(nodes: DataFrame, folder: str) -> None:
    nodes.repartition("part").write.partitionBy("part").parquet(folder)


def importances(nodes: DataFrame, n_features: int) -> list[float]:
    """Each feature's share of the error that splits took away, as the mean over trees."""
    # A row for each tree and feature.
    gains = nodes.where("feature >= 0").groupBy("tree").pivot("feature", list(range(n_features))).sum("gain").toArrow()
    by_tree = np.nan_to_num(np.column_stack([gains[str(k)].to_numpy() for k in range(n_features)]).astype(float))
    shares = (by_tree / by_tree.sum(axis=1, keepdims=True)).sum(axis=0)
    return (shares / (shares.sum() or 1.0)).tolist()


@dataclass
class Forest:
    """A grown forest: where its nodes are stored, and its features' importances."""
    folder: str
    num_trees: int
    importances: list[float]
    _sent: list = field(default_factory=list, repr=False)

    def save(self, spark: SparkSession, folder: str) -> None:
        store_nodes(spark.read.parquet(self.folder), folder)

    def described(self) -> dict:
        return {"grown_trees": self.num_trees, "importances": self.importances}

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the mean over trees, for the vectors in ``features``."""
        spark = df.sparkSession
        share_library(spark)
        if not self._sent:
            # A few trees pass the driver at a time; their size is bounded by their depth.
            nodes, parts = spark.read.schema(f"{NODES}, part int").parquet(self.folder), math.ceil(self.num_trees / TREES_AT_ONCE)
            step = max(1, NODES_AT_ONCE * parts // max(1, nodes.count()))
            for part in range(0, parts, step):
                table = nodes.where(F.col("part").between(part, part + step - 1)).select(
                    "tree", "node", "feature", "threshold", "value").toArrow()
                self._sent.append(spark.sparkContext.broadcast(packed(table, len(self.importances))))
        parts, trees = self._sent, self.num_trees

        @F.arrow_udf("double")
        def mean(features: pa.Array) -> pa.Array:
            values = _matrix(features, len(features[0]) if len(features) else 1)
            # Leaves look at a last column that never exceeds their threshold.
            values = np.column_stack([values, np.full(len(values), -np.inf)])
            return pa.array(sum(total_over_trees(values, part.value) for part in parts) / trees)

        return df.withColumn("prediction", mean(vector_to_array("features")))


def packed(nodes: pa.Table, n_features: int) -> dict[str, np.ndarray]:
    """Trees as arrays: a leaf's ``below`` is itself, an inner node's its left child."""
    tree, node, feature = (nodes[c].to_numpy().astype(np.int64) for c in ("tree", "node", "feature"))
    key = (tree << 32) + node
    order = np.argsort(key)
    key, feature = key[order], feature[order]
    left = np.searchsorted(key, ((tree << 32) + 2 * node)[order])
    leaf = feature < 0
    roots = np.flatnonzero(node[order] == 1)
    return {"roots": roots, "depths": [int(last).bit_length() - 1 for last in np.maximum.reduceat(node[order], roots)],
            "feature": np.where(leaf, n_features, feature).astype(np.uint8),
            "below": np.where(leaf, np.arange(len(key)), left).astype(np.int32),
            # A threshold or, for a leaf, its value.
            "number": np.where(leaf, nodes["value"].to_numpy()[order], nodes["threshold"].to_numpy()[order])}


def total_over_trees(values: np.ndarray, trees: dict[str, np.ndarray]) -> np.ndarray:
    """The sum of the trees' values for each row."""
    feature, below, number = trees["feature"], trees["below"], trees["number"]
    first, values, total = np.arange(len(values)) * values.shape[1], values.ravel(), np.zeros(len(values))
    for root, depth in zip(trees["roots"], trees["depths"]):
        at = np.full(len(total), root)
        for _ in range(depth):
            at = below.take(at) + (values.take(first + feature.take(at)) > number.take(at))
        total += number.take(at)
    return total
