"""Forests of deep trees, which have about as many leaves as rows and so never gather in one place.

Spark shuffles every tree's bootstrap sample to a task that grows the tree.  Samples too large for one
task are first split from the top by histograms, until each part of a tree fits.  The parts stay a table:
rows are scored by a join with the parts that they fall into.  All sums are whole numbers, so neither
trees nor predictions depend on partitions.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.histogram_trees import (UNIT, BinnedRows, Trainer, bin_count, binned_rows, grow_counted,
                                                 histograms, step_down)
from salescast.operators.shap import TreeArrays
from salescast.session import checkpoint_root, fresh_dir, join_path, ship_package
from salescast.sources import store

ROWS_PER_PART = 100_000  # sampled rows up to which one task grows a part of a tree
TREES_PER_BATCH = 50
PART_SCHEMA = "tree int, leaf int, left array<int>, feature array<int>, threshold array<int>, value array<long>"
# Which rows of a block a tree takes: take(rows, tree) gives how often each is taken.
Take = Callable[[BinnedRows, int], np.ndarray]


def grow_part(codes: np.ndarray, weight: np.ndarray, target: np.ndarray, depth: int, min_leaf: int, min_split: int) -> TreeArrays:
    """One squared-error tree, grown level by level from sorted rows; thresholds are bin numbers."""
    left, feature, threshold = ([np.full(1, -1)] for _ in range(3))
    total_n, total_s = weight.sum(keepdims=True), (weight * target).sum(keepdims=True)
    value, cover, size = [total_s / np.maximum(total_n, 1)], [total_n], 1
    codes, weighted = codes.T.astype(np.int64), weight * target
    node, first = np.zeros(len(weight), dtype=np.int64), 0  # each row's node, counted from the level's first
    for _ in range(depth):
        if not len(node):
            break
        key = node * 256 + codes
        order = key.argsort(axis=1)
        key = np.take_along_axis(key, order, axis=1)
        where = key[0] >> 8  # the same for every feature
        starts = np.flatnonzero(np.diff(where, prepend=-1))
        held = where[starts]
        segment = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(where))))
        n, s = weight[order].cumsum(axis=1), weighted[order].cumsum(axis=1)
        n -= np.where(starts, n[0, starts - 1], 0.0)[segment]
        s -= np.where(starts, s[0, starts - 1], 0.0)[segment]
        whole_n, whole_s = total_n[held], total_s[held]
        n_right, s_right = whole_n[segment] - n, whole_s[segment] - s
        gain = s * s / np.maximum(n, 1) + s_right * s_right / np.maximum(n_right, 1)
        gain[(n < min_leaf) | (n_right < min_leaf) | (key == np.roll(key, -1, axis=1))] = -1.0
        best = np.maximum.reduceat(gain, starts, axis=1)
        chosen = best.argmax(axis=0)
        best = best[chosen, np.arange(len(starts))]
        here = np.where(gain[chosen[segment], np.arange(len(where))] == best[segment], np.arange(len(where)), len(where))
        cut_at = np.minimum.reduceat(here, starts)
        split = (best > whole_s ** 2 / np.maximum(whole_n, 1) * (1 + 1e-12)) & (whole_n >= min_split)
        if not split.any():
            break
        chosen, cut_at, held = chosen[split], cut_at[split], held[split]
        cut = key[chosen, cut_at] & 255
        child = np.full(len(total_n), -1)
        child[held] = 2 * np.arange(len(held))
        left[-1][held], feature[-1][held], threshold[-1][held] = size + child[held], chosen, cut
        total_n = np.stack([n[chosen, cut_at], n_right[chosen, cut_at]], axis=1).ravel()
        total_s = np.stack([s[chosen, cut_at], s_right[chosen, cut_at]], axis=1).ravel()
        goes_on = child[node] >= 0
        codes, weight, weighted, node = codes[:, goes_on], weight[goes_on], weighted[goes_on], node[goes_on]
        node = child[node] + (codes[feature[-1][node], np.arange(len(node))] > threshold[-1][node])
        for level in (left, feature, threshold):
            level.append(np.full(len(total_n), -1))
        value.append(total_s / total_n)
        cover.append(total_n)
        size += len(total_n)
    left, feature, threshold, value, cover = map(np.concatenate, (left, feature, threshold, value, cover))
    return TreeArrays(left, np.where(left < 0, -1, left + 1), feature, threshold, value, cover)


def leaf_of(tree: TreeArrays, codes: np.ndarray) -> np.ndarray:
    """The leaf of every row, from its bin codes."""
    node = np.zeros(len(codes), dtype=np.int64)
    while (tree.left[node] >= 0).any():
        node = step_down(tree, codes, node)
    return node


def depth_of(tree: TreeArrays, leaf: int) -> int:
    above = np.flatnonzero((tree.left == leaf) | (tree.right == leaf))
    return 1 + depth_of(tree, above[0]) if len(above) else 0


def routed(rows: DataFrame, edges: list[np.ndarray], tops: list[TreeArrays], take: Take) -> DataFrame:
    """Rows ``(x, label, key, fold)`` by tree and part of the tree that takes them: ``(tree, leaf, rows)``."""
    shared = rows.sparkSession.sparkContext.broadcast((edges, tops))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, heads = shared.value
        for batch in batches:
            if not len(batch):
                continue
            block, out = binned_rows(iter([batch]), bins), []
            for number, top in enumerate(heads):
                times, leaf = take(block, number), leaf_of(top, block.codes)
                for part in np.unique(leaf[times > 0]):
                    mine = (leaf == part) & (times > 0)
                    kept = (block.codes[mine], times[mine].astype(np.uint8), block.label[mine], block.key[mine].view(np.int64))
                    out.append((number, part, pickle.dumps(kept)))
                if len(out) >= TREES_PER_BATCH or number + 1 == len(heads):
                    yield pd.DataFrame(out, columns=["tree", "leaf", "rows"])
                    out = []

    return rows.mapInPandas(route, "tree int, leaf int, rows binary")


def joined(parts: pd.Series) -> list[np.ndarray]:
    return [np.concatenate(p) for p in zip(*map(pickle.loads, parts))]


def split_tops(rows: DataFrame, edges: list[np.ndarray], n: int, params) -> list[TreeArrays]:
    """The top of every tree, split until its leaves hold few enough rows; only chosen splits reach the driver."""
    features, bins, spark = np.arange(len(edges)), bin_count(edges), rows.sparkSession
    tops = [TreeArrays(*(np.full(1, -1) for _ in range(3)), np.zeros(1), np.zeros(1), np.full(1, float(n))) for _ in range(params.n_trees)]
    level = {number: [0] for number in range(params.n_trees)} if n > ROWS_PER_PART else {}
    for _ in range(params.max_depth):
        if not level:
            break
        shared = spark.sparkContext.broadcast((tops, level))

        def count(batches):
            heads, asked = shared.value
            block = binned_rows(batches, edges)
            for number, nodes in asked.items():
                place = np.full(len(heads[number].left), -1)
                place[nodes] = np.arange(len(nodes))
                found = histograms(block.codes, block.bootstrap(params.seed, number), block.label, features,
                                   place[leaf_of(heads[number], block.codes)], len(nodes), bins)
                yield pd.DataFrame({"tree": number, "leaf": nodes, "counts": [found[:, [i]].tobytes() for i in range(len(nodes))]})

        def choose(frame: pd.DataFrame) -> pd.DataFrame:
            counts = sum(map(np.frombuffer, frame["counts"])).reshape(2, 1, len(features), bins)
            split = grow_counted(lambda *_: counts, features, bins, 1, params.min_leaf, params.min_split)
            return pd.DataFrame({"tree": frame["tree"][:1], "leaf": frame["leaf"][:1], "split": [pickle.dumps(split)]})

        found = (rows.mapInPandas(count, "tree int, leaf int, counts binary").groupBy("tree", "leaf")
                 .applyInPandas(choose, "tree int, leaf int, split binary").orderBy("tree", "leaf").collect())
        level = {}
        for number, leaf, split in found:
            split, top = pickle.loads(split), tops[number]
            if len(split.left) == 3:
                first = len(top.left)
                top = TreeArrays(*(np.append(getattr(top, c), getattr(split, c)[1:]) for c in ("left", "right", "feature", "threshold", "value", "cover")))
                top.left[leaf], top.right[leaf] = first, first + 1
                top.feature[leaf], top.threshold[leaf] = split.feature[0], split.threshold[0]
                tops[number] = top
                level.setdefault(number, []).extend(first + i for i in (0, 1) if top.cover[first + i] > ROWS_PER_PART)
        level = {number: nodes for number, nodes in level.items() if nodes}
    return tops


class DeepForest:
    """The mean of deep trees, whose parts are rows of a stored table."""

    kind = "deep forest"

    def __init__(self, parts: DataFrame, edges: list[np.ndarray], tops: list[TreeArrays]):
        self.parts, self.edges, self.tops = parts, edges, tops

    @staticmethod
    def fit(scaled: DataFrame, keys: list[str], params) -> "DeepForest":
        with Trainer(scaled, keys, params.max_bins) as trainer:
            spark, edges = trainer.spark, trainer.edges
            cores = spark.sparkContext.defaultParallelism
            n = trainer.rows.count()
            rows = trainer.rows.repartition(max(cores, -(-n // ROWS_PER_PART)))
            tops = split_tops(rows, edges, n, params)

            def grow(frame: pd.DataFrame) -> pd.DataFrame:
                number, leaf = int(frame["tree"].iloc[0]), int(frame["leaf"].iloc[0])
                codes, times, label, _ = joined(frame["rows"])
                tree = grow_part(codes, times.astype(float), label, params.max_depth - depth_of(tops[number], leaf), params.min_leaf, params.min_split)
                return pd.DataFrame({"tree": [number], "leaf": [leaf], "left": [tree.left], "feature": [tree.feature],
                                     "threshold": [tree.threshold], "value": [np.rint(tree.value).astype(np.int64)]})

            folder = join_path(fresh_dir(spark, "forests"), "parts")
            sampled = routed(rows, edges, tops, lambda block, number: block.bootstrap(params.seed, number))
            (sampled.repartition(4 * cores, "tree", "leaf").groupBy("tree", "leaf").applyInPandas(grow, PART_SCHEMA)
             .write.parquet(folder))
            return DeepForest(spark.read.parquet(folder), edges, tops)

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the forest's ``prediction`` for their ``features``."""
        spark = rows.sparkSession
        ship_package(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
        numbered = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        asked = routed(numbered.select(vector_to_array("features").alias("x"), F.lit(0.0).alias("label"), F.col("_row").alias("key"),
                                       F.lit(0).alias("fold")), self.edges, self.tops, lambda block, _: np.ones(len(block.key)))

        def score(part: pd.DataFrame, fallen: pd.DataFrame) -> pd.DataFrame:
            if part.empty or fallen.empty:
                return pd.DataFrame({"_row": [], "value": []}, dtype="int64")
            codes, _, _, row = joined(fallen["rows"])
            left, feature, threshold, value = (part[c].iloc[0] for c in ("left", "feature", "threshold", "value"))
            tree = TreeArrays(left, left + 1, feature, threshold, value, value)
            return pd.DataFrame({"_row": row, "value": value[leaf_of(tree, np.asfortranarray(codes))]})

        places = ["tree", "leaf"]
        sums = (self.parts.groupBy(*places).cogroup(asked.groupBy(*places)).applyInPandas(score, "_row long, value long")
                .groupBy("_row").agg((F.sum("value") / (UNIT * len(self.tops))).alias("prediction")))
        return numbered.join(sums, "_row", "left").drop("_row")

    def save(self, spark: SparkSession, path: str) -> None:
        self.parts.write.parquet(join_path(path, "parts"))
        tops = [[a.tolist() for a in (t.left, t.right, t.feature, t.threshold, t.value, t.cover)] for t in self.tops]
        store.write_text(spark, join_path(path, "tops.json"), json.dumps({"edges": [e.tolist() for e in self.edges], "tops": tops}))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "DeepForest":
        saved = json.loads(store.read_text(spark, join_path(path, "tops.json")))
        return DeepForest(spark.read.parquet(join_path(path, "parts")), [np.array(e) for e in saved["edges"]],
                          [TreeArrays(*map(np.array, t)) for t in saved["tops"]])
