"""Boosted trees, and forests scored for tuning, grown from histograms.

Each task holds its share of the rows as small bin codes and counts rows and targets per node,
feature and bin.  Rows that fit one task are boosted in one Spark job.  More rows stay cached on the
executors, one job counts each level of a tree, and the driver adds the small histograms and splits.
Tuning forests add theirs in a barrier exchange instead, so every task makes the same split; if an
executor is lost, Spark restarts such a fit.  Targets are whole numbers (fixed point) and each row's
sampling depends on its own key, so a fit doesn't depend on how rows are partitioned.
"""

from __future__ import annotations

import base64
import pickle
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.operators.shap import TreeArrays
from salescast.session import checkpoint_root, ship_package

# One unit of the target, as a whole number.
UNIT = float(1 << 24)
ROWS_PER_TASK = 500_000
ROUNDS_PER_CHECKPOINT = 25  # boosting rounds after which the cached rows are written, to cut their lineage
NODE_SCHEMA = ("tree int, node int, left int, right int, feature int, threshold double, value double, "
               "cover double")
# Chances of a Poisson(1) draw of at most 0, 1, 2, ...: how often a bootstrap sample repeats a row.
_BOOTSTRAP = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))


def uniform(key: np.ndarray, seed: int, number: int) -> np.ndarray:
    """Draw ``number`` from [0, 1) for each row key, the same in every task and run."""
    mixed = key + np.uint64((seed * 1_000_003 + number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


@dataclass
class BinnedRows:
    """One task's rows: bin codes per feature, fixed-point targets, sampling keys and folds."""

    codes: np.ndarray
    label: np.ndarray
    key: np.ndarray
    fold: np.ndarray
    edges: list[np.ndarray]

    def uniform(self, seed: int, tree: int) -> np.ndarray:
        return uniform(self.key, seed, tree)

    def bootstrap(self, seed: int, tree: int) -> np.ndarray:
        drawn = self.uniform(seed, tree)
        return sum((drawn >= chance).view(np.uint8) for chance in _BOOTSTRAP).astype(float)


Combine = Callable[[np.ndarray], np.ndarray]
# Histograms of all rows of a tree: count(tree so far, each node's place or -1, number of places).
Count = Callable[[TreeArrays, np.ndarray, int], np.ndarray]


def bin_edges(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """Thresholds that cut each feature of ``x`` into at most ``bins`` parts of about equal size.

    Values are first counted in fine cells of fixed place, so the edges don't depend on partitions and
    only the chosen thresholds reach the driver.
    """
    value = F.col("value")
    cell = F.floor(F.signum(value) * F.log1p(F.abs(value)) * 4096)
    cells = (rows.select(F.posexplode("x").alias("feature", "value")).groupBy("feature", cell.alias("cell"))
             .agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")))
    feature = Window.partitionBy("feature")
    ordered = feature.orderBy("cell")
    parts = cells.select("feature", "cell", ((F.col("high") + F.lead("low").over(ordered)) / 2).alias("edge"),
                         F.ceil(F.sum("n").over(ordered) * bins / F.sum("n").over(feature)).alias("part"))
    found = parts.groupBy("feature", "part").agg(F.max("edge").alias("edge")).where("edge IS NOT NULL").collect()
    width = rows.select(F.max(F.size("x"))).first()[0] or 0
    return [np.array(sorted(r["edge"] for r in found if r["feature"] == f)) for f in range(width)]


def histograms(codes: np.ndarray, weight: np.ndarray, target: np.ndarray, features: np.ndarray, place: np.ndarray,
               places: int, bins: int) -> np.ndarray:
    """Weights and weighted targets of the rows by place, feature and bin; rows of place -1 don't count."""
    here = np.flatnonzero(place >= 0)
    start, w = place[here] * bins, weight[here]
    wt, once = w * target[here], (w == 1).all()
    out = np.empty((2, places, len(features), bins))
    for i, f in enumerate(features):
        index = start + codes[:, f][here]
        for kind, values in enumerate((None if once else w, wt)):
            out[kind, :, i] = np.bincount(index, values, places * bins).reshape(places, bins)
    return out


class TreeRows:
    """One task's rows on their way down a tree that is being grown; rows of weight 0 go down but don't count."""

    def __init__(self, rows: BinnedRows, weight: np.ndarray, target: np.ndarray, features: np.ndarray):
        self.codes, self.weight, self.target, self.features = rows.codes, weight, target, features
        self.bins = bin_count(rows.edges)
        self.leaf = np.zeros(len(weight), dtype=np.int64)
        self.known = 1  # nodes that the rows have gone down to

    def settle(self, tree: TreeArrays) -> np.ndarray:
        """The leaf of every row in the tree so far."""
        while self.known < len(tree.left):
            self.leaf = step_down(tree, self.codes, self.leaf)
            self.known = 1 + int(tree.left[:self.known].max() + 1)
        return self.leaf

    def count(self, tree: TreeArrays, place: np.ndarray, places: int) -> np.ndarray:
        here = np.where(self.weight > 0, place[self.settle(tree)], -1)
        return histograms(self.codes, self.weight, self.target, self.features, here, places, self.bins)


def bin_count(edges: list[np.ndarray]) -> int:
    return 1 + max((len(e) for e in edges), default=0)


def grow(rows: BinnedRows, weight: np.ndarray, target: np.ndarray, features: np.ndarray, depth: int,
         min_leaf: int, min_split: int, combine: Combine) -> tuple[TreeArrays, np.ndarray]:
    """One squared-error tree, grown by all tasks in step, and the leaf of every row (also of weight 0)."""
    here = TreeRows(rows, weight, target, features)
    tree = grow_counted(lambda *asked: combine(here.count(*asked)), features, here.bins, depth, min_leaf, min_split)
    return tree, here.settle(tree)


def grow_counted(count: Count, features: np.ndarray, bins: int, depth: int, min_leaf: int, min_split: int) -> TreeArrays:
    """One squared-error tree, grown level by level from the histograms that ``count`` gives.

    Thresholds are bin numbers and values are in fixed-point units.  Only the smaller child of each
    split is counted; its sibling is what it leaves of the parent, exactly, as all sums are whole numbers.
    """
    tree = TreeArrays(*(np.full(1, -1) for _ in range(3)), np.zeros(1), np.zeros(1), np.zeros(1))
    frontier = np.zeros(1, dtype=np.int64)
    counted = count(tree, frontier, 1)
    for level in range(depth):
        upto = counted.cumsum(axis=3)
        total = upto[:, :, :1, -1:]
        n, s = upto[..., :-1]
        n_right, s_right = total - upto[..., :-1]
        if tree.cover[0] == 0:
            tree.cover[0], tree.value[0] = total[0].item(), total[1].item() / max(total[0].item(), 1.0)
        gain = s * s / np.maximum(n, 1) + s_right * s_right / np.maximum(n_right, 1)
        gain[(n < min_leaf) | (n_right < min_leaf)] = -1.0
        gain = gain.reshape(len(frontier), -1)
        if not gain.shape[1]:
            break
        best = gain.argmax(axis=1)
        whole_n, whole_s = total.reshape(2, -1)
        row = np.arange(len(frontier))
        split = (gain[row, best] > whole_s ** 2 / np.maximum(whole_n, 1) * (1 + 1e-12)) & (whole_n >= min_split)
        if not split.any():
            break
        parent, row, best = frontier[split], row[split], best[split]
        chosen, cut = np.divmod(best, bins - 1)
        first = len(tree.left) + 2 * np.arange(len(parent))
        tree.left[parent], tree.right[parent] = first, first + 1
        tree.feature[parent], tree.threshold[parent] = features[chosen], cut
        cover = np.stack([n[row, chosen, cut], n_right[row, chosen, cut]], axis=1)
        value = np.stack([s[row, chosen, cut], s_right[row, chosen, cut]], axis=1) / cover
        none = np.full(cover.size, -1)
        tree = TreeArrays(*(np.append(a, none) for a in (tree.left, tree.right, tree.feature)),
                          np.append(tree.threshold, np.zeros(cover.size)), np.append(tree.value, value),
                          np.append(tree.cover, cover))
        goes_on = cover >= max(2 * min_leaf, min_split)
        again = goes_on.any(axis=1)
        if level + 1 == depth or not again.any():
            break
        first, row, cover, goes_on = first[again], row[again], cover[again], goes_on[again]
        pair, small = np.arange(len(first)), cover.argmin(axis=1)
        place = np.full(len(tree.left), -1)
        place[first + small] = pair
        part = count(tree, place, len(first))
        both = np.empty((2, len(first), 2, *part.shape[2:]))
        both[:, pair, small], both[:, pair, 1 - small] = part, counted[:, row] - part
        counted, frontier = both[:, goes_on], (first[:, None] + [0, 1])[goes_on]
    return tree


def step_down(tree: TreeArrays, codes: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The child each row goes to from its node; rows in leaves stay.  A right child follows its left one."""
    inner = tree.left >= 0
    child = np.where(inner, tree.left, np.arange(len(inner)))
    cut = np.where(inner, tree.threshold, np.inf)
    column = np.maximum(tree.feature, 0) * len(codes)
    return child[node] + (codes.ravel("F")[column[node] + np.arange(len(node))] > cut[node])


def _node_table(number: int, tree: TreeArrays, edges: list[np.ndarray]) -> pd.DataFrame:
    threshold = [edges[f][int(c)] if f >= 0 else 0.0 for f, c in zip(tree.feature, tree.threshold)]
    whole = {"tree": number, "node": np.arange(len(tree.left)), "left": tree.left, "right": tree.right, "feature": tree.feature}
    return pd.DataFrame(whole).astype("int32").assign(threshold=threshold, value=tree.value / UNIT, cover=tree.cover)


def drawn_features(params, number: int, width: int) -> np.ndarray:
    """The features that boosted tree ``number`` may use."""
    drawn = np.random.default_rng([params.seed, number]).permutation(width)
    return np.sort(drawn[:max(1, round(width * params.feature_sample))])


def drawn_rows(rows: BinnedRows, params, number: int) -> TreeRows:
    """The rows with those drawn for boosted tree ``number``, whose target is the label."""
    weight = (rows.uniform(params.seed, number) < params.row_sample).astype(float)
    return TreeRows(rows, weight, rows.label, drawn_features(params, number, len(rows.edges)))


def boosted_tree(count: Count, params, number: int, edges: list[np.ndarray]) -> TreeArrays:
    tree = grow_counted(count, drawn_features(params, number, len(edges)), bin_count(edges), params.max_depth, 1, 2)
    tree.value = np.rint(tree.value * params.learning_rate)
    return tree


def boosted_trees(rows: BinnedRows, _: Combine, params) -> Iterator[pd.DataFrame]:
    """Trees fitted one after another to what the earlier ones leave of the (centred) target, in one task."""
    for number in range(params.rounds):
        drawn = drawn_rows(rows, params, number)
        tree = boosted_tree(drawn.count, params, number, rows.edges)
        rows = replace(rows, label=rows.label - tree.value[drawn.settle(tree)])
        yield _node_table(number, tree, rows.edges)


def left_over(rows: BinnedRows, tree: TreeArrays) -> BinnedRows:
    """The rows with what ``tree`` leaves of their label."""
    leaf = TreeRows(rows, rows.label, rows.label, np.zeros(0, int)).settle(tree)
    return replace(rows, label=rows.label - tree.value[leaf])


def packed(part: np.ndarray) -> bytes:
    """Histograms as compressed bytes: much of them is empty bins."""
    return zlib.compress(part.tobytes(), 1)


def cut_values(tree: TreeArrays, codes: np.ndarray, depths: list[int], min_splits: list[int]) -> np.ndarray:
    """Each row's value in the tree cut at each depth and minimum of rows to split.

    Splits are chosen from the top with all features, so a cut tree is the tree grown with those limits.
    """
    leaf = np.zeros(len(codes), dtype=np.int64)
    stop = np.zeros((len(depths), len(min_splits), len(tree.left)), dtype=np.int64)  # where each node's rows end
    above = np.zeros(1, dtype=np.int64)
    for level in range(max(depths)):
        leaf = step_down(tree, codes, leaf)
        above = above[tree.left[above] >= 0]
        goes_on = ((stop[..., above] == above) & (tree.cover[above] >= np.array(min_splits)[:, None])
                   & (level < np.array(depths)[:, None, None]))
        for below in (tree.left[above], tree.right[above]):
            stop[..., below] = np.where(goes_on, below, stop[..., above])
        above = np.concatenate([tree.left[above], tree.right[above]])
    return tree.value[stop][..., leaf]


def held_out_errors(rows: BinnedRows, combine: Combine, fold: int, min_leaf: int, sizes: list[int],
                    depths: list[int], min_splits: list[int], seed: int) -> Iterator[pd.DataFrame]:
    """Mean squared error on one fold of forests trained on the others, for every size and limit."""
    held = rows.fold == fold
    codes, label = rows.codes[held], rows.label[held] / UNIT
    total = np.zeros((len(depths), len(min_splits), len(label)))
    features = np.arange(len(rows.edges))
    for number in range(max(sizes)):
        tree, _ = grow(rows, rows.bootstrap(seed, number) * ~held, rows.label, features, max(depths), min_leaf,
                       2, combine)
        total += cut_values(tree, codes, depths, min_splits)
        if number + 1 in sizes:
            squares = ((total / UNIT / (number + 1) - label) ** 2).sum(axis=2)
            summed = combine(np.append(squares.ravel(), len(label)))
            grid = [(number + 1, d, s, min_leaf, fold) for d in depths for s in min_splits]
            yield pd.DataFrame(grid, columns=["n_trees", "max_depth", "min_split", "min_leaf", "fold"]).assign(
                mse=summed[:-1] / max(summed[-1], 1.0))


def binned_rows(batches: Iterator[pd.DataFrame], edges: list[np.ndarray]) -> BinnedRows:
    """All rows of a task as bin codes."""
    parts = [(np.stack([np.searchsorted(e, x) for e, x in zip(edges, np.stack(b["x"]).T)], axis=1)
              .astype(np.uint8), np.rint(b["label"].to_numpy() * UNIT),
              b["key"].to_numpy().astype(np.uint64), b["fold"].to_numpy()) for b in batches if len(b)]
    if not parts:
        parts = [(np.zeros((0, len(edges)), np.uint8), np.zeros(0), np.zeros(0, np.uint64), np.zeros(0))]
    codes, *others = (np.concatenate(p) for p in zip(*parts))
    return BinnedRows(np.asfortranarray(codes), *others, edges)  # histograms read column by column


class Trainer:
    """Prepared rows (``features`` vector, ``label``, keys, optionally ``fold``) and the fits over them."""

    def __init__(self, scaled: DataFrame, keys: list[str], bins: int):
        self.spark = scaled.sparkSession
        ship_package(self.spark)
        fold = F.col("fold") if "fold" in scaled.columns else F.lit(0)
        self.rows = scaled.select(vector_to_array("features").alias("x"), F.col("label").cast("double"),
                                  F.xxhash64(*keys).alias("key"), fold.cast("int").alias("fold")).persist()
        cores = self.spark.sparkContext.defaultParallelism
        self.tasks = min(cores, -(-self.rows.count() // ROWS_PER_TASK) or 1)
        self.at_once = max(1, cores // self.tasks)
        self.edges = bin_edges(self.rows, bins)

    def __enter__(self) -> "Trainer":
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    def run(self, work: Callable[..., Iterator[pd.DataFrame]], schema: str, *args) -> pd.DataFrame:
        """What ``work(rows, combine, *args)`` yields, computed by all tasks in step."""
        edges, tasks = self.edges, self.tasks

        def train(batches):
            rows = binned_rows(batches, edges)
            if tasks == 1:
                yield from work(rows, lambda part: part, *args)
                return
            context = BarrierTaskContext.get()

            def combine(part: np.ndarray) -> np.ndarray:
                sent = context.allGather(base64.b64encode(part.tobytes()).decode("ascii"))
                return sum(np.frombuffer(base64.b64decode(m)) for m in sent).reshape(part.shape)

            for frame in work(rows, combine, *args):
                if context.partitionId() == 0:
                    yield frame

        return self.rows.repartition(tasks).mapInPandas(train, schema, barrier=tasks > 1).toArrow().to_pandas()

    def run_all(self, jobs: list[tuple]) -> pd.DataFrame:
        """Several independent ``run`` calls, as many at once as there are cores for."""
        with ThreadPoolExecutor(self.at_once) as pool:
            return pd.concat(pool.map(lambda job: self.run(*job), jobs), ignore_index=True)

    def boosting(self, params) -> "TreeEnsemble":
        if self.tasks == 1:
            return TreeEnsemble(self.run(boosted_trees, NODE_SCHEMA, params), "boosting")
        return TreeEnsemble(pd.concat(self.boosted_by_level(params), ignore_index=True), "boosting")

    def boosted_by_level(self, params) -> Iterator[pd.DataFrame]:
        """The same trees as ``boosted_trees``, from one Spark job for each level.

        The rows stay cached on the executors with what the trees so far leave of their label.
        """
        edges, context = self.edges, self.spark.sparkContext
        if not context.getCheckpointDir():
            context.setCheckpointDir(checkpoint_root(self.spark))

        def pack(batches):
            rows = binned_rows(batches, edges)
            yield pd.DataFrame({"rows": [pickle.dumps(replace(rows, fold=rows.fold[:0]))]})

        parts = self.rows.repartition(self.tasks).mapInPandas(pack, "rows binary").rdd
        before, left = None, parts.map(lambda part: pickle.loads(part["rows"])).persist()

        def count(tree: TreeArrays, place: np.ndarray, places: int) -> np.ndarray:
            found = left.map(lambda rows: packed(drawn_rows(rows, params, number).count(tree, place, places))).collect()
            shape = 2, places, len(drawn_features(params, number, len(edges))), bin_count(edges)
            return sum(np.frombuffer(zlib.decompress(part)) for part in found).reshape(shape)

        for number in range(params.rounds):
            if number and number % ROUNDS_PER_CHECKPOINT == 0:
                left.checkpoint()
            tree = boosted_tree(count, params, number, edges)
            if before is not None:
                before.unpersist()
            before, left = left, left.map(lambda rows, tree=tree: left_over(rows, tree)).persist()
            yield _node_table(number, tree, edges)
        before.unpersist()


class TreeEnsemble:
    """Fitted trees as a node table: the sum of boosted trees or the mean of a forest."""

    def __init__(self, nodes: pd.DataFrame, kind: str):
        self.nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        self.kind = kind
        columns = ["left", "right", "feature", "threshold", "value", "cover"]
        starts = np.flatnonzero(self.nodes["node"].to_numpy() == 0)[1:]
        self.trees = [TreeArrays(*t) for t in zip(*(np.split(self.nodes[c].to_numpy(), starts) for c in columns))]

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ensemble's ``prediction`` for their ``features``."""
        spark = rows.sparkSession
        ship_package(spark)
        shared = spark.sparkContext.broadcast((self.trees, 1.0 / len(self.trees) if self.kind == "forest" else 1.0))

        @F.pandas_udf("double")
        def predict(x: pd.Series) -> pd.Series:
            trees, weight = shared.value
            if not len(x):
                return pd.Series([], dtype=float)
            values = np.stack(x)
            return pd.Series(sum(t.predict(values) for t in trees) * weight)

        return rows.withColumn("prediction", predict(vector_to_array("features")))

    def squared_errors(self, rows: DataFrame) -> DataFrame:
        """Mean squared error over ``rows`` after each boosting round."""
        spark = rows.sparkSession
        ship_package(spark)
        shared = spark.sparkContext.broadcast(self.trees)

        def staged(batches):
            for batch in batches:
                if len(batch):
                    x, left = np.stack(batch["x"]), batch["label"].to_numpy().copy()
                    errors = []
                    for tree in shared.value:
                        left -= tree.predict(x)
                        errors.append(float(left @ left))
                    yield pd.DataFrame({"round": np.arange(1, len(errors) + 1), "error": errors, "n": len(x)})

        return (rows.select(vector_to_array("features").alias("x"), "label")
                .mapInPandas(staged, "round int, error double, n long")
                .groupBy("round").agg((F.sum("error") / F.sum("n")).alias("mse")))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.nodes, NODE_SCHEMA).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, kind: str) -> "TreeEnsemble":
        return TreeEnsemble(spark.read.parquet(path).toArrow().to_pandas(), kind)
