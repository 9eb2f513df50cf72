"""Random forests fitted by Spark ML, read back as node tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.histogram_trees import TreeEnsemble
from salescast.session import fresh_dir, join_path

ROWS_PER_PARTITION = 200_000  # each partition sends histograms of every node of every tree
TREES_PER_FIT = 125  # trees are independent, so a forest is fitted in parts
FITS_AT_ONCE = 8


def fit_forest(rows: DataFrame, keys: list[str], params) -> TreeEnsemble:
    """A forest over ``features`` and ``label``; every split considers all features.

    Spark ML draws bootstrap samples by partition and position.  Rows are therefore placed by
    their ``keys``, which makes a refit equal whatever the cluster.  Without rows the forest predicts 0.
    """
    n = rows.count()
    if not n:
        return TreeEnsemble(pd.DataFrame({"tree": [0], "node": [0], "left": [-1], "right": [-1], "feature": [-1],
                                          "threshold": [0.0], "value": [0.0], "cover": [0.0]}), "forest")
    placed = (rows.select("features", F.col("label").cast("double").alias("label"), F.xxhash64(*keys).alias("key"))
              .repartition(-(-n // ROWS_PER_PARTITION), "key").sortWithinPartitions("key").persist())
    folder = fresh_dir(rows.sparkSession, "forests")

    def grow(first: int) -> pd.DataFrame:
        forest = RandomForestRegressor(numTrees=min(TREES_PER_FIT, params.n_trees - first), maxDepth=params.max_depth,
                                       maxBins=params.max_bins, minInstancesPerNode=params.min_leaf,
                                       featureSubsetStrategy="all", seed=params.seed + first)
        path = join_path(folder, f"from-{first}")
        forest.fit(placed).save(path)
        return _nodes(rows.sparkSession.read.parquet(join_path(path, "data")), first).toArrow().to_pandas()

    try:
        placed.count()
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            nodes = pd.concat(pool.map(grow, range(0, params.n_trees, TREES_PER_FIT)), ignore_index=True)
    finally:
        placed.unpersist()
    return TreeEnsemble(cut_small_nodes(nodes, params.min_split), "forest")


def _nodes(saved: DataFrame, first: int) -> DataFrame:
    """The node table of a saved forest whose trees are numbered from ``first`` on."""
    node = F.col("nodeData")
    return saved.select((F.col("treeID") + first).alias("tree"), node["id"].alias("node"), node["leftChild"].alias("left"),
                        node["rightChild"].alias("right"), node["split"]["featureIndex"].alias("feature"),
                        F.coalesce(F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)), F.lit(0.0)).alias("threshold"),
                        node["prediction"].alias("value"), node["rawCount"].cast("double").alias("cover"))


def cut_small_nodes(nodes: pd.DataFrame, min_split: int) -> pd.DataFrame:
    """The trees as if no node of fewer than ``min_split`` rows had been split.

    Splits are chosen from the top with all features, so this is the forest grown with that limit.
    """
    nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
    first = np.flatnonzero(nodes["node"] == 0)[nodes["tree"].rank(method="dense").astype(int) - 1]
    above = np.full(len(nodes), np.inf)
    inner = nodes["left"].to_numpy() >= 0
    for side in ("left", "right"):
        above[(first + nodes[side])[inner]] = nodes["cover"][inner]
    kept = above >= min_split
    number = np.cumsum(kept) - 1
    small = nodes["cover"] < min_split
    for side in ("left", "right"):
        child = number[np.where(inner, first + nodes[side], 0)] - number[first]
        nodes[side] = np.where(inner & ~small, child, -1)
    nodes["feature"] = nodes["feature"].where(~small, -1)
    nodes["node"] = number - number[first]
    return nodes[kept].reset_index(drop=True)
