"""Tree ensembles as arrays: exact path-dependent TreeSHAP and per-tree scoring on Arrow batches.

A fitted ensemble gives every node's split, children, prediction and weighted
training count; those arrays (bounded by the model's size, not the data's) are
broadcast, and each task explains
its own rows with path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018), vectorised
over the rows of a batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.partitioning import sized
from salescast.session import ship_package

# Rows per task for tree scoring and explanation: the per-tree cost is mostly fixed.
ROWS_PER_TASK = 20_000


@dataclass
class TreeArrays:
    """One tree: per node left/right child (-1 at leaves), feature, threshold, value and cover."""

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float = 1.0

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float(np.sum(self.value[leaves] * self.cover[leaves]) / self.cover[0])

    def predict(self, x: np.ndarray, max_depth: int | None = None) -> np.ndarray:
        """Predictions, optionally of the tree cut at ``max_depth`` (a cut node predicts its mean)."""
        node = np.zeros(x.shape[0], dtype=np.int64)
        for _ in range(64 if max_depth is None else max_depth):
            internal = self.left[node] >= 0
            if not internal.any():
                break
            f = self.feature[node]
            go_left = x[np.arange(x.shape[0]), np.maximum(f, 0)] <= self.threshold[node]
            nxt = np.where(go_left, self.left[node], self.right[node])
            node = np.where(internal, nxt, node)
        return self.value[node]


def _shapley_shares(share: np.ndarray, followed: np.ndarray) -> np.ndarray:
    """Shapley value of each feature on the way to a leaf of value 1, for every pattern of features a row follows.

    ``share`` is the part of the training rows that each feature lets through, ``followed`` has 1 where a
    pattern (column) follows a feature (row).
    """
    n = len(share)
    reached = np.zeros((n, n, followed.shape[1]))  # feature left out, number of known features, pattern
    reached[:, 0] = 1.0
    for i in range(n):
        others = np.arange(n) != i
        grown = reached * np.where(others, share[i], 1.0)[:, None, None]
        grown[:, 1:] += reached[:, :-1] * (others[:, None] * followed[i])[:, None]
        reached = grown
    weights = np.array([1.0 / (n * comb(n - 1, k)) for k in range(n)])
    return (followed - share[:, None]) * np.einsum("k,jkp->jp", weights, reached)


def tree_shap(tree: TreeArrays, x: np.ndarray, phi: np.ndarray, scale: float = 1.0) -> None:
    """Add ``scale`` times the tree's path-dependent Shapley values for rows ``x`` into ``phi``.

    What a leaf adds depends only on which features of its path a row follows.  It is worked out
    once for each such pattern and looked up for the rows.
    """
    def descend(node: int, shares: dict[int, float], pattern: np.ndarray) -> None:
        if tree.left[node] < 0:
            if shares:
                explain_leaf(node, shares, pattern)
            return
        f = int(tree.feature[node])
        goes_left = x[:, f] <= tree.threshold[node]
        bit = 1 << (list(shares).index(f) if f in shares else len(shares))
        before = pattern if f in shares else pattern | bit
        for child, here in ((tree.left[node], goes_left), (tree.right[node], ~goes_left)):
            share = shares.get(f, 1.0) * tree.cover[child] / tree.cover[node]
            descend(child, shares | {f: share}, np.where(here, before, before & ~bit))

    def explain_leaf(leaf: int, shares: dict[int, float], pattern: np.ndarray) -> None:
        n = len(shares)
        seen, row = (np.arange(1 << n), pattern) if n < 11 else np.unique(pattern, return_inverse=True)
        followed = (seen >> np.arange(n)[:, None] & 1).astype(float)
        added = _shapley_shares(np.array(list(shares.values())), followed) * (scale * tree.value[leaf])
        for f, values in zip(shares, added):
            phi[:, f] += values[row]

    descend(0, {}, np.zeros(len(x), dtype=np.int64))


def ensemble_weights(trees: list[TreeArrays], kind: str) -> np.ndarray:
    """Each tree's weight in the ensemble output: the mean for forests, tree weights for boosting."""
    if kind == "forest":
        return np.full(len(trees), 1.0 / len(trees))
    return np.array([t.weight for t in trees])


def shap_frame(df: DataFrame, feature_col_names: list[str], trees: list[TreeArrays], kind: str,
               key_cols: list[str]) -> DataFrame:
    """Long table (keys, feature, value, shap, base_value) explaining every row of ``df``.

    ``df`` holds the keys and one double column per feature, in model order.
    """
    spark = df.sparkSession
    ship_package(spark)
    weights = ensemble_weights(trees, kind)
    base = float(sum(w * t.expected_value() for w, t in zip(weights, trees)))
    shared = spark.sparkContext.broadcast((trees, weights, base))
    names = list(feature_col_names)

    def explain(batches):
        model_trees, model_weights, base_value = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=float)
            phi = np.zeros(x.shape, order="F")  # trees add to whole columns
            for w, t in zip(model_weights, model_trees):
                tree_shap(t, x, phi, w)
            out = {k: np.repeat(pdf[k].to_numpy(), len(names)) for k in key_cols}
            out["feature"] = np.tile(np.array(names, dtype=object), len(pdf))
            out["value"] = x.reshape(-1)
            out["shap"] = phi.reshape(-1)
            out["base_value"] = np.full(x.size, base_value)
            yield pd.DataFrame(out)

    key_types = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in key_cols)
    schema = f"{key_types}, feature string, value double, shap double, base_value double"
    return sized(df.select(*key_cols, *names), ROWS_PER_TASK).mapInPandas(explain, schema)


def vector_to_columns(df: DataFrame, vector_col: str, names: list[str]) -> DataFrame:
    """Split an ML vector column into named double columns."""
    from pyspark.ml.functions import vector_to_array
    arr = vector_to_array(F.col(vector_col))
    return df.select("*", *[arr[i].alias(n) for i, n in enumerate(names)])
