"""A bounded, repeatable sample of labelled texts to fit a classifier on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each label, those with the smallest id hashes.

    Only label rows where ``use`` holds count.  The sample's ids are few enough
    to be sent to every task, so the texts of all other documents stay where they are.
    """
    known = labels.where(use).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    chosen = [known.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(per_class) for v in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    return rows["text"].combine_chunks(), rows["label"].to_numpy().astype(float)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Steps for a list of arrays, changed in place."""

    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self.rate, self.step = values, rate, 0
        self.mean, self.square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for v, g, m, s in zip(self.values, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.999**self.step)) + 1e-8)
