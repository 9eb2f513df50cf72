"""A quality classifier that learns from document labels which passages matter.

Every passage of a text becomes a vector of what its characters and words are
like.  Gated attention weighs the passages, and the weighted mean is scored; only
whole documents are labelled, so the weights are learned along with the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.hashing import Words, text_chunks
from salescast.llm.labelled import Adam, labelled_sample, sigmoid
from salescast.session import ship_package

PASSAGE_WORDS = 64
PER_CLASS = 3000  # labelled texts of each class that the classifier is fitted on
HIDDEN, ATTENTION = 16, 8
ROUNDS = 400
# Kinds of characters whose share in a passage is a feature; bytes over 127 are letters of other scripts.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>", "|", "!?", ".", ",;:", "@/\\_=+~^", "()[]{}\"'`-")
_KIND = np.zeros(256, np.int64)
for _i, _characters in enumerate(KINDS):
    _KIND[list(_characters.encode())] = _i + 1
N_FEATURES = len(KINDS) + 7

Model = dict[str, np.ndarray]


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text of each passage, and its features; a text without words is one empty passage."""
    n = len(words.offsets) - 1
    counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    begin = np.cumsum(counts) - counts
    text = np.repeat(np.arange(n), counts)
    total = len(text)
    features = np.zeros((total, N_FEATURES))
    if len(words.hash):
        own = begin[words.row] + (np.arange(len(words.hash)) - words.bounds[words.row]) // PASSAGE_WORDS
        size = np.bincount(own, minlength=total)
        filled = np.maximum(size, 1)
        length = words.end - words.start
        byte_kind = _KIND[words.data]
        chars = np.maximum(np.bincount(own, length, total), 1)
        before = np.zeros(len(words.data) + 1, np.int64)
        for kind in range(1, len(KINDS) + 1):
            np.cumsum(byte_kind == kind, out=before[1:])
            features[:, kind] = np.bincount(own, before[words.end] - before[words.start], total) / chars
        key = words.hash ^ (words.row.astype(np.uint64) << np.uint64(40))
        _, first = np.unique(key, return_index=True)
        new = np.zeros(len(key))
        new[first] = 1
        pair = words.windows(3)
        _, first_pair = np.unique(pair[0] ^ (words.row[pair[1]].astype(np.uint64) << np.uint64(40)), return_index=True)
        again = np.ones(len(pair[0]))
        again[first_pair] = 0
        features[:, len(KINDS) + 1:len(KINDS) + 6] = np.stack([
            np.log1p(size) / 4, chars / filled / 10, np.bincount(own, length > 20, total) / filled,
            np.bincount(own, new, total) / filled, np.bincount(own[pair[1]], again, total) / filled], 1)
        features[:, len(KINDS) + 6] = np.log1p(words.counts)[text] / 8
    features[:, 0] = 1
    return text, features


def _all_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [(at + text, features) for at, words in text_chunks(texts) for text, features in [passages(words)]]
    return tuple(np.concatenate(p) for p in zip(*parts))


def _forward(m: Model, text: np.ndarray, features: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of texts whose passages stand together, and what led to them."""
    x = (features - m["mean"]) / m["scale"]
    h = np.tanh(x @ m["encode"])
    look, gate = np.tanh(h @ m["look"]), sigmoid(h @ m["gate"])
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    own = np.cumsum(np.append(False, text[1:] != text[:-1]))
    raw = (look * gate) @ m["weigh"]
    raw = np.exp(raw - np.maximum.reduceat(raw, first)[own])
    attention = raw / np.add.reduceat(raw, first)[own]
    pooled = np.add.reduceat(attention[:, None] * h, first)
    return {"x": x, "h": h, "look": look, "gate": gate, "own": own, "first": first, "attention": attention, "pooled": pooled,
            "score": sigmoid(pooled @ m["out"] + m["bias"])}


def gradients(m: Model, f: dict[str, np.ndarray], label: np.ndarray, weight: np.ndarray) -> Model:
    """Of the weighted cross entropy, by parameter."""
    slope = (f["score"] - label) * weight
    pooled = slope[:, None] * m["out"]
    h, a, own = f["h"], f["attention"], f["own"]
    to_attention = (pooled[own] * h).sum(1)
    to_raw = a * (to_attention - np.add.reduceat(a * to_attention, f["first"])[own])
    look = to_raw[:, None] * m["weigh"] * f["gate"] * (1 - f["look"] ** 2)
    gate = to_raw[:, None] * m["weigh"] * f["look"] * f["gate"] * (1 - f["gate"])
    to_h = a[:, None] * pooled[own] + look @ m["look"].T + gate @ m["gate"].T
    return {"encode": f["x"].T @ (to_h * (1 - h**2)), "look": h.T @ look, "gate": h.T @ gate,
            "weigh": (f["look"] * f["gate"]).T @ to_raw, "out": f["pooled"].T @ slope, "bias": np.array([slope.sum()])}


def fit(texts: pa.Array, label: np.ndarray, decay: float = 1e-4) -> Model:
    random = np.random.default_rng(11)
    if not len(label):
        return {"mean": np.zeros(N_FEATURES), "scale": np.ones(N_FEATURES), "encode": np.zeros((N_FEATURES, HIDDEN)),
                "look": np.zeros((HIDDEN, ATTENTION)), "gate": np.zeros((HIDDEN, ATTENTION)), "weigh": np.zeros(ATTENTION),
                "out": np.zeros(HIDDEN), "bias": np.zeros(1)}
    text, features = _all_passages(texts)
    mean, scale = features.mean(0), features.std(0) + 1e-3
    mean[0], scale[0] = 0, 1
    start = lambda *shape: random.normal(0, shape[0] ** -0.5, shape)
    m = {"mean": mean, "scale": scale, "encode": start(N_FEATURES, HIDDEN), "look": start(HIDDEN, ATTENTION),
         "gate": start(HIDDEN, ATTENTION), "weigh": start(ATTENTION), "out": start(HIDDEN), "bias": np.zeros(1)}
    learned = ["encode", "look", "gate", "weigh", "out", "bias"]
    steps = Adam([m[k] for k in learned], 0.01)
    weight = np.full(len(label), 1 / len(label))
    for _ in range(ROUNDS):
        g = gradients(m, _forward(m, text, features), label, weight)
        steps.update([g[k] + decay * m[k] for k in learned])
    return m


def fit_on(docs: DataFrame, labels: DataFrame, use: Column, label: str = "quality") -> Model:
    """Fit on at most ``PER_CLASS`` labelled documents of each class."""
    return fit(*labelled_sample(docs, labels, label, use, PER_CLASS))


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, from 0 to 1, of every whole text, NULL and empty ones included."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in text_chunks(batch.column(1)):
                score = _forward(model, *passages(words))["score"]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(score)), pa.array(score)], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double")
            .withColumnRenamed("id", id_col))
