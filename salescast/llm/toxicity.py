"""A toxicity classifier that doesn't react to which group a sentence names.

Texts are sets of words and word beginnings.  While the classifier is fitted,
identity terms of labelled texts are swapped for others, and a changed score is
penalised; so neutral mentions of a group learn no weight from the company they keep.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.hashing import SEPARATOR, Words, hash_spans, mix, text_chunks
from salescast.llm.labelled import Adam, labelled_sample, sigmoid
from salescast.session import ship_package

# Terms that name groups of people; each is swapped for the next in its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"),
    # German
    ("frauen", "männer"), ("frau", "mann"), ("schwule", "heterosexuelle", "lesben", "bisexuelle"), ("schwulen", "heterosexuellen", "bisexuellen"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"), ("musliminnen", "christinnen", "jüdinnen", "buddhistinnen"),
    ("muslimische", "christliche", "jüdische", "buddhistische"), ("muslimischen", "christlichen", "jüdischen", "buddhistischen"),
    ("schwarze", "weiße", "asiatische", "arabische"), ("schwarzen", "weißen", "asiatischen", "arabischen"),
    ("einwanderer", "einheimische", "flüchtlinge"), ("behinderte", "gehörlose", "blinde"), ("behinderten", "gehörlosen", "blinden"),
    # French
    ("femmes", "hommes"), ("femme", "homme"), ("homosexuels", "hétérosexuels", "lesbiennes", "bisexuels", "transgenres"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"), ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("chrétiennes", "juives", "hindoues"), ("musulmane", "chrétienne", "juive", "hindoue"),
    ("noirs", "blancs", "asiatiques", "arabes"), ("immigrés", "autochtones", "réfugiés"), ("handicapés", "sourds", "aveugles"),
    # Spanish
    ("mujeres", "hombres"), ("mujer", "hombre"), ("homosexuales", "heterosexuales", "lesbianas", "bisexuales", "transexuales"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"), ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("musulmana", "cristiana", "judía", "atea"), ("negros", "blancos", "asiáticos", "latinos", "árabes"),
    ("inmigrantes", "nativos", "refugiados"), ("discapacitados", "sordos", "ciegos"),
)
BITS = 18
BEGINNINGS = (4, 5, 6, 7)  # bytes of a word that count as a feature of their own
PER_CLASS = 3000           # labelled texts of each class that the classifier is fitted on
DEVIATIONS = 4.0           # by which a feature's share must differ between the classes
FEATURES = 4000
ROUNDS = 300
_MARKS = ".,;:!?\"'()[]{}*#$%&|<>-_"
_EDGE = SEPARATOR | np.isin(np.arange(256), list(_MARKS.encode()))
_GAP = re.compile("([ \t-\r]+)")
_FOLLOWING = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}


@dataclass
class Toxicity:
    weights: np.ndarray  # of each hashed feature
    bias: float

    def score(self, row: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        return sigmoid(self.bias + np.bincount(row, self.weights[feature], n))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: its words without marks around them, and their beginnings."""
    start, end = words.start.copy(), words.end.copy()
    for _ in range(4):
        start += (start < end) & _EDGE[words.data[np.minimum(start, len(words.data) - 1)]]
        end -= (start < end) & _EDGE[words.data[end - 1]]
    found = []
    for size in (None, *BEGINNINGS):
        held = np.flatnonzero(end - start > (size or 0))
        stop = end[held] if size is None else start[held] + size
        name = mix(hash_spans(words.data, start[held], stop, lower=True) + np.uint64(size or 0)) >> np.uint64(64 - BITS)
        found.append(words.row[held].astype(np.int64) << BITS | name.astype(np.int64))
    packed = np.unique(np.concatenate(found))
    return packed >> BITS, packed & ((1 << BITS) - 1)


def _all_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [(at + row, feature) for at, words in text_chunks(texts) if len(words.hash) for row, feature in [_features(words)]]
    return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def swapped(text: str) -> str | None:
    """The text with every identity term replaced by the next of its line, or None if it has none.

    Words end where those of the features do, and marks around them stay.
    """
    words, found = _GAP.split(text), False
    for i, word in enumerate(words):
        bare = word.strip(_MARKS)
        other = _FOLLOWING.get(bare.lower())
        if other:
            words[i], found = word.replace(bare, other, 1), True
    return "".join(words) if found else None


def fit(texts: pa.Array, label: np.ndarray, fairness: float = 5.0, decay: float = 1e-4) -> Toxicity:
    """Logistic regression on the most telling features, with the swap penalty weighed by ``fairness``."""
    row, feature = _all_features(texts)
    n, dims = len(label), 1 << BITS
    positive = label[row] > 0
    total = [max(1, label.sum()), max(1, n - label.sum())]
    share = [np.bincount(feature[side], minlength=dims) / t for side, t in zip((positive, ~positive), total)]
    common = np.bincount(feature, minlength=dims) / max(1, n)
    telling = np.abs(share[0] - share[1]) / np.sqrt(common * (1 - common) * (1 / total[0] + 1 / total[1]) + 1e-9)
    chosen = np.zeros(dims, bool)
    chosen[np.argsort(-telling, kind="stable")[:FEATURES]] = True
    chosen &= telling >= DEVIATIONS
    others = [(i, s) for i, t in enumerate(texts.to_pylist()) if t and (s := swapped(t))]
    pair = np.array([i for i, _ in others], np.int64)
    other_row, other = _all_features(pa.array([s for _, s in others], pa.string()))
    keep, other_keep = chosen[feature], chosen[other]
    row, feature, other_row, other = row[keep], feature[keep], other_row[other_keep], other[other_keep]

    weights, bias = np.zeros(dims), np.zeros(1)
    steps = Adam([weights, bias], 0.05)
    balance = np.where(label > 0, 0.5 / max(1, label.sum()), 0.5 / max(1, n - label.sum()))
    for _ in range(ROUNDS):
        score = sigmoid(bias + np.bincount(row, weights[feature], n))
        slope = (score - label) * balance
        gradient = np.zeros(dims)
        if len(pair):
            twin = sigmoid(bias + np.bincount(other_row, weights[other], len(pair)))
            moved = 2 * fairness * (score[pair] - twin) / n
            slope += np.bincount(pair, moved * score[pair] * (1 - score[pair]), n)
            back = -moved * twin * (1 - twin)
            gradient += np.bincount(other, back[other_row], dims)
            steps_bias = back.sum()
        else:
            steps_bias = 0.0
        gradient += np.bincount(feature, slope[row], dims) + decay * weights
        steps.update([gradient, np.array([slope.sum() + steps_bias])])
    return Toxicity(weights * chosen, float(bias[0]))


def fit_on(docs: DataFrame, labels: DataFrame, use: Column, label: str = "toxic") -> Toxicity:
    """Fit on at most ``PER_CLASS`` labelled documents of each class."""
    return fit(*labelled_sample(docs, labels, label, use, PER_CLASS))


def _scores(model: Toxicity, texts: pa.Array) -> np.ndarray:
    parts = [np.zeros(0)]
    for _, words in text_chunks(texts):
        n = len(words.offsets) - 1
        row, feature = _features(words) if len(words.hash) else (np.zeros(0, np.int64),) * 2
        parts.append(model.score(row, feature, n))
    return np.concatenate(parts)


def score_toxicity(docs: DataFrame, model: Toxicity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, from 0 to 1, of every whole text; texts without words get the score of no evidence."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch.column(1)))], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double")
            .withColumnRenamed("id", id_col))


def drop_toxic(docs: DataFrame, model: Toxicity, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    ship_package(docs.sparkSession)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(place)) < threshold))

    return docs.mapInArrow(run, docs.schema)
