"""Find and redact e-mail addresses, IP addresses, card numbers and phone numbers.

Rules find what is well formed and stands by itself.  They miss data that runs into a
neighbour, such as a card number behind a phone number, or is written differently.  So
generators also propose every span that could be personal data, overlapping ones included, and
boosted trees judge each by its format and surroundings.  The trees learn from pieces of the
corpus into which invented personal data and lookalikes were written.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.staging import stage
from salescast.session import ship_package

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
TRAIN_TEXTS = 1500     # documents that lend a piece of text to learn from
PIECE_CHARS = 1500     # of each of them
PRECISION = 0.99       # of held-out spans from a kind's threshold on
ROUNDS, DEPTH = 20, 4

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CLUSTER = re.compile(r"[0-9](?:[0-9]|[ ().+-]{1,3}(?=[0-9]))*")
_DIGITS = re.compile(r"[0-9]+")
_SPELLED_AT = re.compile(r" ?[(\[] ?at ?[)\]] ?", re.I)
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.| ?[(\[] ?dot ?[)\]] ?)[A-Za-z0-9-]{1,63}){1,8}", re.I)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, int]  # start, kind, end, in code points


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _local_start(text: str, at: int, least: int) -> int:
    while at > least and text[at - 1] in _LOCAL:
        at -= 1
    return at


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def rule_spans(text: str) -> list[Span]:
    """What the rules find, in order; matches of one kind don't overlap.  Takes time in proportion to the text."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = _local_start(text, at, end)
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, EMAIL, end))
        at = text.find("@", max(at + 1, end))
    for run in _DOTTED.finditer(text):
        parts = list(_DIGITS.finditer(text, run.start(), run.end()))
        for i in range(0, len(parts) - 3, 4):
            if all(_is_byte(p.group()) for p in parts[i:i + 4]):
                spans.append((parts[i].start(), IP, parts[i + 3].end()))
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((match.start(), CARD, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match.group())) <= 15:
            spans.append((match.start(), PHONE, match.end()))
    return sorted(spans)


def proposed_spans(text: str) -> Iterator[Span]:
    """Every span that might be personal data: runs of neighbouring digit groups, and addresses with spelled-out marks."""
    for cluster in _CLUSTER.finditer(text):
        groups = [m.span() for m in _DIGITS.finditer(text, *cluster.span())]
        for i, (start, _) in enumerate(groups):
            n, gaps = 0, set()
            for j in range(i, min(i + 19, len(groups))):
                if j > i:
                    gaps.add(text[groups[j - 1][1]:groups[j][0]])
                end = groups[j][1]
                n += end - groups[j][0]
                if n > 19:
                    break
                if n >= 12 and gaps <= {" ", "-"}:
                    yield start, CARD, end
                if j == i + 3 and gaps == {"."}:
                    yield start, IP, end
                if 9 <= n <= 15:
                    before = start
                    while before and start - before < 2 and text[before - 1] in "+(":
                        before -= 1
                    yield before, PHONE, end
    for mark in _SPELLED_AT.finditer(text):
        start = _local_start(text, mark.start(), max(0, mark.start() - 64))
        domain = _SPELLED_DOMAIN.match(text, mark.end())
        if domain and start < mark.start():
            yield start, EMAIL, domain.end()


def _side(char: str) -> int:
    """What stands beside a span: nothing or a space, a letter, a digit, or one of the marks that numbers hold."""
    return 0 if not char or char.isspace() else 1 if char.isalpha() else 2 if char.isdigit() else 3 if char in "+-.(@" else 4


def describe(text: str, span: Span) -> list[float]:
    """Format and surroundings of a span as numbers."""
    start, kind, end = span
    own = text[start:end]
    groups = [m.group() for m in _DIGITS.finditer(own)] or [""]
    digits, sizes = "".join(groups), [len(g) for g in groups]
    before, after = text[max(0, start - 2):start], text[end:end + 2]
    return [kind, len(digits), len(own), len(groups), min(sizes), max(sizes), sizes[0], sizes[-1], sizes[1] if len(sizes) > 1 else 0,
            kind == CARD and passes_luhn(digits), kind == IP and all(_is_byte(g) and (g == "0" or g[0] != "0") for g in groups),
            own[0] == "+", own.count("(") - own.count(")"), own.count("("), own.count("-"), own.count("."), own.count(" "),
            int(digits[0]) if digits else -1, _side(before[-1:]), _side(after[:1]), _side(before[:1]) if len(before) > 1 else 0,
            _side(after[1:]), own.lower().count("dot"), len(own.rsplit(".", 1)[-1]) if kind == EMAIL else 0]


def _invented(rng: random.Random) -> tuple[str, int | None]:
    """Invented personal data with its kind, or a lookalike with None."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(3, 8)))
    card = rng.choice("3456") + digits(rng.choice([14, 14, 14, 13, 12]))
    valid = card + next(d for d in "0123456789" if passes_luhn(card + d))
    spaced = lambda number, mark: mark.join(number[i:i + 4] for i in range(0, len(number), 4))
    area, line = str(rng.randint(200, 999)), digits(4)
    at, dot = rng.choice([("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", ".")])
    octets = [str(rng.randint(0, 255)) for _ in range(4)]
    return rng.choice([
        lambda: (valid, CARD), lambda: (spaced(valid, rng.choice(" -")), CARD),
        lambda: (f"+{rng.randint(1, 99)} ({area}) {digits(3)}-{line}", PHONE), lambda: (f"({area}) {digits(3)}-{line}", PHONE),
        lambda: (f"+{rng.randint(1, 99)}{rng.choice(' -')}{area} {digits(3)} {line}", PHONE), lambda: (f"+{rng.randint(1, 99)}{area}{digits(7)}", PHONE),
        lambda: (".".join(octets), IP), lambda: (word() + at + word() + dot + rng.choice(["com", "org", "net", "de"]), EMAIL),
        lambda: (card + str((int(valid[-1]) + rng.randint(1, 9)) % 10), None), lambda: (next(d for d in iter(lambda: digits(rng.randint(9, 19)), None) if not passes_luhn(d)), None),
        lambda: (f"token={rng.randbytes(12).hex()}", None), lambda: (f"{word()}{digits(12)}{word()}", None),
        lambda: (f"20{digits(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)} {rng.randint(10, 23)}:{digits(2)}", None),
        lambda: (".".join([*octets, str(rng.randint(0, 99))]), None), lambda: (f"{digits(3)} {digits(3)} {digits(3)} {digits(3)}", None),
        lambda: (f"0.{digits(12)}", None), lambda: (f"{word()} (at) {word()}", None)])()


def examples(text: str, seed: int) -> Iterator[tuple[list[float], int]]:
    """Features and labels of the spans proposed around what is written into ``text`` between its words.

    A proposal is right if it is exactly one of the invented items of its kind.
    Proposals that touch nothing invented have no label and are left out.
    """
    rng = random.Random(seed)
    start = rng.randrange(max(1, len(text) - PIECE_CHARS))
    words, parts, at, items = text[start:start + PIECE_CHARS].split(" "), [], 0, []
    for i in range(0, len(words), 25):
        piece = " ".join(words[i:i + 25]) + " "
        parts.append(piece)
        at += len(piece)
        for _ in range(rng.choice([1, 1, 2, 3])):
            item, kind = _invented(rng)
            items.append((at, kind, at + len(item)))
            parts.append(item + rng.choice([" ", " ", " ", ", "]))
            at += len(parts[-1])
    made, right = "".join(parts), {i for i in items if i[1] is not None}
    touched = np.zeros(len(made) + 1, bool)
    for begin, _, end in items:
        touched[begin:end] = True
    for span in proposed_spans(made):
        if touched[span[0]:span[2]].any():
            yield describe(made, span), int(span in right)


@dataclass
class Judge:
    """Boosted trees as arrays, and the score from which on each kind is redacted."""

    feature: np.ndarray   # of each node; -1 in leaves
    value: np.ndarray     # threshold of an inner node, prediction of a leaf
    left: np.ndarray      # the right child is the one behind it
    roots: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root, weight in zip(self.roots, self.weights):
            node = np.full(len(x), root)
            for _ in range(DEPTH):
                inner = self.feature[node] >= 0
                step = self.left[node] + (x[rows, self.feature[node]] > self.value[node])
                node = np.where(inner, step, node)
            total += weight * self.value[node]
        return 1 / (1 + np.exp(-2 * total))


def _flatten(model) -> Judge:
    feature, value, left, roots = [], [], [], []

    def fill(at: int, node) -> None:
        if node.subtreeDepth() == 0:
            value[at] = node.prediction()
            return
        feature[at], value[at], left[at] = node.split().featureIndex(), node.split().threshold(), room(2)
        fill(left[at], node.leftChild())
        fill(left[at] + 1, node.rightChild())

    def room(n: int) -> int:
        feature.extend([-1] * n), value.extend([0.0] * n), left.extend([0] * n)
        return len(feature) - n

    for tree in model.trees:
        roots.append(room(1))
        fill(roots[-1], tree._java_obj.rootNode())
    return Judge(*map(np.array, (feature, value, left, roots, model.treeWeights)), np.full(len(KINDS), 2.0))


def _threshold(score: np.ndarray, right: np.ndarray) -> float:
    """The lowest score from which on at least ``PRECISION`` of the spans are right; above 1 if there is none."""
    order = np.argsort(-score, kind="stable")
    score, share = score[order], np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    last = np.append(score[1:] < score[:-1], True)[:len(score)]  # equal scores are taken together
    held = np.flatnonzero(last & (share >= PRECISION))
    return float(score[held[-1]]) if len(held) else 2.0


def fit_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Judge | None:
    """Fit on pieces of at most ``TRAIN_TEXTS`` documents, those with the smallest id hashes; a fifth only sets the thresholds.

    Examples are made where the documents lie.  None if no document has a text.
    """
    ship_package(docs.sparkSession)
    named = docs.where(F.col(id_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = named.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(TRAIN_TEXTS)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(seed, x, label) for seed, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for x, label in examples(text, seed)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([list(map(float, r[1])) for r in rows], pa.list_(pa.float64())),
                                              pa.array([float(r[2]) for r in rows], pa.float64())], names=["seed", "x", "label"])

    texts = named.join(F.broadcast(chosen), "id").select(F.xxhash64("id").alias("seed"), "text")
    rows = stage(texts.mapInArrow(make, "seed long, x array<double>, label double"), "private_examples")
    held_out = F.pmod("seed", F.lit(5)) == 0
    train = rows.where(~held_out).select(array_to_vector("x").alias("features"), "label")
    if train.isEmpty():
        return None
    judge = _flatten(GBTClassifier(maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(train))
    test = rows.where(held_out).select("x", "label").toPandas()
    if len(test):
        x, right = np.stack(test["x"]), test["label"].to_numpy()
        score = judge.score(x)
        judge.thresholds = np.array([_threshold(score[x[:, 0] == k], right[x[:, 0] == k]) for k in range(len(KINDS))])
    return judge


def all_spans(texts: list[str], judge: Judge | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text, what the rules find, and that with the best proposals that touch none of it nor each other."""
    found = [rule_spans(t) for t in texts]
    proposals = [(i, span) for i, text in enumerate(texts) for span in proposed_spans(text)] if judge else []
    added: dict[int, list] = {}
    if proposals:
        score = judge.score(np.array([describe(texts[i], span) for i, span in proposals], float))
        good = score >= judge.thresholds[[span[1] for _, span in proposals]]
        for j in np.flatnonzero(good):
            i, span = proposals[j]
            added.setdefault(i, []).append((-score[j], span[0] - span[2], span))
    out = []
    for i, base in enumerate(found):
        more = []
        if i in added:
            taken = np.zeros(len(texts[i]), bool)
            for start, _, end in base:
                taken[start:end] = True
            for _, _, (start, kind, end) in sorted(added[i]):
                if not taken[start:end].any():
                    taken[start:end] = True
                    more.append((start, kind, end))
        out.append((base, sorted(base + more)))
    return out


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _column(spans: list[list[Span]]) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in row] for row in spans], pa.list_(kind))


def find_private_data(docs: DataFrame, judge: Judge | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``by_rule`` and ``spans`` of each whole text: spans found by the rules alone, and all of them.

    Positions count code points from 0, ends are exclusive.  Spans are in order of start, then of kind as in ``KINDS``.
    NULL and empty texts have none; repeated rows each keep a row.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = all_spans([t or "" for t in batch.column(1).to_pylist()], judge)
            yield pa.RecordBatch.from_arrays([batch.column(0), _column([b for b, _ in spans]), _column([a for _, a in spans])],
                                             names=["id", "by_rule", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, by_rule {_SPANS}, spans {_SPANS}").withColumnRenamed("id", id_col))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the first names the whole."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, judge: Judge | None, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; all rows and other columns stay as they are."""
    ship_package(docs.sparkSession)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            clean = [None if t is None else redacted(t, spans) for t, (_, spans) in zip(texts, all_spans([t or "" for t in texts], judge))]
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
