"""Find benchmark passages in documents, up to a share of changed characters.

An edit changes at most ``GRAM`` of a passage's character q-grams.  A copy with few
edits therefore keeps a known number of them, and they lie close to one diagonal of
document and passage.  Shared q-grams are counted in overlapping bands of
diagonals, and the bands that reach the number are verified by banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.hashing import CHUNK_BYTES, mix
from salescast.session import ship_package

GRAM = 12
SHORT = 24       # characters under which one edit could leave no q-gram of that length
SHORT_GRAM = 5   # of passages that short; still shorter ones say nothing and aren't looked for
EDIT_SHARE = 0.05
MAX_BENCHMARK_CHARS = 50_000_000  # sent to every task
TABLE_BITS = 22
_PLACE = [np.uint64(p) for p in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def folded(text: str | None) -> str:
    """Lower case, with one space between words."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` characters from each position on."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    n = len(codes) - size + 1
    if size != GRAM:
        total = np.zeros(n, np.uint64)
        for j in range(size):
            total = mix(total + codes[j:j + n] * _PLACE[0])
        return total
    two = codes[:-1] * _PLACE[0] + codes[1:]
    four = mix(two[:-2] * _PLACE[1] + two[2:])
    return mix(four[:-8] * _PLACE[2] + four[4:-4] * _PLACE[3] + four[8:])


@dataclass
class Benchmark:
    """The passages to look for, with an index of their q-grams; short ones have an index of their own."""

    ids: list
    texts: list[str]
    gram_size: int = GRAM
    short: Benchmark | None = None

    def __post_init__(self):
        self.codes = [_codes(t) for t in self.texts]
        self.size = np.array([len(c) for c in self.codes], np.int64)
        self.edits = (self.size * EDIT_SHARE).astype(np.int64)
        self.least = np.maximum(1, self.size - self.gram_size + 1 - self.gram_size * self.edits)
        grams = [_grams(c, self.gram_size) for c in self.codes]
        gram = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(gram, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])[order]
        self.gram, self.first, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.gram >> np.uint64(64 - TABLE_BITS)] = True

    def candidates(self, codes: np.ndarray) -> np.ndarray:
        """(item, diagonal) of each band with enough shared q-grams; the diagonal is the band's lower end."""
        grams = _grams(codes, self.gram_size)
        at = np.flatnonzero(self.table[grams >> np.uint64(64 - TABLE_BITS)])
        if not len(at) or not len(self.gram):
            return np.zeros((0, 2), np.int64)
        slot = np.minimum(np.searchsorted(self.gram, grams[at]), len(self.gram) - 1)
        held = self.gram[slot] == grams[at]
        at, slot = at[held], slot[held]
        count = self.count[slot]
        index = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.first[slot], count)
        item = self.item[index]
        diagonal = np.repeat(at, count) - self.place[index] + int(self.size.max())
        step = self.edits[item] + 1
        band = diagonal // step
        key = np.concatenate([band, band - 1]) * len(self.ids) + np.tile(item, 2)
        key, n = np.unique(key, return_counts=True)
        item = key % len(self.ids)
        key, item = key[n >= self.least[item]], item[n >= self.least[item]]
        return np.stack([item, key // len(self.ids) * (self.edits[item] + 1) - int(self.size.max())], 1)


def least_edits(passage: np.ndarray, text: np.ndarray, diagonal: int, width: int) -> int:
    """Edits between a passage and the nearest part of a text, aligned within ``width`` diagonals.

    Cell d of a row stands for the text position that is d beyond the passage position plus ``diagonal``.
    """
    padded = np.zeros(len(passage) + width, np.int64) - 1
    begin = max(0, diagonal)
    piece = text[begin:max(begin, diagonal + len(padded))]
    padded[begin - diagonal:begin - diagonal + len(piece)] = piece
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, character in enumerate(passage):
        change = row + (padded[i:i + width] != character)
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)
        row = np.minimum.accumulate(change - steps) + steps
    return int(row.min())


def _leaks(benchmark: Benchmark, texts: list[str | None]) -> Iterator[tuple[int, object, int]]:
    """(text, item's id, edits) of each passage that a text has, the texts taken together a few megabytes at a time."""
    begin = 0
    while begin < len(texts):
        parts, end, total = [], begin, 0
        while end < len(texts) and (not parts or total < CHUNK_BYTES):
            parts.append(folded(texts[end]))
            total += len(parts[-1])
            end += 1
        codes = _codes("\0".join(parts))
        bounds = np.cumsum([0, *(len(p) + 1 for p in parts)])
        found: dict[tuple[int, int], int] = {}
        for item, diagonal in benchmark.candidates(codes).tolist():
            edits, size = int(benchmark.edits[item]), int(benchmark.size[item])
            row = int(np.searchsorted(bounds, diagonal + edits + size // 2, "right")) - 1
            if not 0 <= row < len(parts) or found.get((row, item)) == 0:
                continue
            if benchmark.texts[item] in parts[row]:
                found[row, item] = 0
                continue
            own = codes[bounds[row]:bounds[row + 1] - 1]
            # The band, and as many diagonals on either side as the edits outside the shared q-grams may lead away.
            cost = least_edits(benchmark.codes[item], own, diagonal - int(bounds[row]) - edits, 4 * edits + 2)
            if cost <= edits:
                found[row, item] = min(cost, found.get((row, item), cost))
        yield from ((begin + row, benchmark.ids[item], cost) for (row, item), cost in sorted(found.items()))
        begin = end
    if benchmark.short:
        yield from _leaks(benchmark.short, texts)


def read_benchmark(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Benchmark:
    """Fetch the passages after checking their size; those under ``SHORT_GRAM`` characters, and NULLs, aren't looked for."""
    size = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"The benchmark has {size} characters; look for it in parts of at most {MAX_BENCHMARK_CHARS}")
    rows = [(r[0], folded(r[1])) for r in items.select(id_col, text_col).distinct().orderBy(id_col, text_col).collect()]
    short = [r for r in rows if SHORT_GRAM <= len(r[1]) < SHORT]
    rows = [r for r in rows if len(r[1]) >= SHORT]
    return Benchmark([r[0] for r in rows], [r[1] for r in rows],
                     short=Benchmark([r[0] for r in short], [r[1] for r in short], SHORT_GRAM) if short else None)


def find_leaks(docs: DataFrame, benchmark: Benchmark, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``item_id`` and ``n_edits`` for each benchmark passage that a document has.

    At most one in twenty of a passage's characters may differ; case and the kind of
    white space don't count.  Each repeated row is reported; NULL and empty texts have no passages.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_leaks(benchmark, batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([f[0] for f in found], pa.int64())), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.int64())], names=["id", "item_id", "n_edits"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, item_id long, n_edits long").withColumnRenamed("id", id_col))


def drop_leaks(docs: DataFrame, benchmark: Benchmark, text_col: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    ship_package(docs.sparkSession)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            keep[[f[0] for f in _leaks(benchmark, batch.column(place).to_pylist())]] = False
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)
