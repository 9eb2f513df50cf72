"""Remove passages that an earlier document has too, found by recompression.

Rounds of recompression rename a text: runs of one word become one symbol, then
neighbours whose names differ in a chosen bit become pairs.  Names are hashes of
what they stand for, so they are the same everywhere, and where a symbol
begins depends on a few words around it only.  Equal passages thus have equal
symbols inside.  One symbol start in each window of words represents it; only
windows whose representative also stands in another document are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.hashing import Words, mix, spread, text_chunks
from salescast.session import ship_package

CONTEXT = 3  # words on either side that decide whether a symbol of the second round begins
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def symbol_starts(words: Words) -> np.ndarray:
    """The words with which symbols begin after a round of runs and pairs and one more of pairs."""
    if not len(words.hash):
        return np.zeros(0, np.int64)
    new = np.ones(len(words.hash), bool)
    new[1:] = (words.hash[1:] != words.hash[:-1]) | (words.row[1:] != words.row[:-1])
    start = np.flatnonzero(new)
    run = np.diff(np.append(start, len(new))) > 1
    name = words.hash[start]
    for bit in (np.uint64(7), np.uint64(11)):
        left = (name >> bit & np.uint64(1)).astype(bool)
        pair = left[:-1] & ~left[1:] & ~run[:-1] & ~run[1:] & (words.row[start[1:]] == words.row[start[:-1]])
        first = np.append(pair, False)
        name = np.where(first, mix(name * _PAIR + np.append(name[1:], name[:1])), name)
        keep = ~np.append(False, pair)
        start, name, run = start[keep], name[keep], run[keep]
    return start


def representatives(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and representative of each window of ``width`` words.

    The representative is a hash of the words around the chosen symbol start, all inside the window.
    """
    window, first = words.windows(width)
    around = width - 2 * CONTEXT
    name, begin = words.windows(around)
    value = np.full(len(words.hash) + width, np.uint64(2**64 - 1))
    value[begin + CONTEXT] = name >> np.uint64(1) | np.uint64(1 << 63)
    starts = symbol_starts(words)
    value[starts] &= np.uint64(2**63 - 1)
    value[np.setdiff1d(starts, begin + CONTEXT, assume_unique=True)] = np.uint64(2**64 - 1)
    least = value[first + CONTEXT]
    for place in range(CONTEXT + 1, width - CONTEXT):
        least = np.minimum(least, value[first + place])
    return window, first, least


def _own(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    return mix(value ^ mix(row.astype(np.uint64) + np.uint64(1)))


def _listed(column: pa.ListArray, at: int, n: int) -> np.ndarray:
    """The values listed in each of ``n`` rows, each mixed with its row."""
    part = column.slice(at, n)
    lengths = part.value_lengths().fill_null(0).to_numpy()
    return _own(np.repeat(np.arange(n), lengths), part.flatten().to_numpy(zero_copy_only=False).view(np.uint64))


def _pairs(ids: pa.Array, at: int, row: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    """One row for each distinct value of a text."""
    _, keep = np.unique(_own(row, value), return_index=True)
    return pa.RecordBatch.from_arrays([pa.array(value[keep].view(np.int64)), ids.take(pa.array(row[keep] + at))], names=["key", "id"])


def _mark(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in text_chunks(batch.column(1)):
                _, first, least = representatives(words, width)
                yield _pairs(batch.column(0), at, words.row[first], least)
    return run


def _windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in text_chunks(batch.column(1)):
                window, first, least = representatives(words, width)
                row = words.row[first]
                held = np.isin(_own(row, least), _listed(batch.column(2), at, len(words.offsets) - 1))
                yield _pairs(batch.column(0), at, row[held], window[held])
    return run


def _remove(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in text_chunks(batch.column(1)):
                n = len(words.offsets) - 1
                window, first = words.windows(width)
                gone = first[np.isin(_own(words.row[first], window), _listed(batch.column(2), at, n))]
                covered = np.zeros(len(words.hash) + 1, np.int64)
                covered[gone] += 1
                covered[np.minimum(gone + width, len(words.hash))] -= 1
                keep = np.cumsum(covered)[:-1] == 0
                length = words.end[keep] - words.start[keep] + 1
                index, _ = spread(words.start[keep], length)
                text = np.append(words.data, np.uint8(32))[index]
                ends = np.cumsum(length)
                text[ends - 1] = 32
                text = text.tobytes()
                kept = np.bincount(words.row[keep], minlength=n)
                stop = np.concatenate([[0], ends])[np.cumsum(kept)]
                begin = np.append(0, stop[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(words.counts), pa.array(words.counts - kept),
                     pa.array([text[a:max(a, b - 1)].decode() for a, b in zip(begin, stop)], pa.string())],
                    names=["id", "n_words", "n_removed", "text"])
    return run


def _elsewhere(pairs: DataFrame, also_first: bool) -> DataFrame:
    """Per document the keys that another document has too, or only those of a document with a smaller id.

    Both sides of the join read the same exchange.
    """
    pairs = pairs.repartition("key")
    ends = pairs.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    held = pairs.join(ends, "key")
    return (held if also_first else held.where("id > low")).groupBy("id").agg(F.collect_list("key").alias("keys"))


def remove_repeats(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and the remaining ``text``, its words joined by single spaces.

    A word goes if it lies in a run of ``width`` words that also starts in a
    document with a smaller id.  All runs are judged on the input.  NULL texts have no
    words.  Documents with a NULL id are kept whole; rows sharing an id don't remove each other's words.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pair = f"key long not null, id {kind} not null"  # a filter on NULLs in one use would keep Spark from sharing exchanges
    named = texts.where("id is not null")
    shared = _elsewhere(named.mapInArrow(_mark(width), pair), True)
    windows = texts.join(shared, "id", "left").select("id", "text", "keys").mapInArrow(_windows(width), pair)
    return (texts.join(_elsewhere(windows, False), "id", "left").select("id", "text", "keys")
            .mapInArrow(_remove(width), f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_col))
