"""Draw the documents that look most like a target collection, by importance weights over hashed word runs.

A document's weight compares how common its word runs are in the target and in the corpus.
Random draws added to the weights make the highest scores a sample in proportion to them
(the Gumbel top-k rule).  Scores are put in order by regular sampling: sorted runs give
evenly spaced samples, these give splitters, each segment between two splitters is sorted by itself,
and the sizes of the segments before it turn places into exact ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.hashing import byte_chunks
from salescast.llm.staging import stage
from salescast.session import ship_package

STRIDE = 10_000        # rows of a sorted run from one sample to the next
SEGMENT_SAMPLES = 10   # samples from one splitter to the next
LONG_WORD = 64         # bytes; longer words are hashed one by one

_codes = np.arange(256)
INSIDE = np.isin(_codes, list(b"0123456789abcdefghijklmnopqrstuvwxyz")) | (_codes >= 128)
_LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
_STEP = np.array([zlib.crc32(bytes([255 - i])) for i in range(256)], np.uint32) ^ np.uint32(0xFF000000)  # by which a checksum takes in a byte
_FULL = np.uint32(0xFFFFFFFF)


def crc32_of(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of byte ranges, continued from the checksums ``before``."""
    length = end - start
    order = np.argsort(-length, kind="stable")
    at, left = start[order], length[order]
    state = np.full(len(order), _FULL) if before is None else before[order] ^ _FULL
    n_long = int(np.searchsorted(-left, -LONG_WORD))
    for i in range(n_long):
        state[i] = zlib.crc32(data[at[i]:at[i] + left[i]].tobytes(), int(state[i] ^ _FULL)) ^ 0xFFFFFFFF
    for j in range(int(left[n_long]) if n_long < len(left) else 0):
        now = slice(n_long, int(np.searchsorted(-left, -j)))
        state[now] = _STEP[(state[now] ^ data[at[now] + j]) & np.uint32(255)] ^ (state[now] >> np.uint32(8))
    out = np.empty(len(order), np.uint32)
    out[order] = state ^ _FULL
    return out


def _features(data: np.ndarray, offsets: np.ndarray, runs: tuple[int, int], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and text and bucket of each run of consecutive words, joined by one space."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = INSIDE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (begins[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (begins[1:] | ~inside[2:])) + 1
    n_words = np.diff(np.searchsorted(start, offsets))
    row = np.repeat(np.arange(len(n_words)), n_words)
    data = np.append(data, np.uint8(0x20))
    space = np.full(len(start), len(data) - 1)
    rows, found, state = [], [], None
    for size in range(1, runs[1] + 1):
        n = max(0, len(start) - size + 1)
        if state is not None:
            state = crc32_of(data, space[:n], space[:n] + 1, state[:n])
        state = crc32_of(data, start[size - 1:], end[size - 1:], state)
        if size >= runs[0]:
            whole = row[:n] == row[size - 1:]
            rows.append(row[:n][whole])
            found.append(state[whole] % np.uint32(buckets))
    return n_words, np.concatenate(rows), np.concatenate(found).astype(np.int64)


def bucket_counts(docs: DataFrame, text_col: str, runs: tuple[int, int], buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; tasks send one number per bucket."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in byte_chunks(batch.column(0)):
                total += np.bincount(_features(data, offsets, runs, buckets)[2], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log of how much more common each bucket is in the target, smoothed by one run a bucket."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray, runs: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in byte_chunks(batch.column(1)):
                n_words, row, bucket = _features(data, offsets, runs, len(gains))
                n = len(n_words)
                features, total = np.bincount(row, minlength=n), np.zeros(n, np.int64)
                np.add.at(total, row, gains[bucket])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(n_words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                    names=["id", "n_words", "n_features", "weight"])
    return run


ORDER = [("score", "descending"), ("id", "ascending"), ("row", "ascending")]


def _ordering() -> list[Column]:
    return [F.desc("score"), F.asc_nulls_last("id"), F.asc("row")]


def _samples(stride: int):
    """Every ``stride``-th row of a sorted run; runs start at different places, so that short ones count as well."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_at = int(TaskContext.get().partitionId() * 0.6180339887 % 1 * stride)
        for batch in batches:
            taken = np.arange(next_at, len(batch), stride)
            next_at += len(taken) * stride - len(batch)
            yield batch.take(pa.array(taken))
    return run


def _segments(splitters: pa.Table):
    """Adds to each row the number of splitters up to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = pa.concat_tables([splitters, pa.Table.from_batches([batch]).select(splitters.column_names).cast(splitters.schema)])
            order = pc.sort_indices(both, sort_keys=ORDER, null_placement="at_end").to_numpy()
            segment = np.empty(len(both), np.int64)
            segment[order] = np.cumsum(order < len(splitters))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment[len(splitters):])], names=[*batch.schema.names, "segment"])
    return run


def exact_ranks(rows: DataFrame, stride: int = STRIDE) -> DataFrame:
    """``rows`` with their ``rank`` from 1: highest score first, then the smallest id, NULL last, then the smallest row.

    ``row`` tells apart rows that are equal otherwise, so segments stay small whatever repeats.
    """
    ship_package(rows.sparkSession)
    keys = [name for name, _ in ORDER]
    runs = rows.sortWithinPartitions(*_ordering())
    samples = runs.select(keys).mapInArrow(_samples(stride), rows.select(keys).schema).toArrow().sort_by(ORDER)
    splitters = samples.take(pa.array(np.arange(SEGMENT_SAMPLES, len(samples), SEGMENT_SAMPLES)))
    placed = stage(runs.mapInArrow(_segments(splitters), rows.schema.add("segment", "long")), "segments")
    sizes = placed.groupBy("segment").agg(F.count("*").alias("n"))
    # As many rows as there are segments, so one task adds them up.
    before = sizes.select("segment", (F.sum("n").over(Window.orderBy("segment")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*_ordering()))
    return (placed.withColumn("place", place).join(F.broadcast(before), "segment")
            .select(*rows.columns, (F.col("before") + F.col("place")).alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, runs: tuple[int, int] = (1, 1),
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", stride: int = STRIDE) -> DataFrame:
    """One row per document: ``id_col``, n_words, n_features, weight, score, and the rank of those that are drawn.

    Words are lower-cased runs of letters, digits and non-ASCII characters; features are all runs of
    ``runs[0]`` to ``runs[1]`` of them.  Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, rounded down.  Whole texts count.  NULL and empty texts have no features and weight 0.
    Repeated rows are documents of their own with one score; ties go to the smaller id, a NULL id comes last.
    An empty target makes all weights reflect the corpus alone.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col, runs, buckets), bucket_counts(target, text_col, runs, buckets))
    kind = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _weigh(gains, runs), f"id {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    scored = stage(weighed.withColumn("score", F.col("weight") + noise).withColumn("row", F.monotonically_increasing_id()), "weights")
    drawable = F.col("n_words") >= least_words
    n_drawn = scored.where(drawable).count() * percent // 100
    ranked = exact_ranks(scored.where(drawable), stride).withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    columns = [F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(scored.where(~drawable).withColumn("rank", F.lit(None).cast("long")).select(columns))
