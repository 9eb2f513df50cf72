"""Count subword tokens without keeping their ids.

Pieces of a SentencePiece vocabulary never run from a word into the space
behind it.  A text's count is therefore the sum over its pre-tokens, words with the
spaces before them.  The tokenizer runs once for each distinct pre-token of all texts,
and the texts' pre-token frequencies are joined to the resulting table of counts.

Common pre-tokens, of which there can only be so many, go to every task.  The others
are joined by a shuffle, in which none of them can be frequent enough to be a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.hashing import byte_chunks, hash_spans
from salescast.llm.staging import stage
from salescast.session import ship_package

SPACE = "▁"
COMMON = 1_000_000  # a pre-token is common if it makes up at least this part of all


def _pretokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each pre-token, without the one space that the tokenizer puts before every text."""
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    space = data == 0x20
    split = begins[:-1].copy()
    split[1:] |= space[1:] & ~space[:-1]
    start = np.flatnonzero(split)
    end = np.append(start[1:], len(data))[:len(start)]
    row = np.searchsorted(offsets, start, "right") - 1
    return start + ~begins[start], end, row


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pre-tokens of each chunk of text and how often they occur in it."""
    for batch in batches:
        for _, data, offsets in byte_chunks(batch.column(0)):
            start, end, _ = _pretokens(data, offsets)
            start, end = start[start < end], end[start < end]
            _, first, times = np.unique(hash_spans(data, start, end), return_index=True, return_counts=True)
            text = data.tobytes()
            words = pa.array([text[start[i]:end[i]] for i in first], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(times.astype(np.int64))], names=["word", "times"])


def _tokenize(model: bytes):
    """Pieces of each pre-token, which is from here on known by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at, data, offsets in byte_chunks(batch.column(0)):
                words = batch.column(0).slice(at, len(offsets) - 1)
                pieces = [len(ids) for ids in tokenizer.encode(words.to_pylist(), num_threads=1)]
                hashes = hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(pieces, pa.int32()), batch.column(1).slice(at, len(words))],
                                                 names=["hash", "pieces", "times"])
    return run


def _profile(shared):
    """Each text's size, the tokens of its common pre-tokens, and how often it has each of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, pieces = shared.value
        for batch in batches:
            for at, data, offsets in byte_chunks(batch.column(1)):
                n = len(offsets) - 1
                start, end, row = _pretokens(data, offsets)
                lone = start == end  # a single space at the end of a text is a token
                total = np.bincount(row[lone], minlength=n)
                hashes, row = hash_spans(data, start[~lone], end[~lone]).view(np.int64), row[~lone]
                place = np.searchsorted(common, hashes)
                known = np.append(common, 0)[place] == hashes
                known &= place < len(common)
                total = total + np.bincount(row[known], pieces[place[known]], n).astype(np.int64)
                hashes, row = hashes[~known], row[~known]
                order = np.lexsort((hashes, row))
                hashes, row = hashes[order], row[order]
                first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[:len(row)])
                bounds = pa.array(np.searchsorted(row[first], np.arange(n + 1)), pa.int32())
                times = np.diff(np.append(first, len(row)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), batch.column(2).slice(at, n), pa.array(total.astype(np.int64)),
                     pa.ListArray.from_arrays(bounds, pa.array(hashes[first])),
                     pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))],
                    names=["id", "n_bytes", "n_tokens", "hash", "times"])
    return run


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON) -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of each text, without begin and end tokens.

    ``model_path`` names a SentencePiece model that the driver can open; tasks get its
    content.  NULL and empty texts have no tokens.  Every row is counted, repeated or not.
    At most ``common`` pre-tokens are sent to every task.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = map(tokenizer.id_to_piece, range(tokenizer.get_piece_size()))
    if any(SPACE in piece.lstrip(SPACE) for piece in vocabulary):
        raise ValueError(f"{model_path} has pieces that run over a space, so words can't be counted one by one")
    spark = docs.sparkSession
    ship_package(spark)

    # To the tokenizer its own mark for a space is one, so it separates pre-tokens as well.
    text = F.replace(F.col(text_col), F.lit(SPACE), F.lit(" "))
    words = docs.select(text.alias("text")).mapInArrow(_distinct, "word string, times long")
    words = words.groupBy("word").agg(F.sum("times").alias("times"))
    counts = stage(words.mapInArrow(_tokenize(model), "hash long, pieces int, times long"), "pretokens")
    total = counts.agg(F.sum("times")).first()[0] or 0
    is_common = F.col("times") >= total / common
    table = counts.where(is_common).select("hash", "pieces").toPandas().sort_values("hash")
    shared = spark.sparkContext.broadcast((table["hash"].to_numpy(np.int64), table["pieces"].to_numpy(np.int64)))

    kind = docs.schema[id_col].dataType.simpleString()
    profile = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")).mapInArrow(
        _profile(shared), f"id {kind}, n_bytes long, n_tokens long, hash array<long>, times array<int>")
    profile = stage(profile.withColumn("row", F.monotonically_increasing_id()), "token_profiles")
    rare = profile.select("row", F.inline(F.arrays_zip("hash", "times"))).join(counts.where(~is_common).select("hash", "pieces"), "hash")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare"))
    return profile.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_bytes", (F.col("n_tokens") + F.coalesce("rare", F.lit(0))).alias("n_tokens"))
