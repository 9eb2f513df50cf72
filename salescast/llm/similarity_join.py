"""Link documents whose word shingles overlap by a stated share, and name their groups.

Three steps, all on distinct shingle sets, so that exact copies cost one row:

1. Every set gets a min-hash signature.  Sets that agree in one band of it are
   compared by whole signatures, and what may be similar enough forms families.
2. Inside a family a T-occurrence search over the inverted lists of the real
   shingles finds every link: short lists are merged, long ones only probed for
   the documents that can still reach the required overlap (DivideSkip).
3. Links become components.

Signatures only decide which texts are searched together.  Their thresholds
lose a pair that just reaches the similarity with a chance below one in a
million; what is linked is always decided on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.components import connected_components
from salescast.llm.hashing import mix, text_chunks
from salescast.llm.staging import stage, unused
from salescast.session import ship_package

SLOTS = 64
MISS = 1e-6
FAMILY_SHINGLES = 1_000_000  # of a block; a search task holds two blocks at most
BUCKET_ROWS = 50_000

_random = np.random.Generator(np.random.PCG64(64))
_FLIP = _random.integers(0, 2**63, SLOTS, dtype=np.uint64)
_TURN = _random.integers(0, 2**63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_rows(percent: int) -> int:
    """The most signature slots a band may have for similar sets to share one all but surely."""
    s = percent / 100
    return max([r for r in range(1, 9) if (1 - s**r) ** (SLOTS // r) < MISS], default=1)


def least_matches(percent: int) -> int:
    """The slots in which two signatures agree all but surely if their sets are similar."""
    s, tail = percent / 100, 0.0
    for t in range(SLOTS + 1):
        tail += math.comb(SLOTS, t) * s**t * (1 - s) ** (SLOTS - t)
        if tail > MISS:
            return t
    return SLOTS


def _sketches(k: int, rows_per_band: int):
    bands = SLOTS // rows_per_band

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in text_chunks(batch.column(1), lower=True):
                n = len(words.offsets) - 1
                row, shingle = words.shingles(k)
                sizes = np.bincount(row, minlength=n)
                held = np.flatnonzero(sizes)
                first = (np.cumsum(sizes) - sizes)[held]
                slots = np.zeros((n, SLOTS), np.uint64)
                key = np.zeros(n, np.uint64)
                if len(held):
                    key[held] = mix(np.add.reduceat(mix(shingle), first) + sizes[held].astype(np.uint64))
                    for j in range(SLOTS):
                        slots[held, j] = np.minimum.reduceat((shingle ^ _FLIP[j]) * _TURN[j], first)
                band = np.zeros((n, bands), np.uint64)
                for j in range(rows_per_band):
                    band = mix(band + slots[:, j:bands * rows_per_band:rows_per_band] + np.uint64(j + 1))
                band = mix(band + np.arange(bands, dtype=np.uint64))
                signature = mix(slots).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, n), batch.column(2).slice(at, n), pa.array(sizes), pa.array(key.view(np.int64)),
                    pa.array([s.tobytes() for s in signature], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, n * bands + 1, bands, dtype=np.int32),
                                             pa.array(band.view(np.int64).ravel()))],
                    names=["id", "text_key", "n_shingles", "set_key", "signature", "bands"])
    return run


def _families(least: int):
    """Edges that connect, inside every band, the sets whose signatures agree often enough."""
    def run(table: pa.Table) -> pa.Table:
        band, key = table["band"].to_numpy(), table["set_key"].to_numpy()
        order = np.lexsort((key, band))
        band, key = band[order], key[order]
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SLOTS)[order]
        first = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
        sizes = np.diff(np.append(first, len(band)))
        hub = np.repeat(first, sizes)
        near = (signature == signature[hub]).sum(1) >= least
        a, b = [key[near]], [key[hub[near]]]
        group = np.where(near, hub, np.arange(len(band)))  # what is already connected inside the band
        for at in np.unique(hub[~near]):
            own = slice(at, at + sizes[np.searchsorted(first, at)])
            for i in at + np.flatnonzero(~near[own]):
                alike = group[own][(signature[own] == signature[i]).sum(1) >= least]
                joined = np.unique(alike[alike != group[i]])
                a.append(key[joined])
                b.append(np.full(len(joined), key[i]))
                group[own][np.isin(group[own], joined)] = group[i]
        a, b = np.concatenate(a), np.concatenate(b)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1)[a != b], axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def search_links(row: np.ndarray, shingle: np.ndarray, n: int, percent: int, other: np.ndarray | None = None):
    """T-occurrence search among ``n`` sets given as sorted (row, shingle) pairs.

    Yields each set with all smaller (or equal and earlier) sets it links with.
    ``other`` splits the sets in two sides; then only links across are found.
    """
    sizes = np.bincount(row, minlength=n)
    rank = np.empty(n, np.int64)
    by_size = np.argsort(sizes, kind="stable")
    rank[by_size] = np.arange(n)
    # Inverted lists: postings of each shingle, as ranks in order of set size.
    ranks = rank[row]
    order = np.lexsort((ranks, shingle))
    postings = ranks[order]
    start = np.flatnonzero(np.concatenate([[True], np.diff(shingle[order]) != 0])) if len(order) else order
    length = np.diff(np.append(start, len(order)))
    list_of = np.empty(len(order), np.int64)
    list_of[order] = np.repeat(np.arange(len(start)), length)
    bound = np.cumsum(sizes) - sizes
    sorted_sizes = sizes[by_size]
    for at, q in enumerate(by_size):
        size = sizes[q]
        low = int(np.searchsorted(sorted_sizes, -(-percent * size // 100)))
        if not size or low >= at:
            continue
        lists = list_of[bound[q]:bound[q] + size]
        lists = lists[length[lists] > 1]
        need = -(-percent * size // 100)  # of any partner, the smallest being the least demanding
        if len(lists) < need:
            continue
        lists = lists[np.argsort(length[lists], kind="stable")]
        skip = int(need / (0.5 * math.log2(length[lists[-1]] + 1) + 1))
        merged, probed = lists[:len(lists) - skip], lists[len(lists) - skip:]
        runs = length[merged]
        index = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(start[merged], runs)
        hits = np.bincount(postings[index], minlength=n)[low:at]
        found = np.flatnonzero(hits >= max(1, need - skip)) + low
        if other is not None:
            found = found[other[by_size[found]] != other[q]]
        overlap = hits[found - low]
        for j, long in enumerate(probed):
            own = postings[start[long]:start[long] + length[long]]
            place = np.minimum(np.searchsorted(own, found), len(own) - 1)
            overlap = overlap + (own[place] == found)
            reach = overlap + (len(probed) - j - 1) >= need
            if not reach.all():
                found, overlap = found[reach], overlap[reach]
            if not len(found):
                break
        linked = found[100 * overlap >= percent * (size + sorted_sizes[found] - overlap)]
        if len(linked):
            yield q, by_size[linked]


def _search(k: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        rows, shingles, keys = [], [], []
        at = 0
        for _, words in text_chunks(table["text"], lower=True):
            row, shingle = words.shingles(k)
            rows.append(row + at)
            shingles.append(shingle)
            at += len(words.offsets) - 1
        keys, block = table["set_key"].to_numpy(), table["block"].to_numpy()
        row, shingle = np.concatenate(rows), np.concatenate(shingles)
        across = table["low"][0].as_py() != table["high"][0].as_py()
        label, links = np.arange(at), np.zeros(at, np.int64)
        for q, found in search_links(row, shingle, at, percent, block if across else None):
            links[q] += len(found)
            links[found] += 1
            joined = np.unique(label[np.append(found, q)])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
        held = np.flatnonzero(links)
        return pa.table({"a": keys[held], "b": keys[label[held]], "n_links": links[held]})
    return run


def text_key(text_col: str) -> Column:
    """A hash that tells apart the texts of rows with one id."""
    return F.xxhash64(text_col)


def linked_rows(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``text_key``, ``n_shingles``, ``component`` and ``n_links``.

    Documents are linked as in ``similar_documents``.  ``component`` is a number
    that linked rows share, whatever their ids; it is NULL for texts without shingles.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_key(text_col).alias("text_key"))
    sketches = stage(texts.mapInArrow(
        _sketches(shingle_words, band_rows(percent)),
        f"id {kind}, text_key long, n_shingles long, set_key long, signature binary, bands array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "sketches")
    # One row stands for all that have its shingles, also for repeats of itself.
    chosen = (sketches.where("n_shingles > 0").groupBy("set_key")
              .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key", "row")).alias("of"))
              .select("set_key", "of.row"))
    single = sketches.join(chosen, ["set_key", "row"])

    bands = single.select("set_key", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    bucket = F.pmod(F.xxhash64("band"), F.lit(_buckets(single, BUCKET_ROWS)))
    edges = (bands.join(shared, "band").join(single.select("set_key", "signature"), "set_key")
             .groupBy(bucket.alias("bucket")).applyInArrow(_families(least_matches(percent)), "a long, b long"))
    families = connected_components(edges).withColumnRenamed("node", "set_key")

    members = families.join(single.select("set_key", F.col("id").alias("of_id"), F.col("text_key").alias("of_text"),
                                          "n_shingles"), "set_key")
    blocks = (members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
              .select("component", F.ceil(F.col("weight") / FAMILY_SHINGLES).alias("n_blocks")))
    own = (members.join(blocks, "component")
           .join(texts, F.col("of_id").eqNullSafe(F.col("id")) & (F.col("of_text") == F.col("text_key")))
           .groupBy("set_key", "component", "n_blocks").agg(F.first("text").alias("text"))
           .withColumn("block", F.pmod(F.xxhash64("set_key"), "n_blocks"))
           .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
           .select("set_key", "text", "component", "block", F.least("block", "with").alias("low"),
                   F.greatest("block", "with").alias("high")))
    links = stage(own.groupBy("component", "low", "high")
                  .applyInArrow(_search(shingle_words, percent), "a long, b long, n_links long"), "links")

    joined = connected_components(links).withColumnRenamed("node", "set_key")
    counts = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("n_links").alias("n_links"))
    found = joined.join(counts, "set_key", "left")
    out = sketches.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key")))
    return (out.join(found, "set_key", "left")
            .select("id", "text_key", "n_shingles", F.coalesce("component", "set_key").alias("component"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id``, ``n_links``.

    Two documents link when their distinct lower-cased word shingles overlap by
    at least ``percent`` of their union.  ``component_id`` is the smallest id
    reachable by links; ``n_links`` counts the different shingle sets a
    document's own set links with, copies aside.  NULL, empty and blank texts have no
    shingles and link with nothing.  Documents with a NULL id link as others do and keep
    a row, with a NULL component.  Repeated rows are copies of each other.
    """
    rows = stage(linked_rows(docs, shingle_words, percent, id_col, text_col), "rows")
    least = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return (rows.join(least, "component", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"), "n_links"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that link with a kept one, directly or through others.

    Of each group the row with the smallest id stays, one without an id only if
    no other has one.  Only the keys of rows to remove are sent to the documents, which keep all their columns.
    """
    keys = [unused(name, docs.columns) for name in ("_id", "_text_key")]
    rows = (stage(linked_rows(docs, shingle_words, percent, id_col, text_col), "rows").where("component is not null")
            .select("component", F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key").alias("of")))
    kept = rows.groupBy("component").agg(F.min("of").alias("kept"), F.count("*").alias("n")).where("n > 1")
    grouped = (rows.join(kept, "component").groupBy("of").agg(F.first(F.col("of") == F.col("kept")).alias("stays"), F.count("*").alias("n"))
               .select(F.col("of.id").alias(keys[0]), F.col("of.text_key").alias(keys[1]), "stays", "n"))
    same = F.col(id_col).eqNullSafe(F.col(keys[0])) & (text_key(text_col) == F.col(keys[1]))
    gone = stage(grouped.where("not stays or n > 1"), "gone")
    rest = docs.join(gone.select(keys), same, "left_anti")
    repeated = gone.where("stays")
    if repeated.isEmpty():
        return rest
    once = docs.join(repeated.select(keys), same).dropDuplicates(keys).select(docs.columns)
    return rest.unionByName(once)


def _buckets(df: DataFrame, rows: int) -> int:
    return df.count() * SLOTS // (3 * rows) + 1
