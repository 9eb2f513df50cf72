"""The tree of shared openings of conversations: which prefixes recur, and what caching them would save.

Equal conversations collapse first into one weighted sequence with a list of those
that end there.  A sequence that is a proper prefix of another is no leaf.  One aggregate
over the weighted sequences' prefixes gives the nodes, a second one their subtree sums,
so the work grows with the number of turns, however deep conversations are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.staging import stage
from salescast.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
WIDE = 1000     # a node with more than this part of all nodes as children is looked up by broadcast: there are fewer than WIDE
ID_RANGE = 512  # ids joined to one text before they are hashed


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: each conversation's turns counted from 1.

    They are taken in order of turn, NULL first, and ties by role and text.  NULL roles
    and texts are empty; rows without a conversation are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.select("conv_id", F.row_number().over(order).alias("place"), "role", "text")


def _key(high: Column, low: Column) -> Column:
    return F.struct(high.alias("high"), low.alias("low"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the key of the prefix that it ends, of the one before, and the words up to it.

    A key combines 128-bit hashes of all (place, role, text) so far.
    """
    marked = numbered_turns(turns).select(
        "conv_id", "place", F.xxhash64("place", "role", "text").alias("high"),
        F.xxhash64(F.lit("turn"), "text", "role", "place").alias("low"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    order = Window.partitionBy("conv_id").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    root = _key(F.lit(0).cast("long"), F.lit(0).cast("long"))
    return (marked.select("conv_id", F.col("place").cast("long").alias("depth"), "words",
                          _key(F.bit_xor("high").over(so_far), F.bit_xor("low").over(so_far)).alias("node"),
                          F.sum("words").over(so_far).alias("total"), F.lead("place").over(order).isNull().alias("last"))
            .select("conv_id", "depth", "node", F.coalesce(F.lag("node").over(Window.partitionBy("conv_id").orderBy("depth")), root)
                    .alias("parent"), (F.col("total") - F.col("words")).alias("before"), "total", "last"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All distinct openings of conversations as ``nodes``, and the node where each conversation ends as ``ends``.

    ``turns`` has conv_id, turn, role and text and is ordered as in ``numbered_turns``.
    ``conversations`` may name more conv_ids; those without turns end at the root.

    ``nodes`` has one row per distinct sequence of first turns, the empty one included:
    conv_id, its smallest conversation, and depth, which together say which turns they are;
    parent_conv_id (NULL for the root), n_convs, n_children, n_leaves, and saved_tokens, the words in
    and below the node that needn't be read again if every node is read once.  ``ends`` has one row per
    conversation, (conv_id, node), with the key ``node`` of ``nodes``.  No conversations give empty tables.
    """
    prefixes = stage(_prefixes(turns), "prefixes")
    long = F.lit(0).cast("long")
    root = _key(long, long)
    ends = prefixes.where("last").select("conv_id", "node", "depth", "total")
    if conversations is not None:
        silent = (conversations.where("conv_id is not null").select("conv_id").distinct()
                  .join(ends.select("conv_id"), "conv_id", "left_anti"))
        ends = ends.unionByName(silent.select("conv_id", root.alias("node"), long.alias("depth"), long.alias("total")))
    ends = stage(ends, "conversation_ends")

    # Equal conversations become one sequence, known by the smallest of them.
    sequences = (ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("total").alias("length")))
    paths = prefixes.join(sequences.select("conv_id", "weight", "length"), "conv_id")
    inner = paths.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    ended = sequences.join(leaves, "conv_id", "left").select("conv_id", "weight", "length", F.coalesce("leaf", F.lit(0)).alias("leaf"))
    steps = ["depth", "node", "parent", "before"]
    opening = ended.select("*", long.alias("depth"), root.alias("node"), F.lit(None).cast(prefixes.schema["parent"].dataType).alias("parent"),
                           long.alias("before"))
    paths = stage(prefixes.select("conv_id", *steps).join(ended, "conv_id").unionByName(opening), "weighted_paths")

    nodes = stage(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("before").alias("before"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves")), "nodes")

    # Below a node lie weight * words of every sequence, less the words of each node once.  A node's words
    # are charged to its smallest conversation, which owns the end of its own path from some depth on.
    owned = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "before")).alias("own"))
    once = F.when(F.col("own").isNull(), 0).otherwise(F.col("length") - F.greatest("before", "own.before"))
    saved = (paths.join(owned, "conv_id", "left").groupBy("node")
             .agg(F.sum(F.col("weight") * (F.col("length") - F.col("before")) - once).alias("saved_tokens")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    full = stage(nodes.join(saved, "node").join(children, "node", "left")
                 .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie")

    # A node with very many children is a hot key; only few can be that wide, so those go to every task.
    wide = full.where(F.col("n_children") * WIDE > full.count())
    name = lambda df: df.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    by_wide = full.join(F.broadcast(name(wide)), "parent", "left")
    named = by_wide.where("parent_conv_id is not null or parent is null")
    others = by_wide.where("parent_conv_id is null and parent is not null").drop("parent_conv_id").join(name(full), "parent")
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return named.select(columns).unionByName(others.select(columns)), ends.select("conv_id", "node")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined texts, which arrive in order, perhaps over several batches."""
    node, state = None, None
    for batch in batches:
        done = []
        for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if at != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = at, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield _digests(done)
    if node is not None:
        yield _digests([(node, state.hexdigest())])


def _digests(rows: list) -> pa.RecordBatch:
    key = pa.struct([("high", pa.int64()), ("low", pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], key), pa.array([d for _, d in rows], pa.string())], names=["node", "digest"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``(node, digest)``: SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined a range at a time in many tasks; one that hashes a very common
    conversation's list reads only the joined texts, and holds one of them.
    """
    ship_package(ends.sparkSession)
    part = F.floor(F.col("conv_id") / ID_RANGE)
    joined = ends.groupBy("node", part.alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return (joined.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(_hash_lists, "node struct<high:long,low:long>, digest string"))
