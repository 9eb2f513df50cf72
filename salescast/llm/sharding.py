"""Place documents on the leaves of a weighted tree of regions, racks and shards.

A document draws one number per shard from a hash of its id and the shard's place, scaled
by the shard's weight.  The draw of a rack or region is the smallest below it, which is just
how a node of their total weight would draw, and the document descends into the smallest at
each level.  A changed weight, or a shard more or less, moves documents only into or out
of that shard; every other choice stays as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.staging import stage

SLOT_ROWS = 50_000  # numbered together by one task

Tree = dict[str, dict[str, dict[int, float]]]  # region -> rack -> shard -> weight


def cluster(shards: int) -> Tree:
    """``shards`` equal shards, four to a rack and two racks to a region; each keeps its place when others are added."""
    tree: Tree = {}
    for s in range(shards):
        tree.setdefault(f"region{s // 8}", {}).setdefault(f"rack{s // 4 % 2}", {})[s] = 1.0
    return tree


def _smallest_draw(key: Column, node: dict | float, path: str, name: str | int) -> Column | None:
    """The smallest exponential draw in a subtree, with the shard it belongs to; None without any weight."""
    if not isinstance(node, dict):
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + 1) / F.lit(2.0**53)
        return F.struct((-F.log(unit) / node).alias("draw"), F.lit(name).alias("shard")) if node > 0 else None
    below = [d for child, part in node.items() if (d := _smallest_draw(key, part, f"{path}/{child}", child)) is not None]
    return F.least(*below) if len(below) > 1 else next(iter(below), None)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key; it depends on the key and the tree alone."""
    return _smallest_draw(key, tree, "", "")["shard"].cast("int")


def document_key(id_col: str, text_col: str) -> Column:
    """A document's id, or for a NULL id a hash of its text, so that such rows spread as well."""
    return F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text:"), F.xxhash64(text_col).cast("string")))


def place_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: size in bytes, checksum, shard, slot in the shard, and the shard if there were one more.

    A document counts 8 bytes besides its text; a NULL text has none.  Slots of a
    shard run from 0 without gaps; equal texts in one part of a shard lie side by side.
    Rows repeated with one id share a shard and take a slot each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = document_key(id_col, text_col)
    placed = stage(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(key, cluster(shards)).alias("shard"),
        shard_of(key, cluster(shards + 1)).alias("grown_shard"), F.xxhash64(key).alias("spread")), "placed")
    parts = placed.count() // (shards * SLOT_ROWS) + 1
    placed = placed.withColumn("part", F.pmod("spread", F.lit(parts)))
    # The counts of all parts, few numbers each, tell where the slots of a part begin.
    begins = (placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("begin")))
    order = Window.partitionBy("shard", "part").orderBy("text_crc32", "id", "size")
    return (placed.withColumn("place", F.row_number().over(order) - 1).join(begins, ["shard", "part"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("begin") + F.col("place")).cast("long").alias("slot"), "grown_shard"))
