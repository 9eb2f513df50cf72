"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same fractional number of times.
Whole copies are taken outright.  The fractions left are rounded in pairs: words
are moved at random from one document's fraction to the other's until one of
them is whole, so that a source's expected words stay exactly as they were.
Blocks of documents are folded this way side by side; the one fraction that
each leaves goes to the next level, up to a single one for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.quality_rules import words_of
from salescast.llm.staging import stage

BLOCK = 200  # fractions that one fold rounds, on average

_RAISE = """named_struct('key', {0}.key, 'size', {0}.size, 'p', {1},
    'done', concat(c.done, array(named_struct('key', {2}.key, 'extra', {3}))))"""
# c: the fraction carried along, x: the next; words move up to c or down from it until one is 0 or 1.
FOLD = f"""aggregate(items,
    named_struct('key', 0L, 'size', 0D, 'p', 0D, 'done', cast(array() as array<struct<key:bigint,extra:int>>)),
    (c, x) -> case
        when c.size = 0 then named_struct('key', x.key, 'size', x.size, 'p', x.p, 'done', c.done)
        when x.u * (least((1 - c.p) * c.size, x.p * x.size) + least(c.p * c.size, (1 - x.p) * x.size))
                < least(c.p * c.size, (1 - x.p) * x.size) then
            case when (1 - c.p) * c.size <= x.p * x.size
                 then {_RAISE.format('x', 'x.p - (1 - c.p) * c.size / x.size', 'c', 1)}
                 else {_RAISE.format('c', 'c.p + x.p * x.size / c.size', 'x', 0)} end
        else
            case when c.p * c.size <= (1 - x.p) * x.size
                 then {_RAISE.format('x', 'x.p + c.p * c.size / x.size', 'c', 0)}
                 else {_RAISE.format('c', 'c.p - (1 - x.p) * x.size / c.size', 'x', 1)} end
    end)"""


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Target words of each source: its weight's part of ``share`` of all words, at most ``limit`` times its own.

    ``sizes`` has a row per source (``source``, ``source_size``).  Weights repeat
    over the sources in code point order, NULL last.  What limited sources leave goes to the others by
    weight: with sources in order of limit per weight, those before some point stop at their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    df = sizes.withColumn("weight", weight.cast("double")).withColumn("most", limit * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumn("level", level).withColumn(
        "common", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
            (F.col("most") / F.col("weight")).alias("at"), F.col("level")))).over(everything)["level"])
    return df.select("source", "source_size",
                     F.least("most", F.coalesce(F.col("common") * F.col("weight"), F.col("most"))).alias("target"))


def _unit(*columns: str | Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(2.0**53)


def unit_key(doc_id: Column, source: Column, text: Column) -> Column:
    """Names what is taken or left together: rows equal in id, source and text."""
    return F.xxhash64(doc_id, F.isnull(doc_id), source, F.isnull(source), text)


def document_copies(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, limit: int = 2,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, with its size in words and its source's size and target.

    The words taken from a source differ from its target by less than one
    document.  Draws are hashes, so reruns agree.  Rows equal in id, source and text are
    decided on together, by their ``key``; NULL ids and sources are values like others, and texts without words are taken 0 times.
    """
    sized = stage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.size(words_of(F.col(text_col))).cast("long").alias("size"),
                              unit_key(F.col(id_col), F.col(source_col), F.col(text_col)).alias("key")), "sizes")
    sources = stage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, limit)
                    .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)),
                    "targets")
    same = sized["source"].eqNullSafe(sources["source"])
    rated = sized.join(sources, same).drop(sources["source"])
    units = (rated.where("size > 0").groupBy("key").agg(F.first("source").alias("source"), F.first("rate").alias("rate"),
                                                        F.sum("size").cast("double").alias("size"))
             .select("key", F.xxhash64("source", F.isnull("source")).alias("pool"), "size", (F.col("rate") - F.floor("rate")).alias("p")))
    open_ = stage(units.where("p > 0"), "fractions")
    rounded = []
    level = 0
    most = open_.groupBy("pool").count().agg(F.max("count")).first()[0] or 0
    while most > 1:
        blocks = -(-most // BLOCK) if most > BLOCK else 1
        block = F.pmod(F.xxhash64("key", F.lit(level)), F.lit(blocks))
        items = F.sort_array(F.collect_list(F.struct("size", "key", "p", _unit("key", F.lit(level), F.lit("u")).alias("u"))))
        folded = stage(open_.groupBy("pool", block.alias("block")).agg(items.alias("items"))
                       .select("pool", F.expr(FOLD).alias("f")), "rounded")
        rounded.append(folded.select(F.inline("f.done")))
        open_ = folded.select(F.col("f.key").alias("key"), "pool", F.col("f.size").alias("size"), F.col("f.p").alias("p"))
        most, level = blocks if blocks > 1 else 1, level + 1
    extra = open_.select("key", (_unit("key", F.lit("last")) < F.col("p")).cast("int").alias("extra"))
    for part in rounded:
        extra = extra.unionByName(part)
    return (rated.join(extra, "key", "left")
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))).otherwise(0)
                    .cast("int").alias("copies"), "key"))
