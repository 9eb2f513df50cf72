"""From raw documents to a mixed and sharded training corpus, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it
kept.  ``run`` writes each result as Parquet and reads it back for the next.

Documents keep all their columns, whatever these are called.  A NULL id, source or language is
a value like others.  NULL and empty texts are never toxic, alike or leaked, but the mix, which
counts words, doesn't take them.  Of repeated rows one stays.  No documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm import decontamination, mixing, sharding, toxicity
from salescast.llm.queries import SHARDS
from salescast.llm.similarity_join import one_of_each_group
from salescast.llm.staging import stage, unused


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on all labels, doesn't reject."""
    return toxicity.drop_toxic(docs, toxicity.fit_on(docs, _table(spark, data_dir, "labels"), F.lit(True)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by 80% common five-word shingles, the one with the smallest id."""
    return one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaks(docs, decontamination.read_benchmark(_table(spark, data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    key, copies, copy = (unused(name, docs.columns) for name in ("_mix_key", "_copies", "_copy"))
    taken = mixing.document_copies(docs).where("copies > 0").select(F.col("key").alias(key), F.col("copies").alias(copies)).distinct()
    keyed = docs.withColumn(key, mixing.unit_key(F.col("doc_id"), F.col("source"), F.col("text")))
    return (keyed.join(taken, key).withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(docs.columns))


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the shard each belongs to, in a column ``shard`` or, if they have one, ``shard_``."""
    key = sharding.document_key("doc_id", "text")
    return docs.withColumn(unused("shard", docs.columns), sharding.shard_of(key, sharding.cluster(SHARDS)))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = _table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
