"""The operators applied to the corpus tables: one job per function, ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm import passage_attention, private_data as personal, toxicity
from salescast.llm.chat_log import digest, final_messages, render
from salescast.llm.conversation_trie import end_digests, prefix_trie
from salescast.llm.decontamination import find_leaks, read_benchmark
from salescast.llm.importance_sampling import resample
from salescast.llm.mixing import document_copies
from salescast.llm.quality_rules import judge_quality
from salescast.llm.repeated_passages import remove_repeats
from salescast.llm.sharding import place_documents
from salescast.llm.similarity_join import similar_documents
from salescast.llm.token_counts import count_tokens

TOKEN_LIMIT = 4096
SHARDS = 24
POSITIVE = 0.7  # from this score on a document counts as toxic, or as good


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part of a repeatable split that a document's id falls into."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85% common four-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the weighed quality rules keep it."""
    return judge_quality(_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, and where it would be with one shard more."""
    return place_documents(_table(spark, data_dir, "documents"), SHARDS)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that are left when 13-word passages of earlier documents are removed, as a checksum."""
    cleaned = remove_repeats(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighing 3, 1 and 2 in turn, takes from each document."""
    mix = document_copies(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document in the vocabulary under ``TOKENIZER_DIR``, and whether they exceed a context of 4,096."""
    counts = count_tokens(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Checksums of rendered conversations, read back from the rendered text; each turn is one event of its log."""
    events = turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text")
    return digest(render(final_messages(events)))


def opening_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Shared openings of conversations, with a checksum of the ids that end at each."""
    nodes, ends = prefix_trie(turns, conversations)
    none = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(end_digests(ends), "node", "left").select(*nodes.columns[1:], F.coalesce("digest", none).alias("ends_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is held out from fitting."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.fit_on(docs, labels, fold(3) != 1))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= POSITIVE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a quarter of the ids is held out from fitting."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = passage_attention.score_quality(docs, passage_attention.fit_on(docs, labels, fold(4) != 2))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= POSITIVE).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages found in documents."""
    return find_leaks(_table(spark, data_dir, "documents"), read_benchmark(_table(spark, data_dir, "benchmark")))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's, with their ranks."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=10)


def private_spans(docs: DataFrame, judge: personal.Judge | None) -> DataFrame:
    """Counts and a checksum of what the rules find in each document, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("by_rule", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal.find_private_data(docs, judge).select(
        "doc_id", *map(count, personal.KINDS), F.sha2(written("by_rule").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    docs = _table(spark, data_dir, "documents")
    return private_spans(docs, personal.fit_on(docs))
