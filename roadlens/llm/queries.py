"""The training-data operators applied to the tables of a folder.

Each function takes (spark, folder) and returns a DataFrame; the folder holds
``documents``, ``labels``, ``embeddings`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    chat, exact_dedup, fill_middle, jaccard_join, packing, periodic_runs, sharding, substring_dedup, token_counts,
    toxicity, vector_links, vector_search,
)
from roadlens.llm.arrow_text import tokenizer_file

TOXIC_FROM = 0.7
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of all, by a hash of its id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out(F.col("doc_id")))
    docs = _table(spark, folder, "documents").select("doc_id", "text").filter(~held_out(F.col("doc_id")))
    # Texts move the same way at any size, rather than staying put while labels are few.
    return toxicity.fit(docs.join(labels.hint("merge"), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the ones to measure accuracy on marked held out."""
    scored = toxicity.score_documents(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "n_passages",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack(_table(spark, folder, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """Documents in sequences of 4096 tokens, each document ended by token 1."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=4096)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard_join.near_duplicate_groups(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by inner product of whole numbers, of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", vector_search.scaled_to_integers(F.col("embedding"), 64).alias("vector")
    )
    found = vector_search.top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
    return found.withColumn("score", F.col("score").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once the passages of earlier documents are removed."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = docs.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), exact_dedup.digest(F.col("text")).alias("_sha")
    )
    changed = substring_dedup.remove_repeated_passages(docs).withColumn("_kept_sha", F.sha2("kept", 256)).drop("kept")
    none = F.lit(0).cast("long")
    return sizes.join(changed, "doc_id", "left").select(
        "doc_id", "n_bytes",
        F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("_kept_sha", "_sha").alias("kept_sha256"),
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every logged conversation that no longer one continues."""
    return chat.format_chats(_table(spark, folder, "conversations"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 40 shards, their sizes at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, its parts, and digests of it and of the text restored."""
    made = fill_middle.restore_texts(fill_middle.fill_in_middle(_table(spark, folder, "documents")))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def periodic_stretches(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the most repetitive one, and digests of all and of what they leave."""
    empty = F.struct(*(F.lit(None).cast("long").alias(c) for c in ("start", "length", "period")))
    more = lambda best, run: best["period"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate("runs", empty, lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return periodic_runs.collapse_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def near_equal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors each one nearly equals, the group it belongs to, and the one of each group that stays."""
    found = vector_links.link_near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
