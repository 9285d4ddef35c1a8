"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept. All but the last return documents with their columns; the last returns
the place of every piece of text in the training sequences. A stage's result
must be written before the next stage starts, which deletes the intermediate
files of the one before.

Documents have the columns doc_id, text and n_chars, and any others, which stay
as they are. NULL texts count as empty. Repeated rows with an id of their own
are copies; ids should be unique. An empty table gives empty results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import exact_dedup, jaccard_join, queries, substring_dedup, toxicity
from roadlens.llm.storage import discard, discard_intermediate
from roadlens.session import state_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that score as toxic; the model is learned from the folder's labels."""
    discard_intermediate(spark)
    scores = toxicity.score_documents(docs, queries.toxicity_model(spark, folder))
    toxic = scores.filter(F.col("score") >= queries.TOXIC_FROM).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    discard_intermediate(spark)
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates. Rows without an id stay."""
    discard_intermediate(spark)
    others = jaccard_join.near_duplicate_groups(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def whole_characters(text: Column) -> Column:
    """``text`` without the bytes that are no whole character. A replacement character that it holds stays."""
    escape, sign = F.lit("\x1a"), F.lit("\ufffd")
    held = F.replace(F.replace(text, escape, F.lit("\x1a0")), sign, F.lit("\x1a1"))
    whole = F.replace(F.make_valid_utf8(held), sign, F.lit(""))
    return F.replace(F.replace(whole, F.lit("\x1a1"), sign), F.lit("\x1a0"), escape)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those with nothing left go.

    A character that a cut divides goes with the passage.
    """
    discard_intermediate(spark)
    changed = substring_dedup.remove_repeated_passages(docs).select("doc_id", whole_characters(F.col("kept")).alias("kept"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    cut = rows.join(changed, F.col("row.doc_id") == F.col("doc_id"), "left").filter("kept is null or trim(kept) != ''")
    new = {"text": F.col("kept"), "n_chars": F.length("kept")}
    return cut.select(
        *[F.coalesce(new[c], F.col(f"row.{c}")).alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    discard_intermediate(spark)
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each one's result stored before the next."""
    work = f"{state_folder(spark)}/corpus_{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
        if number:
            discard(spark, f"{work}/{number - 1}")
    discard_intermediate(spark)
    return docs
