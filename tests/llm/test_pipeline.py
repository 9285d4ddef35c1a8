"""The corpus pipeline, stage by stage on odd documents, and as a whole."""

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
sys.path.insert(0, str(Path(__file__).parents[2]))
from odd_documents import documents, none, text_by_id

import corpus_pipeline
from roadlens.llm.exact_dedup import normalised

STAGES = dict(corpus_pipeline.STAGES)


def with_size(rows):
    """Documents with every column the stages read, and some whose names they might use themselves."""
    extra = {"n_chars": F.length("text"), "_content": F.lit("kept"), "_kept": F.lit(1), "row": F.lit(2), "kept": F.lit(3)}
    return rows.withColumns(extra)


@pytest.fixture
def folder(spark, scratch):
    """Labels for made-up documents, a fifth of them toxic by one word."""
    rows = [(k, f"some plain words {'zork ' * (k % 5 == 0)} and number {k}") for k in range(1000, 1400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, 1, int(k % 5 == 0)) for k, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def written(df, path):
    df.write.parquet(path)
    return {r.doc_id: r.asDict() for r in df.sparkSession.read.parquet(path).collect()}


def test_stages_on_odd_documents(spark, folder):
    docs, texts = with_size(documents(spark)), text_by_id()
    clean = written(STAGES["toxicity"](spark, docs, folder), f"{folder}/1")
    assert clean.keys() == texts.keys()
    single = written(STAGES["exact copies"](spark, docs, folder), f"{folder}/2")
    first = {}
    for r in docs.select("doc_id", normalised(F.col("text")).alias("t")).orderBy("doc_id").collect():
        first.setdefault(r.t, r.doc_id)
    assert single.keys() == set(first.values())
    near = written(STAGES["near copies"](spark, docs, folder), f"{folder}/3")
    assert near.keys() < texts.keys()
    cut = written(STAGES["repeated passages"](spark, docs, folder), f"{folder}/4")
    assert cut.keys() < texts.keys() and any(r["text"] != texts[k] for k, r in cut.items())
    for found in (clean, single, near, cut):
        for r in found.values():
            assert (r["_content"], r["_kept"], r["row"], r["kept"], r["id"]) == ("kept", 1, 2, 3, "x")
            assert r["n_chars"] == (None if r["text"] is None else len(r["text"]))


@pytest.mark.parametrize("name", [n for n in STAGES if n != "packing"])
def test_stages_on_empty_tables(spark, folder, name):
    assert STAGES[name](spark, with_size(none(spark)), folder).count() == 0


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in STAGES["toxicity"](spark, docs, folder).collect()}
    assert kept == {k for k in range(1000, 1400) if k % 5}


def test_only_divided_characters_go(spark):
    broken = "mine � stays \x1a0 ".encode() + "é".encode()[:1] + b" and " + "日".encode()[1:] + b"."
    rows = spark.createDataFrame([(bytearray(broken),)], "raw binary").select(F.col("raw").cast("string").alias("text"))
    found = rows.select(corpus_pipeline.whole_characters(F.col("text"))).first()[0]
    assert found == "mine � stays \x1a0  and ."


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_the_whole_run_places_every_document_that_is_left(spark, folder):
    placed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in placed} == {k for k in range(1000, 1400) if k % 5}
    assert len({r.sequence_id for r in placed}) == 1
