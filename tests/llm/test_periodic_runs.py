"""Periodic runs against a search through all periods and places."""

import random
import re
import sys
from pathlib import Path

import numpy as np

sys.path.insert(0, str(Path(__file__).parent))
from odd_documents import documents, none, text_by_id

from roadlens.llm.periodic_runs import collapse_runs, find_runs


def every_run(words, least=24):
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 3 * period):
                    runs.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def repetitive_texts():
    """Made up for the test: words that repeat with many periods, nested and side by side."""
    rng = random.Random(5)
    texts = ["a " * 500, "a b " * 40 + "a", "x " * 24, "x " * 23, "", "  ", "a b c\n" * 8 + "a b d " * 9]
    for _ in range(150):
        words = []
        while len(words) < rng.randint(1, 260):
            base = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
            words += base * rng.randint(1, 12)
            if rng.random() < 0.3:
                words = words * rng.randint(1, 4)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words[:400]))
    return texts


def test_runs_equal_those_of_an_exhaustive_search():
    for text in repetitive_texts():
        words = split(text)
        for least in (3, 24):
            codes = np.unique(words, return_inverse=True)[1] if words else np.zeros(0, int)
            assert find_runs(codes, least) == every_run(words, least), text


def test_batches_of_texts(spark):
    texts = dict(enumerate(repetitive_texts())) | {1000 + k: t for k, t in text_by_id().items()}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(rows).collect()}
    for key, text in texts.items():
        runs = every_run(split(text))
        assert found[key] == (runs, collapsed(split(text), runs)), key


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (4, None)], "doc_id long, text string")
    assert sorted(r.collapsed for r in collapse_runs(rows).collect()) == ["", "a", "a"]
    assert collapse_runs(none(spark)).count() == 0
    assert collapse_runs(documents(spark)).columns == ["doc_id", "runs", "collapsed"]
