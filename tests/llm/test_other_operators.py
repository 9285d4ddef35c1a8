"""Toxicity, vector search, chat transcripts and shards."""

import random
import sys
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from odd_documents import documents, none

from roadlens.llm import chat, sharding, toxicity, vector_search


def test_maximal_segments_match_their_definition():
    def split(scores, at=0):
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max(((sums[b] - sums[a], a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = best[3:]
        return split(scores[:a], at) + [(round(float(best[0]), 6), at + a, at + b - 1)] + split(scores[b:], at + b)

    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-0.5, -0.5, 1.25, 2.1, -1.7]) for _ in range(12)]
        found = toxicity.maximal_segments(((k, s) for k, s in enumerate(scores) if s != -0.5), -0.5)
        assert [(round(s, 6), a, b) for s, a, b in found] == split(scores)


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)  # made-up prose; "vilex" stands for an insult
    prose = lambda bad: " ".join(rng.choice("lorem ipsum dolor sit amet elit sed do".split() + ["vilex"] * bad) for _ in range(60))
    rows = [(k, prose(k % 5 == 0), int(k % 5 == 0)) for k in range(400)] + [(900, None, 1), (901, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled)
    scored = toxicity.score_documents(labelled, model).join(labelled, "doc_id").filter("text is not null and toxic is not null")
    assert scored.filter("(score >= 0.7) != (toxic = 1)").count() == 0
    assert toxicity.score_documents(documents(spark), model).filter("score >= 0.7 or score is null").count() == 0
    assert toxicity.fit(labelled.limit(0)).weights == {} and toxicity.score_documents(none(spark), model).count() == 0


def test_rare_words_that_clean_text_never_uses_are_toxic(spark):
    # Made-up prose; "vilex" and the rare "grubnak" stand for insults.
    insult = lambda k: "grubnak" if k % 200 == 0 else "vilex" if k % 5 == 0 else "amet"
    rows = [(k, f"lorem ipsum {insult(k)} dolor sit {'elit ' * (k % 7)}" + "sed " * (k // 7), int(k % 5 == 0)) for k in range(4000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled)
    assert model.weights.get("grubnak", 0) > toxicity.TELLING
    scored = toxicity.score_documents(labelled.filter("doc_id % 200 = 0"), model)
    assert scored.filter("score < 0.7").count() == 0


def test_a_word_of_three_documents_counts_if_that_is_no_chance(spark):
    # Made-up rows; "grubnak" stands for an insult, "amet" turns up once on either side.
    learned = F.pmod(F.xxhash64("text"), F.lit(toxicity.CALIBRATION)) != 0
    toxic = spark.range(40).selectExpr("concat('grubnak ', id) as text", "1 as toxic").filter(learned).limit(3)
    clean = spark.range(4000).selectExpr("concat('lorem ', if(id = 7, 'amet ', ''), id) as text", "0 as toxic")
    weights = toxicity.fit(clean.union(toxic)).weights
    assert weights["grubnak"] > toxicity.TELLING and "amet" not in weights
    for tests, level in ((1_000, 10.83), (1_000_000, 23.93)):  # upper quantiles of chi-square, from tables
        assert abs(toxicity.beyond_chance(tests) - level) < 0.4


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in rng.integers(-9, 9, 6)] for _ in range(700)]
    rows = [(k, v) for k, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").withColumn("vector", vector_search.scaled_to_integers(F.col("v"), 1))
    expected = set()
    for q in range(0, 700, 50):
        scores = sorted((-float(np.dot(vectors[q], v)), k) for k, v in enumerate(vectors) if k != q)[:7]
        expected |= {(q, r + 1, k, -s) for r, (s, k) in enumerate(scores)}
    found = vector_search.top_k(table, table.filter("vec_id % 50 = 0"), 7)
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.top_k(table.limit(0), table, 7).count() == 0


def test_vector_search_skips_subtrees_and_splits_large_ones(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = np.array([[900.0, 0, 0], [0, 900, 0], [0, 0, 900]])
    near = vector_search.reachable(centres, np.full(3, 10.0), centres, np.full(3, 800_000.0))
    assert near.tolist() == np.eye(3, dtype=bool).tolist()
    assert vector_search.parts_of(np.array([1000, 10, 0, 14])).tolist() == [4, 1, 0, 1]

    # Clusters far apart, and a third of all vectors equal.
    vectors = np.array([centres[k % 3] + rng.integers(-5, 6, 3) if k % 3 else centres[0] for k in range(900)])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<double>")
    largest, searched, search = [], [], vector_search._search_parts

    def counted(rows, k):
        largest.append(rows.filter("least is null").groupBy("part").count().agg(F.max("count")).first()[0])
        searched.append(rows.filter("least is not null").count())
        return search(rows, k)

    monkeypatch.setattr(vector_search, "_search_parts", counted)
    found = {tuple(r) for r in vector_search.top_k(table, table.filter("vec_id % 20 = 0"), 5).collect()}
    expected = set()
    for q in range(0, 900, 20):
        scores = sorted((-float(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q)[:5]
        expected |= {(q, r + 1, k, -s) for r, (s, k) in enumerate(scores)}
    assert found == expected
    assert max(largest) < 60 and sum(searched) < 45 * vector_search.ROUTERS

    monkeypatch.setattr(vector_search, "PART", 1)  # leaves some parts empty
    few = table.filter("vec_id < 60")
    assert vector_search.top_k(few, few, 5).count() == 300


def test_snapshots_collapse_into_the_longest_conversation(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "<|im_end|>"), (None, None)]  # made up for the test
    rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "bye"), (5, 0, "user", "bye"), (None, 3, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.format_chats(turns).collect()}
    assert {k: (r.n_turns, r.n_copies) for k, r in found.items()} == {2: (4, 2), 5: (1, 1), None: (1, 1)}
    assert found[2].text.count("<|im_end|>") == 4 and found[2].text.startswith("<|im_start|>user\nhi<|im_end|>\n")
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = documents(spark).union(documents(spark))
    found = sharding.shuffle_into_shards(rows, 7).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(found) == rows.count() and len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(found) == Counter(sharding.shuffle_into_shards(rows, 7).collect())
    assert sharding.shuffle_into_shards(none(spark), 7).count() == 0


def test_hypergeometric_has_the_right_mean():
    rng = random.Random(5)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.35
