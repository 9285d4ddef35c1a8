"""Exact, near and passage-level duplicates against brute force."""

import re
import sys
from itertools import combinations
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
import numpy as np
import pyarrow as pa
from odd_documents import documents, none, text_by_id
from pyspark.sql import functions as F

from roadlens.llm import exact_dedup, jaccard_join, packing, substring_dedup
from roadlens.llm.components import components


def test_equal_texts_keep_the_smallest_id(spark):
    groups = {}
    for key, text in text_by_id().items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(key)
    expected = {(k, min(g), len(g), k == min(g)) for g in groups.values() for k in g}
    found = exact_dedup.exact_copies(documents(spark)).drop("text_sha256").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    kept = exact_dedup.drop_exact_copies(documents(spark).union(documents(spark)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())
    assert exact_dedup.drop_exact_copies(none(spark)).count() == 0


def test_equal_texts_are_neighbours_unless_they_fill_a_task(spark):
    # Made-up texts that all begin alike; one in three is the same text.
    start = "the same long beginning of every text "
    rows = spark.range(6000).selectExpr("id", f"concat('{start}', if(id % 3 = 0, 'x', string(id div 6))) as content")
    placed = exact_dedup.sorted_by_content(rows).withColumn("task", F.spark_partition_id())
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(r["count"] for r in placed.groupBy("task").count().collect()) < 2 * 6000 / tasks
    places = placed.groupBy("content", "spread").agg(F.countDistinct("task").alias("tasks")).collect()
    assert {r.content for r in places if r.spread} == {start + "x"}
    assert all(r.tasks == 1 for r in places if not r.spread)
    groups = exact_dedup.exact_copies(rows, "id", "content").groupBy("keep_id", "group_size").count().collect()
    assert (0, 2000, 2000) in {tuple(r) for r in groups} and all(r.group_size == r["count"] for r in groups)


def test_rows_without_an_id_give_way(spark):
    rows = spark.createDataFrame([(None, "a b"), (4, "a  b"), (None, "c")], "doc_id long, text string")
    assert {tuple(r) for r in exact_dedup.drop_exact_copies(rows).collect()} == {(4, "a  b"), (None, "c")}


def test_near_duplicates_match_brute_force(spark):
    sets = {}
    for key, text in text_by_id().items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = jaccard_join.near_duplicate_groups(documents(spark)).collect()
    assert {tuple(r) for r in found} == {(k, len(s), group[k]) for k, s in sets.items()}
    assert jaccard_join.near_duplicate_groups(none(spark)).count() == 0


def test_fine_profiles_never_overstate_a_difference():
    draw = np.random.default_rng(3)
    for size in (2049, 4095, 4097, 40_000):
        one = np.unique(draw.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
        for kept, new in ((1.0, 0.0), (0.9, 0.05), (0.8, 0.3), (0.0, 1.0)):
            fresh = draw.integers(0, 1 << 63, int(new * size), np.uint64) * np.uint64(2)
            other = np.unique(np.concatenate([one[: int(kept * len(one))], fresh]))
            if len(other) > jaccard_join.LONG_SET:
                least = jaccard_join.least_fine_difference(*map(jaccard_join.fine_profile, (one, other)))
                assert least <= len(np.setxor1d(one, other))
                assert kept or 7 * least > len(one) + len(other)  # unrelated sets are told apart
    assert jaccard_join.fine_profile(one[:10]) is None


def test_long_near_copies_are_linked(spark):
    # Made-up texts of over 2048 words; the second differs in one word of a hundred, the third in all.
    words = [f"w{k}" for k in range(5000)]
    rows = [(1, " ".join(words)), (2, " ".join("x" if k % 100 == 0 else w for k, w in enumerate(words)))]
    rows += [(3, " ".join(w + "y" for w in words))]
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(1, 40)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    expected = {(k, 1) for k in range(2, 41)} | {(60, 50)}
    assert {tuple(r) for r in components(edges).collect()} == expected


def test_repeated_passages_match_brute_force(spark):
    seen, expected = set(), set()
    for key, text in sorted(text_by_id().items()):
        raw = text.encode()
        starts = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, s in enumerate(starts) if s in seen for j in range(50)}
        seen.update(starts)
        if gone:
            runs = sum(k - 1 not in gone for k in gone)
            expected.add((key, len(gone), runs, bytes(b for k, b in enumerate(raw) if k not in gone)))
    found = substring_dedup.remove_repeated_passages(documents(spark)).collect()
    assert {(r[0], r[1], r[2], bytes(r[3])) for r in found} == expected
    assert substring_dedup.remove_repeated_passages(none(spark)).count() == 0


def test_no_rows_need_python_workers_of_another_kind(spark, monkeypatch):
    # Rows built from Python lists start a second set of workers on every executor, beside those of the operators.
    given, create = [], type(spark).createDataFrame
    docs = documents(spark).select("doc_id", "text")
    pieces = docs.select("doc_id", F.lit(3).cast("long").alias("length"))
    monkeypatch.setattr(type(spark), "createDataFrame", lambda self, data, *a, **k: given.append(data) or create(self, data, *a, **k))
    jaccard_join.near_duplicate_groups(docs)
    packing.pack(pieces, 8, ["doc_id"])
    assert all(isinstance(data, pa.Table) for data in given)
