"""Links between near-equal vectors against all pairs."""

import numpy as np
import pytest

from roadlens.llm import vector_links
from roadlens.llm.vector_links import link_near_vectors

SCHEMA = "vec_id long, embedding array<float>, id long, vector string, copies int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", 0) for i, v in vectors], SCHEMA).repartition(3)


def every_pair(vectors, least=0.95):
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in vectors if v is not None and None not in v]
    usable = [(i, v / np.sqrt(v @ v)) for i, v in usable if np.isfinite(v).all() and v.any()]
    links, component = {i: 0 for i, _ in vectors}, {i: i for i, _ in vectors}
    pairs = [(a, b) for k, (a, x) in enumerate(usable) for b, y in usable[:k] if x @ y >= least]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = low
    return {(i, links[i], component[i]) for i, _ in vectors}


def groups_and_strangers(size):
    """Tight groups, a chain whose ends are not linked, equal and scaled vectors, and odd rows."""
    rng = np.random.default_rng(3)
    near = lambda v, noise, n: [v + noise * rng.standard_normal(size) for _ in range(n)]
    centre, chain = rng.standard_normal(size), [rng.standard_normal(size)]
    for _ in range(12):
        chain.append(chain[-1] + 0.28 * rng.standard_normal(size))
    found = near(centre, 0.1, 60) + near(centre, 0.22, 60) + chain + [centre, centre, 3 * centre, -centre]
    found += near(rng.standard_normal(size), 0.2, 10) + list(rng.standard_normal((150, size)))
    rows = [v.astype(float).tolist() for v in found]
    odd = [None, [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] * size, [1e-30] * size]
    order = rng.permutation(len(rows + odd))
    return [(int(3 * k), (rows + odd)[at]) for k, at in enumerate(order)]


@pytest.mark.parametrize("size, chunk", [(64, 8192), (64, 40), (64, 12), (20, 40), (3, 100)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, size, chunk):
    monkeypatch.setattr(vector_links, "CHUNK", chunk)
    monkeypatch.setattr(vector_links, "PER_BOX", 8)
    vectors = groups_and_strangers(size)
    found = [tuple(r) for r in link_near_vectors(table(spark, vectors)).collect()]
    assert len(found) == len(vectors)
    assert set(found) == every_pair(vectors)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = table(spark, [(5, [1.0, 2.0]), (5, [1.0, 2.0]), (None, [1.0, 2.0]), (7, [2.0, 4.0]), (9, [2.0, -1.0])])
    found = sorted(tuple(r) for r in link_near_vectors(rows).collect() if r.vec_id is not None)
    assert found == [(5, 2, 5), (5, 2, 5), (7, 2, 5), (9, 0, 9)]
    assert link_near_vectors(rows).filter("vec_id is null").first().n_links == 0
    assert link_near_vectors(rows.limit(0)).count() == 0


def test_what_is_stored_grows_with_the_vectors_and_not_with_their_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CHUNK", 10)
    vectors = np.random.default_rng(5).standard_normal((400, 16))
    rows = [(i, 1, v.astype("<f8").tobytes()) for i, v in enumerate(vectors)]
    different = spark.createDataFrame(rows, "id long, copies long, vector binary")
    chunks = vector_links.in_chunks(different, len(rows), "<f8").collect()
    assert sorted(i for chunk in chunks for i in chunk.ids) == list(range(400))
    assert sum(len(chunk.vectors) for chunk in chunks) == vectors.nbytes
    assert max(len(chunk.ids) for chunk in chunks) <= 10
