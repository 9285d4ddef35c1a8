"""Exact links between near-equal vectors, found chunk by chunk.

Vectors are ordered by the nearest of some centres, learned from a sample, and
stored once in chunks of bounded size. Every chunk knows its middle and the
widest angle of a member to it, so two chunks that lie too far apart to hold a
link are never compared (triangle inequality of angles). All other chunks meet
in a product of the table with itself, which moves no vector through a shuffle:
what is written grows with the vectors, not with their pairs.

Two chunks are compared with one matrix product in 32-bit floats, with room for
its rounding. What passes is settled in double precision. Every pair of chunks
returns sums and chains of links, never pairs of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import components

SAMPLE = 32_768  # vectors that centres are learned from; their number never changes a result
PER_BOX = 64  # sampled vectors for each centre at least
BOXES = 32  # centres at least, if the sample allows
CHUNK = 4_096  # vectors in a chunk at most
CHUNK_BYTES = 2**20  # bytes of a chunk's vectors, about
CHUNKS = 8  # chunks in a partition, about; a task compares those of two partitions
SLAB = 256  # vectors compared at once with a whole chunk


def _centres(sample: np.ndarray, number: int) -> np.ndarray:
    """Unit vectors in the middle of the sampled vectors nearest to them."""
    centres = sample[:number]
    for _ in range(4):
        sums = np.zeros_like(centres)
        np.add.at(sums, (sample @ centres.T).argmax(1), sample)
        lengths = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(lengths > 1e-6, sums / np.maximum(lengths, 1e-6), centres)
    return centres


def _join(groups: np.ndarray, node: int, others: np.ndarray) -> None:
    """Merge the groups of ``others`` and ``node``, under the smallest."""
    mine = groups[others]
    least = min(groups[node], mine.min())
    if groups[node] != least or (mine != least).any():
        groups[np.isin(groups, np.append(mine, groups[node]))] = least


def _links_of_chunks(
    one: np.ndarray, other: np.ndarray | None, copies: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Per vector of two chunks its links to the other one, and the first vector that they lead to.

    Without an ``other`` chunk, the links within ``one``. ``copies`` are those of both, in order.
    """
    first = 0 if other is None else len(one)
    other = one if other is None else other
    links, groups = np.zeros(len(copies), np.int64), np.arange(len(copies))
    short, facing = one.astype(np.float32), np.ascontiguousarray(other.T, np.float32)
    least = np.float32(min_cosine - 1.2e-7 * (one.shape[1] + 8))
    for at in range(0, len(one), SLAB):
        near = short[at : at + SLAB] @ facing >= least
        if not near.any():
            continue
        rows, columns = np.flatnonzero(near.any(1)) + at, np.flatnonzero(near.any(0))
        near = one[rows] @ other[columns].T >= min_cosine
        if not first:
            near &= rows[:, None] < columns
        columns += first
        links[rows] += near @ copies[columns]
        links[columns] += copies[rows] @ near
        for row, linked in zip(rows, near):
            if linked.any():
                _join(groups, row, columns[linked])
    return links, groups


def _float_type(vectors: DataFrame) -> str:
    """The shortest float that holds the components of ``vector`` exactly."""
    return "<f4" if vectors.schema["vector"].dataType.elementType.simpleString() == "float" else "<f8"


def _as_bytes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector``: its components as bytes, NULL for vectors that can't be compared."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    kind = _float_type(rows)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, vector in zip(batch.column("id"), batch.column("vector")):
                values = vector.values.to_numpy(zero_copy_only=False).astype(kind) + 0 if vector.is_valid else np.zeros(0)
                usable = key.is_valid and np.isfinite(values).all() and values.any()
                found.append(values.tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], names=["id", "vector"])

    return rows.mapInArrow(packed, f"id {rows.schema['id'].dataType.simpleString()}, vector binary")


def _unit_vectors(values: list[bytes], kind: str) -> np.ndarray:
    """Vectors given as bytes as rows of length 1, in double precision."""
    return _scaled(np.frombuffer(b"".join(values), kind).reshape(len(values), -1))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def in_chunks(different: DataFrame, total: int, floats: str) -> DataFrame:
    """The ``total`` rows of ``different`` (id, copies, vector), each in one chunk of vectors near each other.

    Per chunk: its number, ``ids``, ``copies``, ``vectors`` (bytes), ``middle`` and ``radius`` (an angle).
    """
    sample = different.select("vector").sample(min(1.0, 1.1 * SAMPLE / total), seed=7).limit(SAMPLE).toArrow()
    sample = _unit_vectors((sample if len(sample) else different.select("vector").limit(1).toArrow())["vector"].to_pylist(), floats)
    most = max(1, min(CHUNK, CHUNK_BYTES // (sample.shape[1] * np.dtype(floats).itemsize)))
    centres = _centres(sample, max(1, min(max(BOXES, total // most), len(sample) // PER_BOX)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                box = (_unit_vectors(batch.column("vector").to_pylist(), floats) @ centres.T).argmax(1)
                yield batch.append_column("box", pa.array(box.astype(np.int32)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            box = batch.column("box").to_numpy()
            borders = [*np.flatnonzero(np.diff(box, prepend=-1)).tolist(), len(box)]
            for start, end in zip(borders, borders[1:]):
                for at in range(start, end, most):
                    part = batch.slice(at, min(most, end - at))
                    vectors = part.column("vector").to_pylist()
                    unit = _unit_vectors(vectors, floats)
                    middle = _scaled(unit.sum(0, keepdims=True) + 1e-9)[0]
                    radius = np.arccos(np.clip((unit @ middle).min(), -1, 1))
                    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                    yield pa.RecordBatch.from_arrays(
                        [
                            whole(part.column("id")), whole(part.column("copies")), pa.array([b"".join(vectors)]),
                            whole(pa.array(middle)), pa.array([radius]),
                        ],
                        names=["ids", "copies", "vectors", "middle", "radius"],
                    )

    kind = different.schema["id"].dataType.simpleString()
    rows = different.select("id", "copies", "vector")
    ordered = rows.mapInArrow(placed, f"id {kind}, copies long, vector binary, box int").orderBy("box", "id")
    return (
        ordered.coalesce(max(6, -(-total // (CHUNKS * most))))
        .mapInArrow(cut, f"ids array<{kind}>, copies array<long>, vectors binary, middle array<double>, radius double")
        .withColumn("chunk", F.monotonically_increasing_id())
        .checkpoint()
    )


def _may_link(min_cosine: float) -> Column:
    """Whether chunks ``a`` and ``b`` are near enough to hold a link; true for one order of the two only."""
    cosine = F.aggregate(F.zip_with("a.middle", "b.middle", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    near = angle <= F.col("a.radius") + F.col("b.radius") + float(np.arccos(min_cosine)) + 1e-6
    # Either order as often, so that all tasks of the product get their share.
    once = (F.col("a.chunk") < F.col("b.chunk")) == ((F.col("a.chunk") + F.col("b.chunk")) % 2 == 0)
    return (F.col("a.chunk") == F.col("b.chunk")) | (once & near)


def _links_between(chunks: DataFrame, min_cosine: float, kind: str, floats: str) -> DataFrame:
    """``id``, ``links`` and an id that they lead to (``b``), for every pair of chunks that holds links."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                value = lambda name: batch.column(name)[at]
                sides = ["a"] if value("a_chunk") == value("b_chunk") else ["a", "b"]
                ids = pa.concat_arrays([value(f"{side}_ids").values for side in sides])
                copies = np.concatenate([value(f"{side}_copies").values.to_numpy() for side in sides])
                unit = [
                    _scaled(np.frombuffer(value(f"{side}_vectors").as_buffer(), floats).reshape(len(value(f"{side}_ids")), -1))
                    for side in sides
                ]
                links, groups = _links_of_chunks(unit[0], unit[1] if len(unit) > 1 else None, copies, min_cosine)
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(found)), pa.array(links[found]), ids.take(pa.array(groups[found]))],
                    names=["id", "links", "b"],
                )

    pairs = chunks.alias("a").join(chunks.alias("b").hint("shuffle_replicate_nl"), _may_link(min_cosine))
    columns = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("chunk", "ids", "copies", "vectors")]
    return pairs.select(*columns).mapInArrow(linked, f"id {kind}, links long, b {kind}")


def link_near_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` and ``component_id``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``min_cosine``. ``n_links`` counts the others that a vector is linked to;
    ``component_id`` is the smallest id that links lead to, its own included.
    No link is missed and none is added.

    Vectors that are NULL or zero, hold a NULL or non-finite component, or have
    a NULL id, link with nothing. All others need the same length. Equal vectors
    are merged first and count as often as they occur, repeated rows included.
    Different vectors under one id share their links. Other columns take no part.

    Comparisons grow with the square of the number of vectors that lie near each
    other, or of all if they are spread evenly over many dimensions. They are
    spread over many tasks, each of bounded size, and nothing is written for them.
    """
    rows = _as_bytes(vectors, id_col, vector_col)
    different = (
        rows.filter("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    ).checkpoint()
    total, floats = different.count(), _float_type(vectors.select(F.col(vector_col).alias("vector")))
    kind = rows.schema["id"].dataType.simpleString()
    if total:
        found = _links_between(in_chunks(different, total, floats), min_cosine, kind, floats).checkpoint()
    else:
        found = different.select("id", F.col("copies").alias("links"), F.col("id").alias("b"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    leads = components(found.select(F.col("id").alias("a"), "b"))
    known = (
        different.join(links, "id", "left").join(leads, "id", "left")
        .select(
            "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
