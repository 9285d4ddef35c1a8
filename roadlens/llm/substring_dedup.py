"""Removal of long passages that an earlier document already has.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. How much longer the match is doesn't matter, so
suffixes are sorted by their first ``length`` bytes only, and each looks up the
earliest document among those that begin alike.

No suffix array of the whole corpus is needed. Every window of ``length`` bytes
is named by the smallest hash among its 16-byte strings. Equal windows have
equal names, and neighbouring windows mostly share one, so texts fall into short
stretches. Only stretches whose name occurs in several documents are compared;
they meet by name, one copy of each different stretch, and small suffix arrays
over them settle every window exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrow_text import byte_slices, texts_of
from roadlens.llm.storage import stored_by

GRAM = 16
LENGTH = 50
RUN = 48  # windows in one stretch at most, so that a mask of them fits a long
FLUSH_NAMES = 2_000_000
FLUSH_CONTENTS = 200_000
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 16 bytes at each position of ``data``."""
    eight = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))
    h = eight[:-8] * _A
    h ^= h >> np.uint64(32)
    h += eight[8:]
    h *= _B
    h ^= h >> np.uint64(29)
    h *= _C
    h ^= h >> np.uint64(32)
    return h


def window_names(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The smallest 16-byte hash in each window of ``length`` bytes of ``data``."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    least, width, of = gram_hashes(np.ascontiguousarray(data)), 1, length - GRAM + 1
    while 2 * width <= of:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(least) - (of - width)], least[of - width :]) if of > width else least


def stretches(data: np.ndarray, sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows with one name: (row, position in ``data``, windows, name).

    ``sizes`` are the lengths of the texts that ``data`` holds one after the other.
    """
    names = window_names(data, length)
    if not len(names):
        return (np.zeros(0, np.int64),) * 3 + (names,)
    ends = np.cumsum(sizes)
    within = np.ones(len(names), bool)
    for end in ends[:-1].tolist():
        within[max(0, end - length + 1) : end] = False
    change = np.empty(len(names), bool)
    change[0] = True
    np.not_equal(names[1:], names[:-1], out=change[1:])
    change[1:] |= within[1:] != within[:-1]
    starts = ends[:-1]
    change[starts[starts < len(names)]] = True
    at = np.flatnonzero(change)
    count = np.diff(at, append=len(names))
    kept = within[at]
    at, count = at[kept], count[kept]
    parts = -(-count // RUN)  # only repetitive text has longer runs
    if len(parts) and parts.max() > 1:
        k = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at, count = np.repeat(at, parts) + RUN * k, np.repeat(count, parts) - RUN * k
        count = np.minimum(count, RUN)
    return np.searchsorted(ends, at, side="right"), at, count, names[at]


def _concatenated(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raws = [t.encode() for t in texts.to_pylist()]
    return np.frombuffer(b"".join(raws), np.uint8), np.array([len(r) for r in raws], np.int64)


def _shared_names(docs: DataFrame, buckets: int) -> DataFrame:
    """For each document the names that another one has too: ``id``, ``names`` (lists of 32-bit keys).

    Names travel packed, 12 bytes each, by bucket and key of the hash. A rare
    clash of keys only lets a stretch be compared for nothing.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            names, ids = (np.concatenate(x) for x in zip(*held))
            bucket = (names >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            keys, ids = names[order].astype(np.uint32), ids[order]
            cuts = [slice(a, b) for a, b in zip(first, [*first[1:], len(order)])]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(used.astype(np.int32)),
                    pa.array([keys[c].tobytes() for c in cuts], pa.binary()),
                    pa.array([ids[c].tobytes() for c in cuts], pa.binary()),
                ],
                names=["bucket", "keys", "ids"],
            )

        for batch in batches:
            texts, ids = texts_of(batch, "text"), batch.column("id").to_numpy(zero_copy_only=False)
            for start, end in byte_slices(texts):
                data, sizes = _concatenated(texts[start:end])
                row, _, _, names = stretches(data, sizes)
                order = np.lexsort((names, row))
                row, names = row[order], names[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (names[1:] != names[:-1])
                if new.any():
                    held.append((names[new], ids[start:end][row[new]].astype(np.int64)))
                    n += int(new.sum())
                if n > FLUSH_NAMES:
                    yield flush()
                    held, n = [], 0
        if held:
            yield flush()

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(part["keys"]), np.uint32)
        ids = np.frombuffer(b"".join(part["ids"]), np.int64)
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        several = np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first)
        shared = np.repeat(several, np.diff(first, append=len(keys)))
        keys, ids = keys[shared], ids[shared]
        order = np.argsort(ids, kind="stable")
        keys, ids = keys[order], ids[order]
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
        raw, ends = keys.tobytes(), np.append(first[1:], len(ids))
        return pd.DataFrame({"id": ids[first], "names": [raw[4 * a : 4 * b] for a, b in zip(first, ends)]})

    return (
        docs.mapInArrow(spread, "bucket int, keys binary, ids binary")
        .groupBy("bucket")
        .applyInPandas(meet, "id long, names binary")
        .groupBy("id")
        .agg(F.collect_list("names").alias("names"))
    )


def _shared_stretches(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Stretches of suspect documents with shared names: names, bytes, ids and places."""
    texts, ids, lists = batch.column("text"), batch.column("id").to_numpy(), batch.column("names")
    for start, end in byte_slices(texts):
        data, sizes = _concatenated(texts[start:end])
        row, at, count, names = stretches(data, sizes)
        keys = (row.astype(np.uint64) << np.uint64(32)) | (names & np.uint64(0xFFFFFFFF))
        listed = [
            np.frombuffer(b"".join(x), np.uint32).astype(np.uint64) | np.uint64(k << 32)
            for k, x in enumerate(lists[start:end].to_pylist())
        ]
        wanted = np.isin(keys, np.concatenate(listed))
        row, at, count = row[wanted], at[wanted], count[wanted]
        raw, before = data.tobytes(), np.cumsum(sizes) - sizes
        contents = [raw[a : a + n + LENGTH - 1] for a, n in zip(at.tolist(), count.tolist())]
        yield names[wanted], contents, ids[start:end][row], at - before[row]


def _occurrences(suspects: DataFrame) -> DataFrame:
    """Where each shared stretch stands: ``hash``, ``check`` (of its bytes), ``id``, ``at``."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, contents, ids, at in _shared_stretches(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(contents, pa.binary()), pa.array(ids), pa.array(at)], names=["content", "id", "at"]
                )

    return suspects.mapInArrow(places, "content binary, id long, at long").select(*_identity(), "id", "at")


def _identity() -> list:
    return [F.xxhash64("content").alias("hash"), F.hash("content").alias("check")]


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The place of the suffixes of ``data`` at ``starts`` by their first ``length`` bytes.

    Suffixes that begin alike share a place.
    """
    if not len(starts):
        return starts
    beginnings = np.lib.stride_tricks.sliding_window_view(data, length)[starts].view(f"S{length}").ravel()
    order = np.argsort(beginnings, kind="stable")
    beginnings = beginnings[order]
    ranks = np.empty(len(starts), np.int64)
    ranks[order] = np.cumsum(np.append(False, beginnings[1:] != beginnings[:-1]))
    return ranks


def earlier_matches(ranks: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether a suffix with a smaller owner begins like each one.

    In suffix order with ties by owner, the previous smaller owner of a
    beginning stands at its first place, if anywhere.
    """
    if not len(ranks):
        return np.zeros(0, bool)
    order = np.lexsort((owner, ranks))
    ranks, sorted_owner = ranks[order], owner[order]
    first = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
    smallest = np.repeat(sorted_owner[first], np.diff(first, append=len(ranks)))
    found = np.empty(len(order), bool)
    found[order] = smallest < sorted_owner
    return found


def _settled(suspects: DataFrame, buckets: int) -> DataFrame:
    """For each different stretch its first document, and masks of windows to remove.

    ``later`` has all its windows, for the documents after the first; ``own``
    has those that an even earlier document holds in another stretch.
    """

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[int, int]] = {}

        def flush() -> pa.RecordBatch:
            names, ids = zip(*held.values())
            names = np.array(names, np.uint64)
            bucket = ((names >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            columns = [bucket, names.astype(np.uint32).view(np.int32), pa.array(list(held), pa.binary()), pa.array(ids, pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["bucket", "name", "content", "first"])

        for batch in batches:
            for names, contents, ids, _ in _shared_stretches(batch):
                for name, content, key in zip(names.tolist(), contents, ids.tolist()):
                    known = held.get(content)
                    if known is None or key < known[1]:
                        held[content] = (name, key)
                if len(held) > FLUSH_CONTENTS:
                    yield flush()
                    held = {}
        if held:
            yield flush()

    def settle(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("first").drop_duplicates("content")
        sizes = part["content"].str.len().to_numpy(np.int64)
        part["own"], part["later"] = 0, (1 << (sizes - LENGTH + 1)) - 1
        # A stretch that is alone with its name has no equal window elsewhere.
        several = part["name"].duplicated(keep=False).to_numpy()
        contents, first, sizes = part["content"][several], part["first"].to_numpy()[several], sizes[several]
        windows = sizes - LENGTH + 1
        number = np.repeat(np.arange(len(sizes)), windows)
        within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = np.repeat(np.cumsum(sizes) - sizes, windows) + within
        ranks = suffix_ranks(np.frombuffer(b"".join(contents), np.uint8), starts)
        found = earlier_matches(ranks, first[number])
        part.loc[several, "own"] = np.bincount(number, found * np.exp2(within), len(sizes)).astype(np.int64)
        return part[["content", "first", "own", "later"]]

    return (
        suspects.mapInArrow(different, "bucket int, name int, content binary, first long")
        .groupBy("bucket")
        .applyInPandas(settle, "content binary, first long, own long, later long")
        .select(*_identity(), "first", "own", "later")
    )


def _removal(text: bytes, at: np.ndarray, masks: np.ndarray, length: int = LENGTH) -> tuple[int, int, bytes]:
    """Bytes and runs removed, and what remains, given the windows to remove from each position."""
    bits = (masks[:, None] >> np.arange(RUN)) & 1
    row, shift = np.nonzero(bits)
    begin = at[row] + shift
    edge = np.zeros(len(text) + 1, np.int32)
    np.add.at(edge, begin, 1)
    np.add.at(edge, begin + length, -1)
    gone = np.cumsum(edge[:-1]) > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
    return int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document that loses bytes: ``id_col``, ``n_removed``, ``n_spans``, ``kept`` (binary).

    ``id_col`` is an integer and unique; rows without one are left alone, and so
    are NULL, empty and short texts. Strings are judged on the input, not on
    what is left. ``kept`` may begin or end inside a character.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.filter(F.col("id").isNotNull() & (F.octet_length("text") >= LENGTH))
    # A later copy of a whole text goes whole, and what it holds is judged by the first.
    digest = F.sha2(F.encode("text", "UTF-8"), 256)
    copies = (
        rows.select("id", F.octet_length("text").alias("size"), digest.alias("sha"))
        .groupBy("sha").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    later = (
        rows.select("id", F.octet_length("text").cast("long").alias("n_removed"), digest.alias("sha"))
        .join(copies, "sha").filter("id > first").select("id", "n_removed").checkpoint()
    )
    shared = _shared_names(rows, buckets)
    suspects = rows.join(shared, "id").join(later, "id", "left_anti").select("id", "text", "names")
    suspects = stored_by(suspects, "id")
    marks = (
        _occurrences(suspects)
        .join(_settled(suspects, buckets), ["hash", "check"])
        .withColumn("mask", F.when(F.col("id") > F.col("first"), F.col("later")).otherwise(F.col("own")))
        .filter("mask != 0")
        .groupBy("id")
        .agg(F.collect_list(F.struct("at", "mask")).alias("marks"))
    )

    def remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            out = []
            for text, marks in zip(part.column("text").to_pylist(), part.column("marks")):
                fields = marks.values
                at, mask = (fields.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                out.append(_removal(text.encode(), at, mask))
            if out:
                removed, runs, kept = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                    names=["id", "n_removed", "n_spans", "kept"],
                )

    changed = suspects.select("id", "text").join(marks, "id").mapInArrow(
        remove, "id long, n_removed long, n_spans long, kept binary"
    )
    whole = later.select("id", "n_removed", F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))
    return changed.union(whole).withColumnRenamed("id", id_col)
