"""Near-duplicate texts: an exact Jaccard join on word n-grams.

Two sets that are similar enough must share one of their first tokens when both
are sorted by one global order, whatever the order is. Tokens common in a sample
come last in every order, so that first tokens are rare. Candidates share a
first token under one order. Counts of tokens over parts of the hash space then
rule out most pairs before any text moves; other orders only spare some of the
rest the last comparison of whole sets.

Only groups are needed, so candidates of one token are first compared with one
member of their list. The pairs that are left, those not yet in one group, are
compared completely: no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrow_text import byte_slices, texts_of
from roadlens.llm.components import components
from roadlens.llm.storage import stored_by

WORDS = 5
SIMILAR = 75  # per cent
SAMPLE_DOCS = 10_000
COMMON_TOKENS = 400_000
PARTS = 512  # of the hash space, for counts that bound how much two sets differ
LONG_SET = 2048  # larger sets also have counts over as many parts as they need to tell them apart
FLUSH_TOKENS = 4_000_000
# Multipliers of the hash orders: the first proposes candidates, the others test them.
ORDERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7)]
_BASE = np.uint64(0x5851F42D4C957F2D)
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z as a-z
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(h: np.ndarray, by: np.uint64 = ORDERS[0]) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * by
    return h ^ (h >> np.uint64(29))


def _powers(n: int, known: list = [np.ones(1, np.uint64), np.ones(1, np.uint64)]) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base modulo 2**64, and of its inverse."""
    if len(known[0]) < n:
        for k, base in enumerate((_BASE, np.uint64(pow(int(_BASE), -1, 1 << 64)))):
            known[k] = np.cumprod(np.append(np.uint64(1), np.full(n - 1, base)), dtype=np.uint64)
    return known[0][:n], known[1][:n]


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word n-grams of each text: (row, hash), by row and then hash.

    Fewer words than ``WORDS`` make one n-gram; a text without words has none.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    row_ends = np.cumsum([len(t) + 1 for t in texts])
    power, inverse = _powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * power[:-1], dtype=np.uint64)])
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space.view(np.int8), prepend=1, append=1))
    start, end = edge[::2], edge[1::2]
    words = _mixed((sums[end] - sums[start]) * inverse[start])
    row = np.searchsorted(row_ends, start, side="right")
    n = len(words)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    rows = np.concatenate([row, np.full(WORDS, -1)])
    total = np.zeros(n, np.uint64)
    for k in range(WORDS):
        total = total * _BASE + np.where(rows[k : k + n] == row, padded[k : k + n], np.uint64(k))
    first = np.append(True, row[1:] != row[:-1])[:n]
    whole = rows[WORDS - 1 : WORDS - 1 + n] == row
    kept = whole | first
    row, total = row[kept], _mixed(total[kept])
    order = np.lexsort((total, row))
    row, total = row[order], total[order]
    new = np.append(True, (row[1:] != row[:-1]) | (total[1:] != total[:-1]))[: len(row)]
    return row[new], total[new]


def prefix(tokens: np.ndarray, order: np.uint64, common: np.ndarray) -> np.ndarray:
    """The first tokens of a set under one order: a similar set has one of them among its own first."""
    size = len(tokens) - -(-SIMILAR * len(tokens) // 100) + 1
    key = _mixed(tokens, order) >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        key |= (common[at] == tokens).astype(np.uint64) << np.uint64(63)
    return tokens[np.argpartition(key, size - 1)[:size]] if size < len(tokens) else tokens


def similar(a: np.ndarray, b: np.ndarray, common: np.ndarray) -> bool:
    """Whether two sets are similar enough: sizes, first tokens under other orders, then all tokens."""
    if 100 * min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
        return False
    for order in ORDERS[1:]:
        if not np.isin(prefix(a, order, common), prefix(b, order, common)).any():
            return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= SIMILAR * (len(a) + len(b) - both)


def _sets_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch: ids, where each id's tokens start, how many there are, and the tokens."""
    texts, ids = texts_of(batch, "text"), batch.column("id").to_numpy()
    for start, end in byte_slices(texts):
        row, tokens = shingle_sets([t.encode() for t in texts[start:end].to_pylist()])
        sizes = np.bincount(row, minlength=end - start)
        yield ids[start:end], np.cumsum(sizes) - sizes, sizes, tokens


def _digests(starts: np.ndarray, sizes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sums that stand for each set."""
    sums = [np.append(np.uint64(0), np.cumsum(_mixed(tokens, by), dtype=np.uint64)) for by in ORDERS[:2]]
    return tuple((s[starts + sizes] - s[starts]).view(np.int64) for s in sums)


def profiles(starts: np.ndarray, sizes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """For each set, how many tokens fall into each part of the hash space, up to 15, in 4 bits."""
    place = np.repeat(np.arange(len(sizes)) * PARTS, sizes) + (tokens >> np.uint64(55)).astype(np.int64)
    counts = np.minimum(np.bincount(place, minlength=len(sizes) * PARTS), 15).astype(np.uint8)
    return (counts[::2] << 4 | counts[1::2]).reshape(len(sizes), PARTS // 2)


def least_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """At least so many tokens are in only one of two sets, for rows of profiles."""
    high = np.abs((a >> 4).astype(np.int16) - (b >> 4)).sum(1)
    return high + np.abs((a & 15).astype(np.int16) - (b & 15)).sum(1)


def fine_profile(tokens: np.ndarray) -> bytes | None:
    """Counts, up to 255, over one part of the hash space for each 4 to 8 tokens; None for short sets."""
    if len(tokens) <= LONG_SET:
        return None
    bits = (len(tokens) // 8).bit_length()
    counts = np.bincount((tokens >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def least_fine_difference(a: bytes, b: bytes) -> int:
    """At least so many tokens are in only one of two long sets, by their fine profiles."""
    one, other = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (a, b))
    parts = min(len(one), len(other))
    one, other = (np.minimum(x.reshape(parts, -1).sum(1), 255) for x in (one, other))
    return int(np.abs(one - other).sum())


def _described(docs: DataFrame) -> DataFrame:
    """``id``, ``n_shingles``, a digest (``a``, ``b``) and the profiles of each text's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, starts, sizes, tokens in _sets_of(batch):
                columns = [pa.array(c) for c in (ids, sizes.astype(np.int64), *_digests(starts, sizes, tokens))]
                columns.append(pa.array([p.tobytes() for p in profiles(starts, sizes, tokens)], pa.binary()))
                fine = [fine_profile(tokens[at : at + size]) for at, size in zip(starts.tolist(), sizes.tolist())]
                columns.append(pa.array(fine, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "a", "b", "profile", "fine"])

    return docs.mapInArrow(describe, "id long, n_shingles long, a long, b long, profile binary, fine binary")


def _common_tokens(docs: DataFrame, n_docs: int) -> np.ndarray:
    """Tokens of several documents of a sample, the most common ones at most, sorted.

    They only shape the orders: with any other choice the same links are found.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, found in _sets_of(batch):
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["token"])

    share = min(1.0, SAMPLE_DOCS / max(1, n_docs))
    sample = docs.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = sample.mapInArrow(tokens, "token long").groupBy("token").count().filter("count > 1")
    top = counts.orderBy(F.desc("count"), "token").limit(COMMON_TOKENS).collect()
    return np.sort(np.array([r["token"] for r in top], np.int64).view(np.uint64))


def _lists(docs: DataFrame, common) -> DataFrame:
    """Documents that share a first token: ``list`` and ``id``, each different list once per bucket."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, n = [], {}, 0

        def flush() -> pa.RecordBatch:
            tokens, ids = (np.concatenate(x) for x in zip(*held))
            bucket = (tokens >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            keys, ids = tokens[order].astype(np.uint32), ids[order]
            cuts = [slice(a, b) for a, b in zip(first, [*first[1:], len(order)])]
            packed = [pa.array([x[c].tobytes() for c in cuts], pa.binary()) for x in (keys, ids)]
            return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *packed], names=["bucket", "keys", "ids"])

        for batch in batches:
            for ids, starts, sizes, tokens in _sets_of(batch):
                digests = zip(*(d.tolist() for d in _digests(starts, sizes, tokens)))
                for key, at, size, digest in zip(ids.tolist(), starts.tolist(), sizes.tolist(), digests):
                    # One of the equal sets of a task speaks for all.
                    if size and seen.setdefault(digest, key) == key:
                        first = prefix(tokens[at : at + size], ORDERS[0], common.value)
                        held.append((first, np.full(len(first), key)))
                        n += len(first)
                if n > FLUSH_TOKENS:
                    yield flush()
                    held, seen, n = [], {}, 0
        if held:
            yield flush()

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(part["keys"]), np.uint32)
        ids = np.frombuffer(b"".join(part["ids"]), np.int64)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(first, append=len(keys))
        name = np.add.reduceat(_mixed(ids.view(np.uint64) + ORDERS[1]), first)
        _, chosen = np.unique(name, return_index=True)
        kept = np.zeros(len(first), bool)
        kept[chosen] = True
        kept = np.repeat(kept & (sizes > 1), sizes)
        return pd.DataFrame({"list": np.repeat(name.view(np.int64), sizes)[kept], "id": ids[kept]})

    return (
        docs.mapInArrow(spread, "bucket int, keys binary, ids binary")
        .groupBy("bucket").applyInPandas(meet, "list long, id long")
    )


def _open_pairs(placed: DataFrame, described: DataFrame) -> DataFrame:
    """Pairs (a, b) of one list but different components that could be similar.

    Every such pair is tested by sizes and profiles where its list lies; only
    the few that pass are given out.
    """

    def compare(lists: np.ndarray, ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, profile: np.ndarray):
        cuts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
        for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(lists)]):
            packed, n, group = profile[start:end], sizes[start:end], groups[start:end]
            counts = np.concatenate([packed >> 4, packed & 15], axis=1).astype(np.float32)
            total = counts.sum(1)
            for top in range(0, end - start, 512):
                rows = slice(top, top + 512)
                # No part has more tokens in common than the product of its counts.
                apart = total[rows, None] + total[None, top:] - 2 * (counts[rows] @ counts[top:].T)
                both = n[rows, None] + n[None, top:]
                open_ = (group[rows, None] != group[None, top:]) & ((100 + SIMILAR) * apart <= (100 - SIMILAR) * both)
                one, other = np.nonzero(np.triu(open_, 1))
                one, other = one + top, other + top
                for at in range(0, len(one), 4096):
                    x, y = one[at : at + 4096], other[at : at + 4096]
                    close = (100 + SIMILAR) * least_difference(packed[x], packed[y]) <= (100 - SIMILAR) * (n[x] + n[y])
                    x, y = ids[start + x[close]], ids[start + y[close]]
                    yield from zip(np.minimum(x, y).tolist(), np.maximum(x, y).tolist())

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches_with_end(batches):
            if batch is not None:
                columns = [batch.column(c).to_numpy() for c in ("list", "id", "component", "n_shingles")]
                columns.append(np.frombuffer(b"".join(batch.column("profile").to_pylist()), np.uint8).reshape(-1, PARTS // 2))
                held = columns if held is None else [np.concatenate(x) for x in zip(held, columns)]
            if held is None:
                continue
            # The last list may go on in the next batch.
            cut = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))
            found = list(dict.fromkeys(compare(*(x[:cut] for x in held)))) if cut else []
            held = [x[cut:] for x in held]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    def batches_with_end(batches):
        yield from batches
        yield None

    return (
        placed.join(described.select("id", "n_shingles", "profile"), "id")
        .select("list", "id", "component", "n_shingles", "profile")
        .repartition("list").sortWithinPartitions("list")
        .mapInArrow(pairs, "a long, b long")
    )


def _plausible(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (a, b) that could be similar by their sizes and profiles. Drops no similar pair."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, PARTS // 2)
                for c in ("profile_a", "profile_b")
            )
            # Similarity s allows a difference of (1 - s) / (1 + s) of both sizes together.
            allowed = (100 - SIMILAR) * batch.column("total").to_numpy() // (100 + SIMILAR)
            close = least_difference(one, other) <= allowed
            fine_a, fine_b = batch.column("fine_a"), batch.column("fine_b")
            for k in np.flatnonzero(close).tolist():
                if fine_a[k].is_valid and fine_b[k].is_valid:
                    close[k] = least_fine_difference(fine_a[k].as_py(), fine_b[k].as_py()) <= allowed[k]
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(close)) for c in ("a", "b")], names=["a", "b"])

    side = lambda x: described.select(
        F.col("id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("n_shingles", "profile", "fine")]
    )
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    sizes = ("n_shingles_a", "n_shingles_b")
    fits = 100 * F.least(*sizes) >= SIMILAR * F.greatest(*sizes)
    total = (F.col(sizes[0]) + F.col(sizes[1])).alias("total")
    return both.filter(fits).select("a", "b", "profile_a", "profile_b", "fine_a", "fine_b", total).mapInArrow(
        compare, "a long, b long"
    )


def _verified(pairs: DataFrame, texts: DataFrame, common) -> DataFrame:
    """The pairs (a, b), and whether their texts are ``similar``. Only texts of pairs move."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in ("a", "b"))
            links = np.zeros(len(a), bool)
            for start, end in byte_slices(batch.column("text_b")):
                row, tokens = shingle_sets([t.encode() for t in batch.column("text_b")[start:end].to_pylist()])
                cuts = np.searchsorted(row, np.arange(end - start + 1))
                for k in range(start, end):
                    if a[k] != last:
                        last, one = a[k], shingle_sets([batch.column("text_a")[k].as_py().encode()])[1]
                    links[k] = similar(one, tokens[cuts[k - start] : cuts[k - start + 1]], common.value)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(links)], names=["a", "b", "similar"])

    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(other, "b").join(one, "a").select("a", "b", "text_a", "text_b").sortWithinPartitions("a").mapInArrow(
        compare, "a long, b long, similar boolean"
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id``.

    Words are split at ASCII white space and A-Z lower-cased. Documents are
    linked when their sets of 5-word n-grams have a Jaccard similarity of 0.75
    or more; ``component_id`` is the smallest id reachable over links. A text
    with fewer words is one n-gram; NULL, empty and blank texts link with
    nothing. Ids are unique integers; rows without one are left out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    # Stored by id, so that profiles stay in place when pairs are joined to them.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    described = stored_by(_described(rows).repartition(parts, "id"), "id")
    common = spark.sparkContext.broadcast(_common_tokens(rows, described.count()))
    # Equal sets are one class, which its smallest id stands for.
    classes = described.filter("n_shingles > 0").groupBy("a", "b", "n_shingles").agg(F.min("id").alias("class"))
    members = described.join(classes, ["a", "b", "n_shingles"], "left").select(
        "id", "n_shingles", F.coalesce("class", "id").alias("class")
    )
    copies = members.filter("id != class").select("id", "class")
    lists = (
        _lists(rows, common)
        .join(copies, "id", "left")
        .select("list", F.coalesce("class", "id").alias("id"))
        .distinct()
        .checkpoint()
    )
    texts = stored_by(rows.join(lists.select("id").distinct(), "id"), "id")
    labels = lists.select("id", F.col("id").alias("component")).distinct()
    tested = spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(False).alias("similar"))
    for hub in (F.min, F.max, None):
        placed = lists.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        open_lists = placed.groupBy("list").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            (hub or F.min)(F.struct("id", "component")).alias("hub"),
        ).filter("low < high").drop("low", "high")
        if hub:
            pairs = placed.join(open_lists, "list").filter("component != hub.component").select(
                F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")
            )
        else:
            pairs = _open_pairs(placed.join(open_lists, "list", "left_semi"), described)
        new = _plausible(pairs.distinct().join(tested, ["a", "b"], "left_anti"), described)
        tested = tested.union(_verified(new, texts, common).checkpoint())
        labels = components(tested.filter("similar"))
    return (
        members.join(labels.withColumnRenamed("id", "class"), "class", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "class").alias("component_id"))
    )
