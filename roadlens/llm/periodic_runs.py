"""Stretches of text that repeat the same words over and over, found and collapsed.

A run with period q holds the same words q places apart. It is a pair of equal
stretches, q apart, that neither the word before nor the word after can
extend. All such pairs come from the tree of LCP intervals over a suffix array
of words. Going up from the leaves, each interval merges the occurrences of
its common beginning, each known by the class of its left word. Two
neighbouring occurrences that differ in class, and lie close enough for the
length they share, are a run as they stand: nothing has to be extended.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrow_text import byte_slices, flat_bytes, is_white_space, text_array, texts_of, word_spans

MIN_REPEATS = 3
RUNS = "array<struct<start: long, length: long, period: long>>"


def _codes(data: np.ndarray, opens: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """A number for every word, the same for equal words only."""
    letters = data[~is_white_space(data)]
    words = text_array(letters, np.concatenate([[0], np.cumsum(closes - opens)])).cast(pa.binary())
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _has_repeats(codes: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """The texts in which some ``width`` words in a row may occur twice; none with such words is left out."""
    if len(codes) <= width:
        return np.zeros(0, np.int64)
    hashes = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    span, factor = 1, 0xD6E8FEB86659FD93
    whole = hashes
    while span < width:
        step = min(span, width - span)
        whole = whole[: len(whole) - step] * np.uint64(factor) + whole[step:]
        span, factor = span + step, factor * factor % 2**64 | 1
    at = text[: len(whole)]
    mine = at == text[width - 1 :]
    mixed = (whole ^ (whole >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + at.astype(np.uint64)
    order = np.argsort(mixed[mine])
    keys, at = mixed[mine][order], at[mine][order]
    return np.unique(at[1:][(keys[1:] == keys[:-1]) & (at[1:] == at[:-1])])


def _suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the length that each shares with the one before it."""
    n = len(codes)
    ranks, span = [codes.astype(np.int32)], 1
    while ranks[-1].max(initial=0) < n - 1:
        rank = ranks[-1].astype(np.int64)
        later = np.zeros(n, np.int64)
        later[: n - span] = rank[span:] + 1
        ranks.append(np.unique(rank * (n + 1) + later, return_inverse=True)[1].astype(np.int32))
        span *= 2
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        padded = np.append(ranks[level], -1)
        # Equal ranks of a level mean equal words for its whole span: stretches at the end have ranks of their own.
        same = (np.maximum(a, b) < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])
        a += same << level
        b += same << level
    return order, np.concatenate([[0], a - order[:-1]])


def find_runs(codes: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in one or more texts laid end to end.

    ``codes`` are numbers from 0 without gaps that no two texts share, so no
    run crosses the end of a text. A run holds at least three periods and
    ``min_length`` words. Work grows with the words times their logarithm.
    """
    least = -(-min_length * (MIN_REPEATS - 1) // MIN_REPEATS)
    order, shared = _suffixes(codes)
    words = codes.tolist() + [-1]  # also the word before the first
    found: dict[tuple[int, int], int] = {}

    def pair(i: int, j: int, length: int) -> None:
        period = j - i
        if (
            (MIN_REPEATS - 1) * period <= length and length + period >= min_length
            and words[i - 1] != words[j - 1] and words[i + length] != words[j + length]
        ):
            # Multiples of the smallest period give the same stretch again.
            key = (i, length + period)
            found[key] = min(period, found.get(key, period))

    def merged(a: list[int], b: list[int], length: int) -> list[int]:
        if len(a) < len(b):
            a, b = b, a
        for i in b:
            at = bisect_left(a, i)
            if at:
                pair(a[at - 1], i, length)
            if at < len(a):
                pair(i, a[at], length)
            a.insert(at, i)
        return a

    deep = np.flatnonzero(shared >= least)
    groups = np.split(deep, np.flatnonzero(np.diff(deep) > 1) + 1) if len(deep) else []
    for group in groups:
        # Suffixes from the one before the group to its end: a subtree of intervals.
        leaves = order[group[0] - 1 : group[-1] + 1].tolist()
        open_intervals: list[tuple[int, list[int]]] = []
        current = [leaves[0]]
        for length, leaf in zip(shared[group].tolist(), leaves[1:]):
            while open_intervals and open_intervals[-1][0] >= length:
                depth, earlier = open_intervals.pop()
                current = merged(earlier, current, depth)
            open_intervals.append((length, current))
            current = [leaf]
        while open_intervals:
            depth, earlier = open_intervals.pop()
            current = merged(earlier, current, depth)
    return sorted((start, length, period) for (start, length), period in found.items())


def _runs_of_texts(codes: np.ndarray, text: np.ndarray, min_length: int) -> np.ndarray:
    """Rows of (first word's place, length, period) of all runs of a batch."""
    least = -(-min_length * (MIN_REPEATS - 1) // MIN_REPEATS)
    places = np.flatnonzero(np.isin(text, _has_repeats(codes, text, least)))
    if not len(places):
        return np.zeros((0, 3), np.int64)
    own = np.unique(text[places] << 32 | codes[places], return_inverse=True)[1]
    runs = np.array(find_runs(own, min_length), np.int64).reshape(-1, 3)
    runs[:, 0] = places[runs[:, 0]]
    return runs


def collapse_runs(
    docs: DataFrame, min_length: int = 24, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, its ``runs``, and the ``collapsed`` text.

    Words are what stands between spaces, tabs and line breaks, numbered from
    0. A run is a stretch of at least ``min_length`` words and three smallest
    periods that no neighbouring word extends; ``runs`` has their start, length
    and period, by start, then period. ``collapsed`` has every word but those
    after the first period of a run, joined by single spaces.

    NULL, empty and blank texts have no runs and collapse to an empty text.
    Repeated rows and NULL ids are treated like any other; other columns of
    ``docs`` take no part. A text is never split, so its task needs memory in
    proportion to the longest text.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = texts_of(batch, "text")
            for at, to in byte_slices(whole):
                data, starts = flat_bytes(whole[at:to])
                opens, closes = word_spans(data, starts)
                text = np.searchsorted(starts, opens, side="right") - 1
                runs = _runs_of_texts(_codes(data, opens, closes), text, min_length)
                depth = np.zeros(len(opens) + 1, np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                last = text[kept] != np.append(text[kept][1:], -1)
                edges = np.zeros(len(data) + 1, np.int8)
                edges[opens[kept]] += 1
                edges[closes[kept] + ~last] -= 1  # with the white space before the next kept word
                held = np.cumsum(edges[:-1], dtype=np.int8) > 0
                spaced = data.copy()
                spaced[closes[kept[~last]]] = 0x20
                sizes = np.concatenate([[0], np.cumsum(held)])[starts]
                first_word = np.searchsorted(text, np.arange(to - at))
                owner = text[runs[:, 0]]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(to - at + 1)), pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array(runs[:, 0] - first_word[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                        names=["start", "length", "period"],
                    ),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[at:to], lists, text_array(spaced[held], sizes)], names=["id", "runs", "collapsed"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(collapsed, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)
