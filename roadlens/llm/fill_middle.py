"""Fill-in-the-middle training texts, made and undone by moving bytes in bulk.

A text is cut in a prefix, a middle and a suffix, and its middle goes to the
end, so that a model learns to write what belongs between two given parts. A
whole batch is one run of bytes. The cuts of all its texts go to a difference
array, whose cumulative sum is the distance that each byte moves: one scatter
builds all outputs, and one gather in the other direction restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrow_text import byte_slices, flat_bytes, is_white_space, text_array, texts_of

PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Markers:
    """What stands before each part of an output.

    Each marker starts with a byte that occurs nowhere else in the markers, so
    that none can form across the border between a part and a marker.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        first = self.prefix[:1]
        if not first or any(m[:1] != first or first in m[1:] for m in self.all) or len(set(self.all)) < 3:
            raise ValueError("markers must differ, and share a first character that they hold only there")

    @property
    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def _steps(size: int, at: list[np.ndarray], distance: list[np.ndarray]) -> np.ndarray:
    """For each of ``size`` bytes the distance of the last stretch that starts at or before it.

    ``at[k]`` and ``distance[k]`` hold the k-th stretch of every text; stretches may be empty.
    """
    at, distance = np.stack(at, 1).ravel(), np.stack(distance, 1).ravel()
    changes = np.zeros(size + 1, np.int64)
    np.add.at(changes, at, np.diff(distance, prepend=0))
    return np.cumsum(changes[:size])


def _found(data: np.ndarray, marker: bytes) -> np.ndarray:
    """Where ``marker`` starts in ``data``."""
    hits = np.flatnonzero(data[: max(0, len(data) - len(marker) + 1)] == marker[0])
    for k, byte in enumerate(marker[1:], 1):
        hits = hits[data[hits + k] == byte]
    return hits


def _within(hits: np.ndarray, length: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of every hit, and the hits, without those that run over the end of a text."""
    rows = np.searchsorted(starts, hits, side="right") - 1
    whole = hits + length <= starts[rows + 1]
    return rows[whole], hits[whole]


def token_ends(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens end, and how many tokens lie before each text.

    A token is a word with the white space before it, or white space that ends a text.
    """
    space = is_white_space(data)
    last = np.zeros(len(data), bool)
    last[starts[1:][np.diff(starts) > 0] - 1] = True
    follows = np.append(space[1:], True)
    ends = np.flatnonzero(last | (~space & follows)) + 1
    return ends, np.searchsorted(ends, starts, side="right")


def _move(data: np.ndarray, starts: np.ndarray, cuts: np.ndarray, form: np.ndarray, markers: Markers):
    """Bytes and starts of the outputs; ``cuts`` holds both cuts of every text, as places in ``data``."""
    p, s, m = (np.frombuffer(x.encode(), np.uint8) for x in markers.all)
    moved, suffix_first = form != PLAIN, form == SPM
    extra = len(p) + len(s) + len(m)
    sizes = np.diff(starts)
    out_starts = np.concatenate([[0], np.cumsum(sizes + extra * moved)])
    begin, end, (a, b) = starts[:-1], starts[1:], cuts
    before, between, after = a - begin, b - a, end - b
    to_prefix = np.where(suffix_first, len(s) + after + len(p), len(p))
    to_suffix = np.where(suffix_first, len(s), len(p) + before + len(s))
    to_middle = before + after + extra
    base = out_starts[:-1]
    shift = _steps(
        len(data),
        [begin, a, b],
        [base - begin + moved * to_prefix, base - begin + moved * (to_middle - before),
         base - begin + moved * (to_suffix - before - between)],
    )
    out = np.empty(out_starts[-1], np.uint8)
    out[np.arange(len(data)) + shift] = data
    for marker, place in ((p, to_prefix), (s, to_suffix), (m, to_middle)):
        first = (base + place - len(marker))[moved]
        out[first[:, None] + np.arange(len(marker))] = marker
    return out, out_starts


def _restore(data: np.ndarray, starts: np.ndarray, form: np.ndarray, markers: Markers):
    """Bytes and starts of the original texts, from outputs and their forms alone."""
    moved, suffix_first = form != PLAIN, form == SPM
    begin, end = starts[:-1], starts[1:]
    place = {}
    for marker in markers.all:
        place[marker] = begin.copy()
        rows, hits = _within(_found(data, marker.encode()), len(marker.encode()), starts)
        kept = moved[rows]
        place[marker][rows[kept]] = hits[kept] + len(marker.encode())
    p, s, m = (len(x.encode()) for x in markers.all)
    prefix, suffix, middle = (place[x] for x in markers.all)
    before = np.where(suffix_first, middle - m, suffix - s) - prefix
    after = np.where(suffix_first, prefix - p, middle - m) - suffix
    between = end - middle
    sizes = np.diff(starts) - (p + s + m) * moved
    back = np.concatenate([[0], np.cumsum(sizes)])
    first = back[:-1]
    plain = begin - first
    second, third = np.where(moved, first + before, first), np.where(moved, first + before + between, first)
    shift = _steps(
        back[-1],
        [first, second, third],
        [np.where(moved, prefix - first, plain), np.where(moved, middle - second, plain),
         np.where(moved, suffix - third, plain)],
    )
    return data[np.arange(back[-1]) + shift], back


def fill_in_middle(
    docs: DataFrame, seed: int = 42, moved_percent: int = 50, suffix_first_percent: int = 80,
    markers: Markers = Markers(), id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n`` tokens, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    Cuts fall between tokens: words with the white space before them. Where
    they fall, and which form a text gets, is drawn from a hash of ``seed`` and
    the id, so a repeated run gives the same outputs. ``moved_percent`` of the
    texts move: ``suffix_first_percent`` of them as suffix, prefix, middle
    (``spm``), the others as prefix, suffix, middle (``psm``). All others, and
    every text that is NULL, empty or holds a marker, stay as they are
    (``plain``) and have NULL for the lengths of their parts.

    Repeated rows give repeated rows, and those with a NULL id share their
    draws. Other columns of ``docs`` take no part. A text is never split.
    """

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = texts_of(batch, "text")
            draws = [batch.column(f"h{k}").to_numpy(zero_copy_only=False) for k in range(1, 5)]
            for at, to in byte_slices(whole):
                data, starts = flat_bytes(whole[at:to])
                h1, h2, h3, h4 = (h[at:to] for h in draws)
                ends, first = token_ends(data, starts)
                n = np.diff(first)
                marked = np.zeros(to - at, bool)
                for marker in markers.all:
                    marked[_within(_found(data, marker.encode()), len(marker.encode()), starts)[0]] = True
                plain = marked | (n == 0) | (h3 % 100 >= moved_percent)
                form = np.where(plain, PLAIN, np.where(h4 % 100 < suffix_first_percent, SPM, PSM))
                places = np.concatenate([[0], ends])
                cuts = np.sort([h1 % (n + 1), h2 % (n + 1)], axis=0)
                cuts = np.where(cuts == 0, starts[:-1], places[first[:-1] + cuts])
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                out, out_starts = _move(data, starts, cuts, form, markers)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[at:to], pa.array(n, pa.int64()), pa.array(form, pa.string()),
                        pa.array(chars[cuts[0]] - chars[starts[:-1]], pa.int64(), mask=plain),
                        pa.array(chars[cuts[1]] - chars[cuts[0]], pa.int64(), mask=plain),
                        text_array(out, out_starts),
                    ],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", "text", *(F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4))
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        moved, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    ).withColumnRenamed("id", id_col)


def restore_texts(outputs: DataFrame, markers: Markers = Markers()) -> DataFrame:
    """``outputs`` with ``restored``: the exact text behind each ``output`` of :func:`fill_in_middle`.

    Only ``output`` and ``form`` are read; all other columns are kept. NULL
    outputs count as empty. ``restored`` replaces a column of that name.
    """

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch, "output")
            forms = batch.column("form").to_numpy(zero_copy_only=False).astype(str)
            for at, to in byte_slices(texts):
                data, starts = _restore(*flat_bytes(texts[at:to]), forms[at:to], markers)
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*part.columns, text_array(data, starts)], [*part.schema.names, "restored"])

    rows = outputs.drop("restored")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(restored, f"{fields}, restored string")
