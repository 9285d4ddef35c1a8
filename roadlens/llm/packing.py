"""Packing of documents into token sequences of one length, with almost no padding.

Best fit, in bulk: documents and the gaps of open sequences are kept sorted by
length. A sweep takes the longest documents left, finds the smallest gaps that
hold them, resolves conflicts by rank (the k-th document takes the k-th of
those gaps), updates the gaps and repeats. Documents of one length are
interchangeable, so the sweeps run over counts per length, a few thousand
numbers for any corpus, and Spark gives each document its place by its rank.
"""

from __future__ import annotations

import bisect
import re
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrow_text import byte_slices, flat_bytes, is_white_space, text_array, texts_of, word_spans
from roadlens.llm.numbering import number_within

CACHED_WORDS = 400_000
SLICE_BYTES = 1 << 22  # of text looked up together: the more, the fewer words are looked up again

_LETTER = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])
# Letters that are one character in every composed text and have one lower case; then, maybe, ASCII that is no letter.
_LATIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-@\\[-`{-~][!-~]*)?")
# The characters by which byte-level models call the bytes that can't be printed.
_BYTE_NAMES = {127 + k: 289 + k for k in range(34)} | {173: 323}


class WordEncoder(dict):
    """Token ids, as little-endian 32-bit bytes, of words as UTF-8 bytes.

    For byte-level tokenizers that compose characters, drop white space and
    case, and always cut between letters and other characters, but for letters
    after an apostrophe. Words are encoded once and kept, up to ``CACHED_WORDS``
    of them.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        text = word.decode()
        latin = _LATIN.fullmatch(text)
        if latin and latin[2]:
            found = self[latin[1].encode()] + self[latin[2].encode()]
        elif latin:
            # There is nothing to compose or to cut, so the tokenizer's model can have the word as it is.
            named = text.lower()
            if not named.isascii():
                named = named.encode().decode("latin-1").translate(_BYTE_NAMES)
            found = np.array([t.id for t in self.model.tokenize(named)], "<u4").tobytes()
        else:
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found

    def _parted(self, data: np.ndarray, opens: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, ...]:
        """``data`` and its words with ASCII letters in lower case and apart from other ASCII characters.

        Fewer of them differ then. A letter before a character beyond ASCII, which
        may combine with it, stays as it is, and so do texts with added tokens.
        """
        lower = data.tobytes().lower()
        if len(data) < 2 or any(token in lower for token in self.added):
            return data, opens, closes
        ascii_next = np.append(data[1:] < 0x80, True)
        letter = _LETTER[data]
        cut = (letter[1:] != letter[:-1]) & (data[:-1] < 0x80) & ascii_next[:-1] & (data[:-1] != ord("'"))
        inside = ~is_white_space(data)
        cut &= inside[1:] & inside[:-1]
        first, last = np.append(False, cut), np.append(cut, False)
        first[opens], last[closes - 1] = True, True
        return np.where(ascii_next, np.frombuffer(lower, np.uint8), data), np.flatnonzero(first), np.flatnonzero(last) + 1

    def encode(self, texts: pa.Array) -> tuple[memoryview, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids start and end, in bytes.

        Each different word of the texts is looked up once.
        """
        data, starts = flat_bytes(texts)
        data, opens, closes = self._parted(data, *word_spans(data, starts))
        letters = data[~is_white_space(data)]
        words = text_array(letters, np.concatenate([[0], np.cumsum(closes - opens)])).cast(pa.binary())
        coded = words.dictionary_encode()
        found = [self[w] for w in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        first = np.cumsum(sizes) - sizes
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(first[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])]
        return memoryview(ids).cast("B"), 4 * ends[np.searchsorted(opens, starts)]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, each ended by ``end_id``.

    Returns ``id_col``, ``piece``, ``start``, ``length`` and ``ids_crc32``. Only
    documents longer than ``capacity`` are cut. NULL counts as the empty text,
    whose only token is the end. The tokenizer must drop white space.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            texts = texts_of(batch, "text")
            for first, to in byte_slices(texts, SLICE_BYTES):
                ids, edges = encoder.encode(texts[first:to])
                rows = []
                for row, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist()), first):
                    for k, at in enumerate(range(a, b + 1, 4 * capacity)):
                        last = at + 4 * capacity > b
                        cut = ids[at : min(b, at + 4 * capacity)]
                        rows.append((row, k, (at - a) // 4, len(cut) // 4 + last, zlib.crc32(end, zlib.crc32(cut)) if last else zlib.crc32(cut)))
                row, *values = (np.array(c, np.int64) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), pa.array(values[0], pa.int32()), *map(pa.array, values[1:])],
                    names=["id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        pieces, f"id {kind}, piece int, start long, length long, ids_crc32 long"
    ).withColumnRenamed("id", id_col)


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(file: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that they share what it has seen."""
    if file not in _ENCODERS:
        _ENCODERS[file] = WordEncoder(file)
    return _ENCODERS[file]


@dataclass(frozen=True)
class Placement:
    """Items ``first`` to ``first + count - 1`` of a length go to as many sequences, one each."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Places for ``counts[length]`` items of each length in sequences of ``capacity``."""
    gaps: dict[int, deque[tuple[int, int]]] = defaultdict(deque)  # gap: runs of (first sequence, count)
    sizes: list[int] = []  # gaps in use, ascending
    placed, opened = [], 0

    def add(gap: int, first: int, count: int) -> None:
        if gap and not gaps[gap]:
            bisect.insort(sizes, gap)
        if gap:
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            k = bisect.bisect_left(sizes, length)
            if k == len(sizes):
                fresh = -(-(total - done) // (capacity // length))
                add(capacity, opened, fresh)
                opened += fresh
                continue
            gap = sizes[k]
            first, count = gaps[gap].popleft()
            if not gaps[gap]:
                sizes.pop(k)
            taken = min(count, total - done)
            if taken < count:
                add(gap, first + taken, count - taken)
            placed.append(Placement(length, done, taken, first, capacity - gap))
            add(gap - length, first, taken)
            done += taken
    return placed


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences without gaps.

    ``pieces`` has a ``length`` from 1 to ``capacity``; ``order`` names columns
    that tell rows apart. Fully equal rows may swap places. No piece, no sequence.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed = [(p.length, p.first, p.first + p.count, p.sequence - p.first, p.offset) for p in best_fit(counts, capacity)]
    names = ["_length", "_from", "_to", "_shift", "offset"]
    # As an Arrow table, which Spark reads without starting more Python workers on the executors.
    plan = pieces.sparkSession.createDataFrame(
        pa.table({name: pa.array([row[k] for row in placed], pa.int64()) for k, name in enumerate(names)})
    )
    keys = [F.col(c) for c in order]
    ranked = number_within(pieces, "length", keys, F.xxhash64(*keys), "_rank")
    fits = (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_from"), F.col("_to") - 1)
    # The plan's rows depend on the lengths in use, not on how many documents have them.
    return ranked.join(F.broadcast(plan), fits).select(
        *pieces.columns, (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every piece of every document with its place: see :func:`token_pieces` and :func:`pack`."""
    pieces = token_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col).checkpoint()
    return pack(pieces, capacity, [id_col, "piece", "start", "ids_crc32"])
