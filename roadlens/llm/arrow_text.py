"""Helpers for functions that read text columns as Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """A text column with NULL as empty."""
    return pc.fill_null(batch.column(column), "")


def byte_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, or of one longer row."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield at, to
        at = to


def split_at_spaces(text: str, size: int) -> list[str]:
    """Pieces of about ``size`` characters, cut before single spaces between words.

    The cut space starts the next piece. A stretch without such a space stays whole.
    """
    pieces, at = [], 0
    while len(text) - at > size:
        cut = text.find(" ", at + size)
        while 0 < cut < len(text) - 1 and not (text[cut - 1].isalnum() and text[cut + 1].isalnum()):
            cut = text.find(" ", cut + 1)
        if not 0 < cut < len(text) - 1:
            break
        pieces.append(text[at:cut])
        at = cut
    pieces.append(text[at:])
    return pieces


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (with the end of the last)."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def text_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The texts that :func:`flat_bytes` takes apart, as an Arrow column."""
    return pa.Array.from_buffers(
        pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are spaces, tabs or line breaks (0x20 and 0x09 to 0x0D)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end. A word never goes over the end of a text."""
    inside = ~is_white_space(data)
    first = np.append(True, ~inside[:-1]) if len(data) else inside
    first[starts[:-1][starts[:-1] < len(data)]] = True
    opens = np.flatnonzero(inside & first)
    closes = np.flatnonzero(inside & np.append(first[1:] | ~inside[1:], True)) + 1 if len(data) else opens
    return opens, closes
