"""Token counts of whole texts, encoded in batches that return lengths only."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrow_text import byte_slices, split_at_spaces, texts_of

PIECE_CHARS = 1 << 16


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``model_file`` is a sentencepiece BPE model that starts pieces, and only
    starts them, with the mark for a space and puts one before every text. A
    space between two words is then always a token boundary: long texts are cut
    there, the next part goes without its space, and counts add up exactly.
    NULL and empty texts have no tokens. Nothing is truncated.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            texts, counts = texts_of(batch, "text"), []
            for start, end in byte_slices(texts):
                parts, owners = [], []
                for row, text in enumerate(texts[start:end].to_pylist()):
                    for k, part in enumerate(split_at_spaces(text, PIECE_CHARS)):
                        parts.append(part[1:] if k else part)
                        owners.append(row)
                sums = [0] * (end - start)
                for row, ids in zip(owners, model.encode(parts, num_threads=1)):
                    sums[row] += len(ids)
                counts += sums
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(counts, pa.int64())],
                names=["id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"id {kind}, n_bytes bigint, n_tokens bigint").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
