"""Keeping one row per key by a fixed, order-independent rule.

The exports repeat keys, sometimes with different values. Picking "any" row
would make answers depend on file order and partitioning, so every de-dup here
names the columns that decide which row wins. Each column sorts ascending with
NULL last, which is also what ``min`` does for a single column.

Scale: one hash shuffle on the key, with rows combined on the map side first:
``min`` and ``distinct`` aggregate partially, and the window keeps only the
best row per key in each map task (Spark's partial per-group limit) before the
shuffle. On nearly unique keys that combining saves little, but it is what
keeps a key, or a group of identical copies, holding a large share of all rows
from reaching a single task: its rows collapse to one per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank_in_key"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of all ``columns`` as text, NULL and empty text told apart.

    Rows are equal if their digests are. Counting by these 32 bytes takes a
    fraction of the memory and of the shuffle that whole rows take.
    """
    parts = []
    for name in columns:
        text = F.col(f"`{name}`").cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def ascending_nulls_last(columns: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the first when ordered by ``order``, ascending, NULL last.

    Rows that tie on every ``order`` column are interchangeable only if they
    agree on the other columns too, so project to ``keys`` plus ``order``
    first unless ``order`` covers every column.
    """
    window = Window.partitionBy(*keys).orderBy(*ascending_nulls_last(order))
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def first_per_key_all_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the first comparing every column in table order.

    The choice does not depend on row order or on how the input is split:
    the winning row is fully determined by the values.
    """
    return first_per_key(df, keys, [c for c in df.columns])


def smallest_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys`` plus the smallest ``value`` among the key's rows (NULL only if all are).

    This is :func:`first_per_key` ordered by one column and projected to it,
    written as a ``min`` so rows combine before the shuffle.
    """
    return df.groupBy(*keys).agg(F.min(value).alias(value))
