"""Existence tests between tables: keep rows that do, or do not, have a partner.

Every test returns the rows of the left side with its columns in their order.

The analyses only ever ask whether a partner exists, so they are written as
semi and anti joins. That never multiplies rows, whatever the other side holds
for a key, and lets Spark drop repeated keys on the other side early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a computed list is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def keys_of(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct key tuples of ``df`` (combined map-side before the shuffle)."""
    return df.select(*keys).distinct()


def matching(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``other``; NULL keys never match.

    For unit and person keys, which spread evenly. Keys repeated in ``other``
    are combined first, so a large group of copies never meets in one task.
    """
    return df.join(keys_of(other, keys), list(keys), "left_semi").select(*df.columns)


def not_matching(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` do not occur in ``other``."""
    return df.join(other.select(*keys), list(keys), "left_anti").select(*df.columns)


def matching_distinct(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Same rows as :func:`matching`, kept one row per key at the join.

    Written as an inner join against ``other``'s distinct keys, which gives
    the semi join's answer. The optimizer moves semi and anti joins beneath
    an aggregate on their keys, so a de-duplicated side would reach the join
    with all its raw rows again; on the crash id alone that hands a crash
    holding millions of rows to one join task. Inner and outer joins are not
    moved, so the de-duplication on both sides stays below the join.
    """
    return df.join(keys_of(other, keys), list(keys), "inner").select(*df.columns)


def not_matching_distinct(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Same rows as :func:`not_matching`, kept one row per key at the join.

    A left join against ``other``'s distinct keys, keeping rows without a
    partner (a NULL key never has one); see :func:`matching_distinct`.
    """
    flag = "__has_partner"
    partners = keys_of(other, keys).withColumn(flag, F.lit(True))
    return df.join(partners, list(keys), "left").where(F.col(flag).isNull()).select(*df.columns)


def matching_top_values(
    df: DataFrame, top: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``top``, a list of at most ``max_rows``.

    ``top`` comes from a top-k, so ``max_rows`` (its k) bounds its size
    whatever the input size. Under :data:`BROADCAST_ROW_LIMIT` the list is
    broadcast, leaving the large side where it is; above it, both sides are
    shuffled as usual. A NULL in the list holds its place but matches nothing.
    """
    values = top.select(column)
    if max_rows <= BROADCAST_ROW_LIMIT:
        values = F.broadcast(values)
    return df.join(values, [column], "left_semi").select(*df.columns)
