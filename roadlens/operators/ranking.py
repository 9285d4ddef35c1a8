"""Top-k lists, rank slices and the best row of each group.

Ties are broken by a label so a ranked answer never depends on row order:
measure descending with NULL last, then label ascending with NULL last. String
labels compare by code point, case-sensitively.

Scale: all of these run after an aggregation, over one row per group.
``top_k`` and ``rank_slice`` plan as a single top-k (each task keeps its best
``k`` rows, so no global sort happens); ``top_per_group`` shuffles the grouped
rows once on the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ranking_order(measure, label) -> list[Column]:
    """Measure descending, then label ascending, NULL last in both."""
    return [_c(measure).desc_nulls_last(), _c(label).asc_nulls_last()]


def top_k(df: DataFrame, k: int, measure: str, label: str) -> DataFrame:
    """The ``k`` rows with the highest ``measure``; fewer if fewer rows exist.

    Ties at the cut are settled by ``label``, not extended.
    """
    return df.orderBy(*ranking_order(measure, label)).limit(k)


def rank_slice(df: DataFrame, first: int, last: int, measure: str, label: str) -> DataFrame:
    """Rows at 1-based positions ``first`` to ``last`` of the ranking."""
    if first < 1 or last < first:
        raise ValueError(f"need 1 <= first <= last, got first={first}, last={last}")
    return df.orderBy(*ranking_order(measure, label)).offset(first - 1).limit(last - first + 1)


def with_position(df: DataFrame, measure: str, label: str, name: str = "position") -> DataFrame:
    """Adds a 1-based, gap-free position in the ranking of all rows.

    Meant for the small per-group results the analyses rank (one row per
    make or state); a global window gathers them into one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*ranking_order(measure, label))))


def top_per_group(
    df: DataFrame, group: Sequence[str], measure: str, label: str
) -> DataFrame:
    """The highest-``measure`` row of each group, ties by ``label``."""
    window = Window.partitionBy(*group).orderBy(*ranking_order(measure, label))
    return df.withColumn("__pos", F.row_number().over(window)).where("__pos = 1").drop("__pos")
