"""Gapless numbers within groups of any size, without giving a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, order: list[Column], slicing: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: their number from 0 within ``group``.

    A group is cut into slices by the hash ``slicing``, one per shuffle
    partition. Each slice is ordered and numbered on its own, after the slices
    before it. The order must be total among unequal rows for stable numbers.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.withColumn("_slice", F.pmod(slicing, F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(group, "_slice").count()
        .withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count")
    )
    return (
        sliced.withColumn("_at", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)) - 1)
        .join(starts, [group, "_slice"])
        .withColumn(name, (F.col("_start") + F.col("_at")).cast("long"))
        .select(*(F.col(f"`{c}`") for c in rows.columns), name)
    )
