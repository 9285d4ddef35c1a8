"""Uniform random shards of exactly equal size, by a hypergeometric communication matrix.

How many rows of each block go to each shard is drawn first, from the exact
distribution that a uniform shuffle of all rows would give. Then each block
permutes its rows and deals them out by those counts, and each shard permutes
what it received. No task ever holds more than one block or one slice of a shard.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.numbering import number_within


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls taken without replacement are good.

    Inverts the distribution outwards from its mode with the ratios of
    neighbouring probabilities, so it needs no factorials and holds for any size.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    weights = {mode: 1.0}
    k, w = mode, 1.0
    while k < high and w > 1e-18:
        w *= (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))
        k += 1
        weights[k] = w
    k, w = mode, 1.0
    while k > low and w > 1e-18:
        w *= k * (bad - draws + k) / ((good - k + 1) * (draws - k + 1))
        k -= 1
        weights[k] = w
    at = rng.random() * sum(weights.values())
    for k, w in weights.items():
        at -= w
        if at <= 0:
            return k
    return mode


def communication_matrix(blocks: dict[int, int], shards: int, seed: int) -> dict[int, list[int]]:
    """For each block, after how many of its permuted rows each shard's part ends.

    Column sums are the exact shard sizes, at most one apart.
    """
    rng, total = random.Random(seed), sum(blocks.values())
    room = [total // shards + (j < total % shards) for j in range(shards)]
    ends = {}
    for block, rows in sorted(blocks.items()):
        left, others, at, ends[block] = rows, sum(room), 0, []
        for j in range(shards):
            others -= room[j]
            n = hypergeometric(rng, room[j], others, left)
            room[j] -= n
            left -= n
            at += n
            ends[block].append(at)
    return ends


def shuffle_into_shards(
    rows: DataFrame, shards: int, id_col: str = "doc_id", seed: int = 17
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    Every assignment with shard sizes at most one apart is equally likely. The
    same ids and seed always give the same shards, so a task that runs again
    changes nothing. Rows that repeat an id, or have none, are ordered by their
    other columns; fully equal rows may swap places. An empty table gives none.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c, kind in rows.dtypes if not kind.startswith(("map", "variant"))]
    draw = lambda k: F.xxhash64(F.lit(seed * 8 + k), *(F.col(f"`{c}`") for c in others))
    keyed = rows.withColumns({"_block": F.pmod(draw(0), F.lit(parts)), "_first": draw(1)})
    sizes = {r["_block"]: r["count"] for r in keyed.groupBy("_block").count().collect()}
    ends = communication_matrix(sizes, shards, seed)
    plan = (
        spark.range(1)
        .select(F.explode(F.from_json(F.lit(json.dumps(ends)), "map<string,array<bigint>>")).alias("_key", "_ends"))
        .select(F.col("_key").cast("bigint").alias("_block"), "_ends")
    )
    dealt = (
        keyed.withColumn("_rank", F.row_number().over(Window.partitionBy("_block").orderBy("_first", id_col)))
        .join(F.broadcast(plan), "_block")  # one row per block: shuffle partitions x shards numbers
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
        .withColumns({"_second": draw(2), "_slicing": draw(3)})
    )
    # Each shard permutes what it received: random slices in turn, each in random order.
    placed = number_within(dealt, "shard", [F.col("_second"), F.col(id_col)], F.col("_slicing"), "slot")
    return placed.select(*(F.col(f"`{c}`") for c in rows.columns), "shard", "slot")
