"""Chat transcripts for training, from logs that hold growing snapshots of one conversation.

A chat service often logs a conversation again after every reply. Hashes of all
turn prefixes find the logged conversations that only begin a longer one; those
are dropped, and what remains is rendered with role markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 1024
START, END = "<|im_start|>", "<|im_end|>"


def _fingerprint(seed: int) -> Column:
    """A hash of one turn at its place; sums of them stand for sequences of turns."""
    return F.xxhash64(F.lit(seed), "part", "place", "role", "text").cast("decimal(20,0)")


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with their place inside parts of at most ``TURNS_PER_PART`` turn numbers."""
    order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    return (
        turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), "role", "text")
        .distinct()
        .withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / TURNS_PER_PART))
        .withColumn("place", F.row_number().over(order))
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are no prefix of a longer one: ``conv_id``, ``n_turns``, ``n_copies``.

    ``turns`` has conv_id, turn, role and text. Of conversations with the same
    turns the smallest conv_id stays and ``n_copies`` counts them. A repeated
    turn row counts once, NULL turn numbers come first, and NULL roles and texts
    equal only NULL. Rows without a conv_id form one conversation.
    """
    return _maximal(_placed(turns))


def _maximal(placed: DataFrame) -> DataFrame:
    hashed = placed.select("conv_id", "part", "place", _fingerprint(1).alias("a"), _fingerprint(2).alias("b"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    none = F.lit(0)
    totals = (
        hashed.groupBy("conv_id", "part")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.count(F.lit(1)).alias("n"))
        .select(
            F.col("conv_id").alias("_conv"), F.col("part").alias("_part"),
            F.coalesce(F.sum("a").over(earlier), none).alias("_a"),
            F.coalesce(F.sum("b").over(earlier), none).alias("_b"),
            F.coalesce(F.sum("n").over(earlier), none).alias("_n"),
            F.sum("n").over(whole).alias("n_turns"),
        )
    )
    prefixes = (
        hashed.withColumns({"a": F.sum("a").over(so_far), "b": F.sum("b").over(so_far)})
        .join(totals, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")))
        .select(
            "conv_id", "n_turns", (F.col("_n") + F.col("place")).alias("n"),
            (F.col("_a") + F.col("a")).cast("string").alias("a"), (F.col("_b") + F.col("b")).cast("string").alias("b"),
        )
    )
    begun = prefixes.filter("n < n_turns").select("n", "a", "b").distinct()
    return (
        prefixes.filter("n = n_turns")
        .groupBy("n", "a", "b")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
        .join(begun, ["n", "a", "b"], "left_anti")
        .select("conv_id", F.col("n").alias("n_turns"), "n_copies")
    )


def format_chats(turns: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Each maximal conversation as one training text.

    Returns ``conv_id``, ``n_turns`` and ``n_copies`` of the conversation, and
    ``text``. A marker that a speaker typed, in a text or in a role, is broken by
    a space after its first character, so it cannot end or begin a turn. Line
    breaks in roles become spaces. A missing role becomes ``unknown`` and a
    missing text is empty. Long conversations are joined part by part.
    """
    placed = _placed(turns)

    def safe(column: Column) -> Column:
        for marker in (start, end):
            column = F.replace(column, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return column

    role = F.translate(safe(F.coalesce("role", F.lit("unknown"))), "\r\n", "  ")
    line = F.concat(F.lit(start), role, F.lit("\n"), safe(F.coalesce("text", F.lit(""))), F.lit(end + "\n"))
    kept = _maximal(placed).select(F.col("conv_id").alias("_conv"), "n_turns", "n_copies")
    joined = lambda order, text: F.array_join(F.sort_array(F.collect_list(F.struct(order, text)))[text], "")
    return (
        placed.join(kept, F.col("conv_id").eqNullSafe(F.col("_conv")))
        .withColumn("line", line)
        .groupBy("conv_id", "part", "n_turns", "n_copies")
        .agg(joined("place", "line").alias("text"))
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(joined("part", "text").alias("text"))
    )
