"""Exact de-duplication by sorting contents, so that equal texts become neighbours.

Texts are compared after replacing each run of ASCII white space by one space.
Sampled splitters range-partition the normalised texts, an external sort puts
equal ones next to each other, and neighbours are compared in full. Only a group
of copies too large for one task is spread over several; the few runs that it
leaves are merged by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE_RUN = "[\\x20\\x09-\\x0D]+"
BEGINNING = 24  # characters of a text in its sort key; a hash of the whole text tells like beginnings apart
PIECES = 4  # a group of copies larger than one such part of a task's share of all bytes is spread
ROW_BYTES = 64  # what a row counts beside its text, so that empty texts weigh something


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " ")


def digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def sorted_by_content(rows: DataFrame) -> DataFrame:
    """``rows`` of ``id`` and ``content``, range-partitioned so that equal contents share a task.

    Adds the sort key (``begin``, ``hash``, ``salt``) and ``spread``: whether the
    content's copies fill more than a part of one task. Those get several salts,
    each of about that part. There can't be more such contents than parts, which
    bounds what is broadcast.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.withColumn("hash", F.xxhash64("content"))
    size = F.sum(F.octet_length("content").cast("long") + ROW_BYTES)
    sizes = keyed.groupBy("hash").agg(size.alias("bytes")).checkpoint()
    part = (sizes.agg(F.sum("bytes")).first()[0] or 0) / (PIECES * tasks)
    large = sizes.filter(F.col("bytes") > part).select("hash", F.ceil(F.col("bytes") / (part or 1)).alias("salts"))
    salt = F.pmod(F.xxhash64("id"), F.coalesce("salts", F.lit(1)))
    return (
        keyed.join(F.broadcast(large), "hash", "left")
        .select(
            "id", "content", F.substring("content", 1, BEGINNING).alias("begin"), "hash",
            salt.alias("salt"), F.col("salts").isNotNull().alias("spread"),
        )
        .repartitionByRange(tasks, "begin", "hash", "salt")
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Returns ``id_col``, ``keep_id`` (smallest id of the group), ``group_size``
    (rows), ``kept`` and ``text_sha256`` (of the normalised text). NULL and
    empty texts are equal to each other. A row without an id gives way to any
    row that has one. Rows that repeat an id within a group are all marked as
    the group's id is; :func:`drop_exact_copies` leaves one of them.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("content"))
    # The range partitioning already clusters the window's keys: contents move and sort once,
    # and a run of equal neighbours ends where the next whole text differs.
    run = Window.partitionBy("begin", "hash", "salt", "content")
    marked = (
        sorted_by_content(rows)
        .withColumn("run_id", F.min("id").over(run))
        .withColumn("run_size", F.count(F.lit(1)).over(run))
        .withColumn("first", F.row_number().over(run.orderBy(F.col("id").asc_nulls_last())) == 1)
        .select("id", "spread", "run_id", "run_size", "first", digest(F.col("content")).alias("sha"))
        .checkpoint()
    )
    merged = (
        marked.filter("spread and first")
        .groupBy("sha")
        .agg(F.min("run_id").alias("group_id"), F.sum("run_size").alias("rows"))
    )
    return (
        marked.join(F.broadcast(merged), "sha", "left")
        .withColumn("keep_id", F.coalesce("group_id", "run_id"))
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            F.coalesce("rows", "run_size").alias("group_size"),
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("sha").alias("text_sha256"),
        )
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, without later copies of a text.

    Of rows that share both id and text, one stays.
    """
    dropped = (
        exact_copies(docs, id_col, text_col)
        .filter(~F.col("kept"))
        .select(F.col(id_col).alias("_dropped_id"), F.col("text_sha256").alias("_dropped_sha"))
        .distinct()
    )
    key = F.coalesce(F.col(text_col), F.lit(""))
    left = docs.join(
        dropped,
        F.col(id_col).eqNullSafe(F.col("_dropped_id"))
        & (digest(normalised(F.col(text_col))) == F.col("_dropped_sha")),
        "left_anti",
    )
    content = "_content" + "_" * max(len(c) for c in docs.columns)  # longer than any column of the table
    return left.withColumn(content, F.xxhash64(key)).dropDuplicates([id_col, content]).drop(content)
