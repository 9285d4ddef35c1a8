"""Tables kept in buckets of a key, for jobs that group and join whole rows by it more than once."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def discard(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that this run has made, wherever it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def bucketed(rows: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """``rows`` written to the new ``folder`` in buckets of ``keys``, and read again.

    Every task writes its own rows to all buckets, so none are shuffled. Groups,
    windows and joins by the keys then find the rows in place. Compressed by
    column, the files take a small part of what a shuffle of the rows takes.
    """
    spark = rows.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.write.format("parquet").option("compression", "zstd").option("path", folder)
    writer.bucketBy(parts, *keys).saveAsTable(name)
    table = spark.table(name)
    table.schema  # resolved here, so the catalog entry can go while the files stay
    spark.sql(f"DROP TABLE {name}")
    return table
