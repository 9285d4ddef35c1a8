"""Streams of crash records arriving as files in a folder.

Streams need their schema declared up front; every column of the exports is
a string, so the declared schema is the export layout with string types.
Progress (which files were read) lives in each query's checkpoint, so a
restarted query neither skips nor re-reads a file.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from roadlens.schema import EXPORT_COLUMNS
from roadlens.sources.catalog import check_format

# State that outgrows an executor's memory; each trigger saves only what it changed.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def table_schema(table: str) -> StructType:
    """The declared stream schema of a crash table: its export columns as strings."""
    return text_schema(EXPORT_COLUMNS[table])


def read_stream(
    spark: SparkSession,
    table: str,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files arriving under ``path``."""
    check_format(fmt)
    reader = spark.readStream.schema(table_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.options(header="true", quote='"', escape='"', enforceSchema="false").csv(path)
    return reader.parquet(path)


def start(writer, trigger: dict | None):
    """Starts ``writer`` with a trigger such as ``{"availableNow": True}``.

    The default runs until all files present at start are processed.
    """
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


@contextmanager
def state_partitions(spark: SparkSession, partitions: int):
    """Queries started inside keep their state on disk, in ``partitions`` partitions.

    A stateful query fixes its partition count when it first starts (it is
    kept in the checkpoint after that), taking it from the session's shuffle
    setting. This sets that setting, and the RocksDB state store, only while
    queries start, then restores them, so batch jobs sharing the session are
    unaffected.
    """
    wanted = {"spark.sql.shuffle.partitions": str(partitions), **DISK_STATE}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
