"""Reading the crash exports: where each table lives and how it is stored.

A :class:`TableSource` names one table's location and format. Text exports are
read with every column as a string, by header name, with no type inference,
so ids and ZIP codes keep their leading zeros and the four spellings of
missing data stay apart: an empty field is NULL, while ``NA``, ``UNKNOWN`` and
blanks stay text. Parquet copies are cast to strings on the required columns
so both formats give the same answers.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.schema import CHARGES, DAMAGES, PERSONS, REQUIRED_COLUMNS, TABLES, UNITS, check_required

FORMATS = ("csv", "parquet")


class UnsupportedFormatError(ValueError):
    def __init__(self, fmt: str):
        super().__init__(f"unsupported format {fmt!r}: only csv and parquet are supported")


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise UnsupportedFormatError(fmt)
    return fmt


@dataclass(frozen=True)
class TableSource:
    """Location and format of one crash table.

    ``path`` may be a file, a folder of part files, a glob or a list of files. Text options:
    ``header`` and ``sep``; quotes inside quoted fields are doubled, as in
    RFC 4180 exports.
    """

    path: str | list[str]
    format: str = "csv"
    header: bool = True
    sep: str = ","
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        check_format(self.format)


def read_csv(spark: SparkSession, source: TableSource) -> DataFrame:
    """Headed text as all-string columns named by the header, values kept exactly."""
    reader = spark.read.options(
        header=str(source.header).lower(),
        sep=source.sep,
        inferSchema="false",
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        enforceSchema="false",
    )
    if source.options:
        reader = reader.options(**source.options)
    return reader.csv(source.path)


def read_parquet(spark: SparkSession, source: TableSource) -> DataFrame:
    return spark.read.format("parquet").options(**source.options).load(source.path)


def read_result(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Reads what the sinks wrote. Their text files are small, so values may hold line breaks."""
    if check_format(fmt) == "parquet":
        return read_parquet(spark, TableSource(path, fmt))
    return read_csv(spark, TableSource(path, fmt, options={"multiLine": "true"}))


def as_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Casts ``columns`` to string, leaving every other column as it is."""
    wanted = set(columns)
    return df.select(
        *[
            F.col(f"`{f.name}`").cast("string").alias(f.name)
            if f.name in wanted and f.dataType.simpleString() != "string"
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, table: str, source: TableSource) -> DataFrame:
    """Reads ``table`` from ``source`` and checks its required columns.

    Fails naming the first table and columns that are missing. Required
    columns of a Parquet source are given as strings.
    """
    if source.format == "csv":
        df = read_csv(spark, source)
    elif source.format == "parquet":
        df = read_parquet(spark, source)
    else:
        raise UnsupportedFormatError(source.format)
    required = REQUIRED_COLUMNS.get(table, [])
    if table in REQUIRED_COLUMNS:
        check_required(table, df.columns)
    return as_strings(df, required) if source.format == "parquet" else df


def folder_sources(folder: str, fmt: str = "parquet", **kw) -> dict[str, TableSource]:
    """Sources for the four tables stored as ``<folder>/<table>.<fmt>``."""
    check_format(fmt)
    return {t: TableSource(posixpath.join(folder, f"{t}.{fmt}"), fmt, **kw) for t in TABLES}


@dataclass
class CrashTables:
    """The four crash tables as DataFrames, each with its required columns."""

    units: DataFrame
    persons: DataFrame
    charges: DataFrame
    damages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, sources: dict[str, TableSource]) -> "CrashTables":
        frames = {t: read_table(spark, t, sources[t]) for t in TABLES}
        return cls(frames[UNITS], frames[PERSONS], frames[CHARGES], frames[DAMAGES])

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "CrashTables":
        return cls.read(spark, folder_sources(folder, fmt))

    def by_name(self) -> dict[str, DataFrame]:
        return {UNITS: self.units, PERSONS: self.persons, CHARGES: self.charges, DAMAGES: self.damages}

    def pruned(self) -> "CrashTables":
        """The tables cut to the columns the analyses read."""
        return CrashTables(
            *[df.select(*REQUIRED_COLUMNS[t]) for t, df in self.by_name().items()]
        )

    def persist(self, level=None) -> "CrashTables":
        from pyspark import StorageLevel

        level = level or StorageLevel.MEMORY_AND_DISK
        for df in self.by_name().values():
            df.persist(level)
        return self

    def unpersist(self) -> None:
        for df in self.by_name().values():
            df.unpersist()


def load_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One crash table stored as ``<folder>/<table>.<fmt>``, checked."""
    return read_table(spark, table, folder_sources(folder, fmt)[table])
