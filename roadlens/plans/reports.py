"""Report jobs: run the ten analyses and write each answer to its own folder.

:func:`report_batch` is the whole report over shared inputs: it checks
everything it can before the first write, reads each table once (pruned to
the columns the analyses use and kept for the run), writes every result, and
returns each analysis's headline row count.

Completion is recorded in small marker tables, one per destination, under a
state folder (the session's shared ``spark.checkpoint.dir`` by default; see
:class:`MarkerStore`). A marker is voided before its destination is touched and
written only after it is complete. It holds fingerprints of the input files and
of the files written (path, size and modification time, hashed and summed on the
executors), so :func:`report_restart` keeps a destination only if both are
unchanged, and :func:`incremental_report_refresh` notices new export files.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadlens.plans import analyses as _analyses
from roadlens.plans.analyses import REPORT_ANALYSES, run_analysis
from roadlens.session import state_folder
from roadlens.sources import CrashTables, TableSource, check_destination, check_format, overlap, write_result
from roadlens.schema import TABLES

RESULT_SCHEMA = StructType(
    [StructField("analysis", StringType(), False), StructField("rows", LongType(), False)]
)


class ReportConfigError(ValueError):
    """Analysis names, choices or destinations that cannot be run."""


def check_analyses(names) -> list[str]:
    names = list(names)
    unknown = [n for n in names if n not in REPORT_ANALYSES]
    if unknown:
        raise ReportConfigError(f"unknown analysis {', '.join(unknown)}; known: {', '.join(REPORT_ANALYSES)}")
    return names


def choose_analyses(choice: str) -> list[str]:
    """The analyses a report choice selects: ``'1'`` to ``'10'`` or ``'all'``.

    The choice is trimmed; anything else, ``0`` and ``11`` included, is
    rejected before anything is read or written.
    """
    text = (choice or "").strip()
    if text == "all":
        return list(REPORT_ANALYSES)
    if text.isascii() and text.isdigit() and 1 <= int(text) <= len(REPORT_ANALYSES):
        return [REPORT_ANALYSES[int(text) - 1]]
    raise ReportConfigError(f"invalid choice {choice!r}: give a number 1 to {len(REPORT_ANALYSES)} or 'all'")


def check_destinations(destinations: dict[str, str], names, inputs) -> None:
    """Every selected analysis has a safe destination, and none is or holds another's."""
    missing = [n for n in names if n not in destinations]
    if missing:
        raise ReportConfigError(f"no destination for {', '.join(missing)}")
    for i, n in enumerate(names):
        check_destination(destinations[n], inputs)
        for other in names[:i]:
            if overlap(destinations[n], destinations[other]):
                raise ReportConfigError(f"destinations of {n} and {other} overlap: {destinations[n]!r}")


def input_paths(sources: dict[str, TableSource]) -> list[str]:
    return [s.path for s in sources.values()]


# --------------------------------------------------------------------------
# fingerprints and markers


def file_listing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, length, mtime) of every file under ``paths`` (files, folders or globs).

    File contents are not read: the binary-file source skips them when only
    metadata is selected.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "length", F.col("modificationTime").cast("long").alias("mtime"))
    )


def fingerprint(listing: DataFrame) -> str:
    """An order-independent digest of a file listing, computed on the executors."""
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "mtime").cast("decimal(38,0)")).alias("s"),
        F.sum(F.xxhash64(F.lit(7), "path", "length", "mtime").cast("decimal(38,0)")).alias("t"),
    ).first()
    return hashlib.sha256(f"{row['n']}:{row['s']}:{row['t']}".encode()).hexdigest()


@dataclass(frozen=True)
class MarkerStore:
    """Completion markers under ``folder``, one per destination."""

    spark: SparkSession
    folder: str

    def _write(self, destination: str, **values) -> None:
        row = self.spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])
        row.write.mode("overwrite").json(self._path(destination))

    def _path(self, destination: str) -> str:
        return posixpath.join(self.folder, "markers", hashlib.sha256(destination.encode()).hexdigest()[:32])

    def void(self, destination: str) -> None:
        """To be called before ``destination`` is written to."""
        self._write(destination, analysis="")

    def finish(self, analysis: str, destination: str, fmt: str, rows: int, source: str) -> None:
        """Marks a complete result, made from the input with fingerprint ``source``."""
        written = fingerprint(file_listing(self.spark, [destination]))
        self._write(destination, analysis=analysis, format=fmt, rows=rows, source=source, written=written)

    def finished(self, analysis: str, destination: str, fmt: str, source: str) -> int | None:
        """Rows of the result if it is complete, unchanged and of this input, else None."""
        schema = "analysis string, format string, rows long, source string, written string"
        try:
            marker = self.spark.read.schema(schema).json(self._path(destination)).first()
            if marker is None or (marker["analysis"], marker["format"], marker["source"]) != (analysis, fmt, source):
                return None
            written = fingerprint(file_listing(self.spark, [destination]))
        except AnalysisException:  # no marker, or no destination
            return None
        return marker["rows"] if written == marker["written"] else None


def default_state(spark: SparkSession, name: str = "report") -> str:
    return posixpath.join(state_folder(spark), name)


# --------------------------------------------------------------------------
# running analyses


def write_counted(df: DataFrame, dest: str, fmt: str, inputs) -> int:
    """Writes ``df`` like :func:`write_result` and returns the rows written.

    The count is observed while writing, so the result is computed once.
    """
    observed = Observation()
    write_result(df.observe(observed, F.count(F.lit(1)).alias("rows")), dest, fmt, inputs)
    return int(observed.get["rows"])


def _run(
    spark: SparkSession,
    sources: dict[str, TableSource],
    destinations: dict[str, str],
    names: list[str],
    fmt: str,
    state: str | None,
    resume: bool,
) -> DataFrame:
    check_format(fmt)
    names = check_analyses(names)
    inputs = input_paths(sources)
    check_destinations(destinations, names, inputs)
    tables = CrashTables.read(spark, sources)
    markers = MarkerStore(spark, state or default_state(spark))
    listing = file_listing(spark, inputs)
    source = fingerprint(listing)
    shared = tables.pruned().persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        for name in names:
            dest = destinations[name].rstrip("/")
            rows = markers.finished(name, dest, fmt, source) if resume else None
            if rows is None:
                markers.void(dest)
                rows = write_counted(run_analysis(name, shared), dest, fmt, inputs)
                markers.finish(name, dest, fmt, rows, source)
            results.append((name, rows))
    finally:
        shared.unpersist()
    if state and set(names) == set(REPORT_ANALYSES):
        # Recorded only now that every destination is up to date.
        listing.write.mode("overwrite").parquet(_ledger_path(state))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def report_batch(
    spark: SparkSession,
    sources: dict[str, TableSource],
    destinations: dict[str, str],
    fmt: str = "csv",
    state: str | None = None,
    analyses=REPORT_ANALYSES,
) -> DataFrame:
    """Runs the analyses and replaces each destination; returns (analysis, rows).

    Checks names, destinations and input columns before any write; reads
    each input once; writes NULL strings as ``NA``; an empty result still
    leaves a header-only file. Completion markers are kept in ``state``, or in
    the session's state folder, so a stopped run can be restarted.
    """
    return _run(spark, sources, destinations, list(analyses), fmt, state, resume=False)


def report_single(
    spark: SparkSession,
    choice: str,
    sources: dict[str, TableSource],
    destinations: dict[str, str],
    fmt: str = "csv",
    state: str | None = None,
) -> DataFrame:
    """Runs the analysis chosen by number (1 to 10) or all of them."""
    names = choose_analyses(choice)
    return _run(spark, sources, destinations, names, fmt, state, resume=False)


def report_restart(
    spark: SparkSession,
    sources: dict[str, TableSource],
    destinations: dict[str, str],
    state: str | None = None,
    fmt: str = "csv",
    analyses=REPORT_ANALYSES,
) -> DataFrame:
    """Finishes a stopped report run that kept its markers in the same ``state``.

    Destinations that are complete for the same input files are kept; the rest
    are recomputed and replaced. Restarting after a completed run changes nothing.
    """
    return _run(spark, sources, destinations, list(analyses), fmt, state, resume=True)


# --------------------------------------------------------------------------
# incremental refresh


def _ledger_path(state: str) -> str:
    return posixpath.join(state, "processed-files")


def _read_ledger(spark: SparkSession, state: str) -> DataFrame | None:
    try:
        return spark.read.parquet(_ledger_path(state))
    except AnalysisException:
        return None


def unprocessed_files(spark: SparkSession, sources: dict[str, TableSource], state: str) -> DataFrame:
    """Input files (path, length, mtime) not in the ledger of the last complete run."""
    listing = file_listing(spark, input_paths(sources))
    ledger = _read_ledger(spark, state)
    if ledger is None:
        return listing
    return listing.join(ledger, ["path", "length", "mtime"], "left_anti")


def incremental_report_refresh(
    spark: SparkSession,
    sources: dict[str, TableSource],
    destinations: dict[str, str],
    state: str,
    fmt: str = "csv",
) -> DataFrame:
    """Brings every destination up to date after new export files arrive.

    New or changed input files change the input's fingerprint, so that no
    destination counts as finished any more.
    Top-k answers can change members when data is added, so every
    destination is then recomputed over all files, as from scratch. Without
    new files nothing is rewritten. The ledger of processed files is replaced
    only after every write has succeeded.
    """
    return _run(spark, sources, destinations, list(REPORT_ANALYSES), fmt, state, resume=True)


# --------------------------------------------------------------------------
# ingest


INGEST_SCHEMA = StructType(
    [
        StructField("table", StringType(), False),
        StructField("rows", LongType(), False),
        StructField("columns", LongType(), False),
    ]
)


def ingest_crash_tables(
    spark: SparkSession, sources: dict[str, TableSource], destinations: dict[str, str]
) -> DataFrame:
    """Loads the four text exports and stores each as Parquet of strings.

    Every table's required columns are checked before anything is written.
    Rows and values are kept exactly (an empty text field is NULL; ``NA``
    stays text). Returns (table, rows written, columns written).
    """
    inputs = input_paths(sources)
    check_destinations(destinations, TABLES, inputs)
    tables = CrashTables.read(spark, sources).by_name()
    out = []
    for t in TABLES:
        dest = destinations[t].rstrip("/")
        tables[t].write.mode("overwrite").parquet(dest)
        written = spark.read.parquet(dest)
        out.append((t, written.count(), len(written.columns)))
    return spark.createDataFrame(out, INGEST_SCHEMA)


def scratch_destinations(base: str, names=REPORT_ANALYSES) -> dict[str, str]:
    """One destination folder per analysis under ``base``."""
    return {n: posixpath.join(base, n) for n in names}


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's state folder for one run's outputs."""
    return posixpath.join(state_folder(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


# Row counts the report gives for each analysis, in DuckDB over the table views.
REPORT_BATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, (SELECT count(*) FROM ({getattr(_analyses, name.upper() + '_SQL')})) AS \"rows\""
    for name in REPORT_ANALYSES
)
