"""The report kept current from new export files alone.

Every analysis counts something within single crashes and only then ranks or
lists it. The counts before ranking are therefore kept: when new files arrive,
only the crashes they mention are counted again, once as they were and once as
they are now, and the totals change by the difference. Ranks and lists follow
from the totals, so that an answer may also lose members.

The rows seen so far are stored by crash id, and a refresh reads only the
parts that hold crashes of the new files. Totals, the list of processed files
and the list of stored rows change together, after all answers are written.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import whole_number
from roadlens.operators import first_per_key, matching_top_values, rank_slice, top_k
from roadlens.plans import analyses as A
from roadlens.plans.reports import RESULT_SCHEMA, check_destinations, file_listing, input_paths, write_counted
from roadlens.schema import REQUIRED_COLUMNS, TABLES, UNIT_KEY
from roadlens.sources import CrashTables, SwitchedFolder, TableSource, read_table

IDS_PER_PART = 5  # crash ids that differ in so many last digits lie in one part


def part_of(crash_id: Column) -> Column:
    """The stored part of a crash: its id without the last digits, with its length."""
    size = F.length(crash_id)
    return F.concat_ws("-", size, F.substring(crash_id, F.lit(1), F.greatest(size - IDS_PER_PART, F.lit(0))))


def _entries(answer: str, counted: DataFrame, measure: str | None = None) -> DataFrame:
    labels = [F.col(c).cast("string") for c in counted.columns if c != measure]
    n = F.col(measure) if measure else F.lit(1)
    return counted.select(F.lit(answer).alias("answer"), F.array(*labels).alias("labels"), n.cast("long").alias("n"))


def count_all(t: CrashTables) -> DataFrame:
    """What the analyses count, before any ranking: ``answer``, ``labels`` and ``n``.

    Counts of tables that share no crash add up to those of both together.
    """
    kept = first_per_key(t.units.select(*UNIT_KEY, *A.CASUALTY_ORDER), UNIT_KEY, A.CASUALTY_ORDER)
    casualties = whole_number("TOT_INJRY_CNT", "bigint") + whole_number("DEATH_CNT", "bigint")
    per_make = kept.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count(casualties).alias("readable"), F.sum(casualties).alias("sum")
    )
    cars = A.speeding_cars(t.units, t.persons, t.charges).groupBy("VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID").count()
    return reduce(
        DataFrame.unionAll,
        [
            _entries("male_fatality_crashes", A.male_fatality_crashes(t.persons)),
            _entries("charged_two_wheelers", A.charged_two_wheelers(t.units, t.charges)),
            _entries("airbag_makes", A.airbag_fatality_counts(t.units, t.persons), "occurrences"),
            _entries("licensed_hit_and_run_vehicles", A.licensed_hit_and_run_vehicles(t.persons, t.charges)),
            _entries("male_only_states", A.male_only_state_counts(t.units, t.persons), "total_accidents"),
            *[_entries(f"make_{m}", per_make.select("VEH_MAKE_ID", m), m) for m in ("vehicles", "readable", "sum")],
            _entries("ethnicities", A.ethnicity_counts(t.units, t.persons), "people"),
            _entries("alcohol_zips", A.alcohol_zip_counts(t.units, t.persons), "count"),
            _entries("severe_insured_crashes", A.severe_insured_crashes(t.units, t.damages)),
            _entries("speeding_cars", cars, "count"),
            _entries("charged_states", A.charged_vehicle_states(t.units, t.charges), "total_charges"),
            _entries("colours", A.colour_counts(t.units), "total_use"),
        ],
    )


def answers(totals: DataFrame) -> dict[str, DataFrame]:
    """The ten answers of the report from the totals of :func:`count_all`."""

    def counted(answer: str, *labels: str, n: str | None = None) -> DataFrame:
        columns = [F.get("labels", F.lit(k)).alias(c) for k, c in enumerate(labels)]
        return totals.where(F.col("answer") == answer).select(*columns, *([F.col("n").alias(n)] if n else []))

    makes = (
        totals.where(F.col("answer").startswith("make_"))
        .groupBy(F.get("labels", F.lit(0)).alias("VEH_MAKE_ID"))
        .agg(*[F.coalesce(F.sum(F.when(F.col("answer") == f"make_{m}", F.col("n"))), F.lit(0)).alias(m) for m in ("readable", "sum")])
        .select("VEH_MAKE_ID", F.when(F.col("readable") > 0, F.col("sum")).alias("total_injury"))
    )
    states = top_k(counted("charged_states", "VEH_LIC_STATE_ID", n="n"), 25, "n", "VEH_LIC_STATE_ID")
    colours = top_k(counted("colours", "VEH_COLOR_ID", n="n"), 10, "n", "VEH_COLOR_ID")
    cars = counted("speeding_cars", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", n="n")
    cars = matching_top_values(matching_top_values(cars, states, "VEH_LIC_STATE_ID", 25), colours, "VEH_COLOR_ID", 10)
    return {
        "male_fatality_crashes": counted("male_fatality_crashes", "CRASH_ID", "people_involved").withColumn(
            "people_involved", F.col("people_involved").cast("long")
        ),
        "charged_two_wheelers": counted("charged_two_wheelers", *UNIT_KEY),
        "top_makes_airbag_fatalities": top_k(counted("airbag_makes", "VEH_MAKE_ID", n="occurrences"), 5, "occurrences", "VEH_MAKE_ID"),
        "licensed_hit_and_run_vehicles": counted("licensed_hit_and_run_vehicles", *UNIT_KEY),
        "top_state_male_only_crashes": top_k(counted("male_only_states", "state", n="total_accidents"), 1, "total_accidents", "state"),
        "makes_by_casualty_rank": rank_slice(makes, 3, 5, "total_injury", "VEH_MAKE_ID"),
        "top_ethnicity_per_body_style": A.commonest_ethnicity(
            counted("ethnicities", "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", n="people")
        ),
        "top_alcohol_zip_codes": top_k(counted("alcohol_zips", "DRVR_ZIP", n="count"), 5, "count", "DRVR_ZIP"),
        "severe_insured_crashes": counted("severe_insured_crashes", "CRASH_ID"),
        "top_speeding_makes": top_k(
            cars.groupBy("VEH_MAKE_ID").agg(F.sum("n").alias("count")), 5, "count", "VEH_MAKE_ID"
        ),
    }


def _new_files(spark: SparkSession, sources: dict[str, TableSource], ledger: DataFrame | None) -> dict[str, list[str]] | None:
    """Files of each table that are not in ``ledger``, or None if a processed file changed or is gone."""
    listing = file_listing(spark, input_paths(sources))
    if ledger is None or ledger.join(listing, ["path", "length", "mtime"], "left_anti").limit(1).count():
        return None
    new = {}
    for t in TABLES:
        files = file_listing(spark, [sources[t].path]).join(ledger, ["path", "length", "mtime"], "left_anti")
        new[t] = [r["path"] for r in files.select("path").collect()]
    return new


def refresh_report(
    spark: SparkSession, sources: dict[str, TableSource], destinations: dict[str, str], state: str, fmt: str = "csv"
) -> DataFrame:
    """Brings all ten answers up to date with the export files, reading only what is new; returns (analysis, rows).

    ``state`` keeps totals and rows between calls. The first call, and any call
    after a processed file was changed or removed, counts everything. Answers
    always equal those of a full report over all files. Without new files
    nothing is read or written but the row counts.
    """
    inputs = input_paths(sources)
    check_destinations(destinations, A.REPORT_ANALYSES, inputs)
    kept = SwitchedFolder(spark, posixpath.join(state, "totals"))
    last = kept.current()
    stored = lambda name: spark.read.parquet(posixpath.join(last, name)) if last else None
    files = _new_files(spark, sources, stored("files"))
    if files is not None and not any(files.values()):
        return stored("rows")
    listing = file_listing(spark, inputs)
    batch = posixpath.join(state, "seen", uuid.uuid4().hex)
    for t in TABLES:
        source = sources[t]
        if files is None:
            new = read_table(spark, t, source)
        elif files[t]:
            new = read_table(spark, t, replace(source, path=files[t]))
        else:
            new = read_table(spark, t, source).limit(0)
        # Exact copies never change an answer, so one of each is kept.
        rows = new.select(*REQUIRED_COLUMNS[t]).distinct().withColumn("part", part_of(F.col("CRASH_ID")))
        rows.repartition("part", F.pmod(F.hash("CRASH_ID"), F.lit(16))).write.partitionBy("part").parquet(posixpath.join(batch, t))

    def seen(folders: list[str], t: str) -> DataFrame:
        schema = ", ".join(f"{c} string" for c in [*REQUIRED_COLUMNS[t], "part"])
        frames = [spark.read.schema(schema).parquet(posixpath.join(f, t)) for f in folders]
        return reduce(DataFrame.unionAll, frames)

    batches = [r["folder"] for r in stored("batches").collect()] if files is not None else []
    added = {t: seen([batch], t) for t in TABLES}
    if batches:
        touched = reduce(DataFrame.unionAll, [df.select("part", "CRASH_ID") for df in added.values()]).distinct().persist()
        parts = [r["part"] for r in touched.select("part").distinct().collect()]
        # Single parts of the stored rows are read, then single crashes kept: once, not for each analysis.
        before = {
            t: seen(batches, t).where(F.col("part").isin(parts)).join(touched, ["part", "CRASH_ID"], "left_semi").persist()
            for t in TABLES
        }
        after = {t: before[t].unionByName(added[t]) for t in TABLES}
        tables = lambda frames: CrashTables(*[frames[t].select(*REQUIRED_COLUMNS[t]) for t in TABLES])
        change = count_all(tables(after)).unionAll(count_all(tables(before)).withColumn("n", -F.col("n")))
        counted = stored("totals").unionAll(change)
    else:
        counted = count_all(CrashTables(*[added[t].select(*REQUIRED_COLUMNS[t]) for t in TABLES]))
    totals = counted.groupBy("answer", "labels").agg(F.sum("n").alias("n")).where("n != 0")

    def write(folder: str) -> None:
        totals.write.mode("overwrite").parquet(posixpath.join(folder, "totals"))
        current = spark.read.parquet(posixpath.join(folder, "totals"))
        results = [
            (name, write_counted(df, destinations[name].rstrip("/"), fmt, inputs)) for name, df in answers(current).items()
        ]
        spark.createDataFrame(results, RESULT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(posixpath.join(folder, "rows"))
        listing.write.mode("overwrite").parquet(posixpath.join(folder, "files"))
        spark.createDataFrame([(f,) for f in [*batches, batch]], "folder string").write.mode("overwrite").parquet(
            posixpath.join(folder, "batches")
        )

    folder = kept.replace(write, inputs)
    if batches:
        for df in (touched, *before.values()):
            df.unpersist()
    return spark.read.parquet(posixpath.join(folder, "rows"))
