"""Report jobs: choices, guards, written files, restarts and refreshes."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from helpers import scale_folder

from roadlens.plans import analyses as A
from roadlens.plans import reports as R
from roadlens.schema import TABLES
from roadlens.sources import CrashTables, TableSource, folder_sources


def _rows(df):
    return {r.analysis: r.rows for r in df.collect()}


@pytest.fixture(scope="module")
def expected_rows(spark):
    tables = CrashTables.from_folder(spark, scale_folder("sf0.001"))
    return {n: A.run_analysis(n, tables).count() for n in A.REPORT_ANALYSES}


@pytest.mark.parametrize("choice", [" 3 ", "10", "all"])
def test_choice_selects(choice):
    names = R.choose_analyses(choice)
    assert names == (list(A.REPORT_ANALYSES) if choice == "all" else [A.REPORT_ANALYSES[int(choice) - 1]])


@pytest.mark.parametrize("choice", ["0", "11", "", "three", "-1", "1.0"])
def test_bad_choice_rejected_before_reading(spark, choice):
    # A missing input folder shows nothing is read before the choice is checked.
    with pytest.raises(R.ReportConfigError):
        R.report_single(spark, choice, folder_sources("/nonexistent/crash"), {})


def test_report_batch_writes_every_result(spark, scratch, expected_rows):
    dests = R.scratch_destinations(os.path.join(scratch, "out"))
    out = R.report_batch(spark, folder_sources(scale_folder("sf0.001")), dests)
    assert _rows(out) == expected_rows
    for name, dest in dests.items():
        back = spark.read.option("header", "true").csv(dest)
        assert back.count() == expected_rows[name]
        assert back.where(" OR ".join(f"`{c}` IS NULL" for c in back.columns)).count() == 0


def test_report_batch_twice_gives_same_files(spark, scratch, expected_rows):
    dests = R.scratch_destinations(os.path.join(scratch, "out"))
    sources = folder_sources(scale_folder("sf0.001"))
    first = _rows(R.report_batch(spark, sources, dests))
    snapshot = {n: sorted(spark.read.csv(d).collect()) for n, d in dests.items()}
    second = _rows(R.report_batch(spark, sources, dests))
    assert first == second == expected_rows
    assert snapshot == {n: sorted(spark.read.csv(d).collect()) for n, d in dests.items()}


def test_report_single_writes_only_selected(spark, scratch, expected_rows):
    dests = R.scratch_destinations(os.path.join(scratch, "out"))
    out = R.report_single(spark, "8", folder_sources(scale_folder("sf0.001")), dests)
    assert _rows(out) == {"top_alcohol_zip_codes": expected_rows["top_alcohol_zip_codes"]}
    assert sorted(os.listdir(os.path.join(scratch, "out"))) == ["top_alcohol_zip_codes"]


def test_restart_after_stop_finishes_and_repairs(spark, scratch, expected_rows):
    sources = folder_sources(scale_folder("sf0.001"))
    dests = R.scratch_destinations(os.path.join(scratch, "out"))
    state = os.path.join(scratch, "state")
    first = list(A.REPORT_ANALYSES[:3])
    R.report_batch(spark, sources, {n: dests[n] for n in first}, state=state, analyses=first)
    broken = A.REPORT_ANALYSES[3]
    spark.range(3).selectExpr("'partial' AS x").write.csv(dests[broken])
    out = R.report_restart(spark, sources, dests, state)
    assert _rows(out) == expected_rows
    assert spark.read.option("header", "true").csv(dests[broken]).count() == expected_rows[broken]
    # Restarting a finished run rewrites nothing.
    stamp = {n: os.path.getmtime(d) for n, d in dests.items()}
    assert _rows(R.report_restart(spark, sources, dests, state)) == expected_rows
    assert stamp == {n: os.path.getmtime(d) for n, d in dests.items()}


def test_restart_repairs_changed_and_deleted_results(spark, scratch):
    # A folder name with a space, and no state folder given.
    folder = os.path.join(scratch, "in put")
    shutil.copytree(scale_folder("sf0.001"), folder)
    names = ["top_alcohol_zip_codes", "makes_by_casualty_rank", "top_speeding_makes"]
    dests = R.scratch_destinations(os.path.join(scratch, "out"), names)
    complete = _rows(R.report_batch(spark, folder_sources(folder), dests, analyses=names))
    spark.range(1).selectExpr("'partial' AS x").write.mode("overwrite").csv(dests[names[0]])
    os.rename(dests[names[1]], os.path.join(scratch, "gone"))
    stamp = os.path.getmtime(dests[names[2]])
    assert _rows(R.report_restart(spark, folder_sources(folder), dests, analyses=names)) == complete
    for name in names:
        assert spark.read.option("header", "true").csv(dests[name]).count() == complete[name]
    assert os.path.getmtime(dests[names[2]]) == stamp


@pytest.mark.parametrize("second", ["x/y", "/x", "."])
def test_overlapping_destinations_are_refused(second):
    names = ["top_alcohol_zip_codes", "top_speeding_makes"]
    with pytest.raises(R.ReportConfigError):
        R.check_destinations(dict(zip(names, ["/o/x", f"/o/{second}"])), names, [])


def test_restart_ignores_markers_of_other_input(spark, scratch):
    dests = R.scratch_destinations(os.path.join(scratch, "out"))
    state = os.path.join(scratch, "state")
    R.report_batch(spark, folder_sources(scale_folder("sf0.001")), dests, state=state)
    sf01 = CrashTables.from_folder(spark, scale_folder("sf0.01"))
    expected = {n: A.run_analysis(n, sf01).count() for n in A.REPORT_ANALYSES}
    assert _rows(R.report_restart(spark, folder_sources(scale_folder("sf0.01")), dests, state)) == expected


def test_incremental_refresh_equals_from_scratch(spark, scratch, expected_rows):
    from pyspark.sql import functions as F

    from roadlens.sources import load_table

    folder = scale_folder("sf0.001")
    later = F.pmod(F.xxhash64("CRASH_ID"), F.lit(2)) == 0
    sources = {}
    for t in TABLES:
        path = os.path.join(scratch, "in", t)
        load_table(spark, folder, t).where(~later).write.parquet(path)
        sources[t] = TableSource(path, "parquet")
    dests = R.scratch_destinations(os.path.join(scratch, "out"))
    state = os.path.join(scratch, "state")
    R.report_batch(spark, sources, dests, state=state)
    assert R.unprocessed_files(spark, sources, state).count() == 0
    for t in TABLES:
        load_table(spark, folder, t).where(later).write.mode("append").parquet(os.path.join(scratch, "in", t))
    assert R.unprocessed_files(spark, sources, state).count() > 0
    assert _rows(R.incremental_report_refresh(spark, sources, dests, state)) == expected_rows
    top = A.top_speeding_makes(*[load_table(spark, folder, t) for t in ("units", "primary_person", "charges")])
    written = spark.read.option("header", "true").csv(dests["top_speeding_makes"])
    assert sorted(map(tuple, written.collect())) == sorted((r[0] or "NA", str(r[1])) for r in top.collect())
    stamp = {n: os.path.getmtime(d) for n, d in dests.items()}
    assert _rows(R.incremental_report_refresh(spark, sources, dests, state)) == expected_rows
    assert stamp == {n: os.path.getmtime(d) for n, d in dests.items()}


def test_ingest_checks_all_tables_before_writing(spark, scratch):
    sources = {}
    for t in TABLES:
        path = os.path.join(scratch, f"{t}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("CRASH_ID\n1\n")
        sources[t] = TableSource(path, "csv")
    dests = {t: os.path.join(scratch, "tables", t) for t in TABLES}
    with pytest.raises(ValueError, match="units"):
        R.ingest_crash_tables(spark, sources, dests)
    assert not os.path.exists(os.path.join(scratch, "tables"))
