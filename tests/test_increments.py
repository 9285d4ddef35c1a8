"""The report kept current from new files equals a full report, and reads no more than it must."""

from __future__ import annotations

import os

import pytest
from fixture_tables import CSV_BY_TABLE
from helpers import scale_folder
from pyspark.sql import functions as F

from roadlens.plans import analyses as A
from roadlens.plans import increments
from roadlens.plans.reports import scratch_destinations
from roadlens.schema import TABLES
from roadlens.sources import CrashTables, TableSource, load_table, read_result


def values(df):
    return sorted((tuple("NA" if v is None else str(v) for v in r) for r in df.collect()))


def test_refreshes_equal_full_reports(spark, scratch):
    # Rows of one crash arrive in different batches; the second adds copies and conflicting rows.
    batch = F.pmod(F.xxhash64(F.lit(5), "CRASH_ID", F.rand(1)), F.lit(3))
    sources, split = {}, {}
    for t in TABLES:
        split[t] = load_table(spark, scale_folder("odd"), t).withColumn("_batch", batch).persist()
        sources[t] = TableSource(f"{scratch}/in/{t}", "parquet")
    dests, state = scratch_destinations(f"{scratch}/out"), f"{scratch}/state"
    for upto in (0, 2):
        for t in TABLES:
            split[t].where(F.col("_batch").between(upto - 1 if upto else 0, upto)).drop("_batch").write.mode("append").parquet(
                sources[t].path
            )
        counts = {r.analysis: r.rows for r in increments.refresh_report(spark, sources, dests, state, "parquet").collect()}
        tables = CrashTables.read(spark, sources)
        for name in A.REPORT_ANALYSES:
            expected = values(A.run_analysis(name, tables))
            assert values(read_result(spark, dests[name], "parquet")) == expected, name
            assert counts[name] == len(expected)
    again = increments.refresh_report(spark, sources, dests, state, "parquet")
    assert {r.analysis: r.rows for r in again.collect()} == counts


@pytest.mark.parametrize("crash, part", [("13999999", "8-139"), ("12", "2-"), ("100000", "6-1")])
def test_parts_hold_neighbouring_crash_ids(spark, crash, part):
    assert spark.range(1).select(increments.part_of(F.lit(crash))).first()[0] == part


def test_stored_rows_of_touched_crashes_are_read_once(spark, scratch, monkeypatch):
    # All analyses of a refresh share these rows instead of picking them from the stored ones again.
    sources = {t: TableSource(f"{scratch}/in/{t}", "csv") for t in TABLES}
    counted, shared = [], []
    count_all = increments.count_all

    def write_counted(*_):
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in counted[-1].by_name().values()]
        shared.append(all("InMemoryTableScan" in plan for plan in plans))
        return 0

    monkeypatch.setattr(increments, "count_all", lambda tables: counted.append(tables) or count_all(tables))
    monkeypatch.setattr(increments, "write_counted", write_counted)
    for batch in (1, 2):
        for t in TABLES:
            os.makedirs(sources[t].path, exist_ok=True)
            with open(f"{sources[t].path}/{batch}.csv", "w", encoding="utf-8") as file:
                file.write(CSV_BY_TABLE[t])
        increments.refresh_report(spark, sources, scratch_destinations(f"{scratch}/out"), f"{scratch}/state", "parquet")
    assert len(counted) == 3 and not shared[0] and shared[-1]
