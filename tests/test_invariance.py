"""Answers do not depend on row order, partitioning, or exact repeats of rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from helpers import normalise_rows, scale_folder

from roadlens.plans import analyses as A
from roadlens.plans import quality as Q
from roadlens.sources import CrashTables


@pytest.fixture(scope="module")
def tables(spark):
    return CrashTables.from_folder(spark, scale_folder("sf0.001"))


def _shuffled(t: CrashTables, partitions: int) -> CrashTables:
    return CrashTables(
        *[df.repartition(partitions).sortWithinPartitions(df.columns[-1]) for df in t.by_name().values()]
    )


def _doubled(t: CrashTables) -> CrashTables:
    return CrashTables(*[df.unionByName(df) for df in t.by_name().values()])


def _answer(name, t):
    return sorted(normalise_rows(A.run_analysis(name, t).collect()), key=repr)


@pytest.mark.parametrize("name", A.REPORT_ANALYSES)
def test_reordered_and_repartitioned(tables, name):
    assert _answer(name, _shuffled(tables, 7)) == _answer(name, tables)


@pytest.mark.parametrize("name", A.REPORT_ANALYSES)
def test_exact_repeats_change_nothing(tables, name):
    assert _answer(name, _doubled(tables)) == _answer(name, tables)


def test_clean_units_do_not_depend_on_split(tables):
    a = Q.dedup_units(tables.units).collect()
    b = Q.dedup_units(_shuffled(tables, 5).units).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    keys = [(r.CRASH_ID, r.UNIT_NBR) for r in a]
    assert len(keys) == len(set(keys))


def _with_hot_copies(t: CrashTables, copies: int) -> CrashTables:
    """One row of each table repeated ``copies`` times (a third or more of all rows)."""

    def heavy(df):
        hot = df.limit(1).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("__copy")
        return df.unionByName(hot)

    return CrashTables(*[heavy(df) for df in t.by_name().values()])


@pytest.mark.parametrize("name", A.REPORT_ANALYSES)
def test_a_hot_group_of_copies_changes_nothing(tables, name):
    assert _answer(name, _with_hot_copies(tables, 3000)) == _answer(name, tables)
