"""Approximate dashboard figures stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from helpers import scale_folder

from roadlens.plans import approx as X
from roadlens.plans import quality as Q
from roadlens.schema import PERSONS, UNITS
from roadlens.sources import load_table


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request):
    return scale_folder(request.param)


def test_distinct_crashes_within_five_percent(spark, folder):
    units = load_table(spark, folder, UNITS)
    exact = {
        r.VEH_LIC_STATE_ID: r.n
        for r in units.selectExpr("VEH_LIC_STATE_ID", "CRASH_ID")
        .distinct()
        .groupBy("VEH_LIC_STATE_ID")
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    got = {r.VEH_LIC_STATE_ID: r.crashes for r in X.approx_distinct_crashes_by_state(units).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n, state


def test_top_driver_zips_within_bounds(spark, folder):
    persons = load_table(spark, folder, PERSONS)
    exact = {r.DRVR_ZIP: r.drivers for r in X.driver_zip_counts(persons).collect()}
    top = X.approx_top_driver_zips(persons).collect()
    assert len(top) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert abs(r.drivers - exact[r.DRVR_ZIP]) <= 0.01 * exact[r.DRVR_ZIP]
        assert exact[r.DRVR_ZIP] >= 0.99 * tenth


def test_model_year_quartiles_within_rank_error(spark, folder):
    units = load_table(spark, folder, UNITS)
    clean = Q.dedup_units(units)
    years: dict = {}
    for r in clean.select("VEH_MAKE_ID", "VEH_MOD_YEAR").collect():
        text = (r.VEH_MOD_YEAR or "").strip(" ")
        if text.isdigit() and text.isascii():
            years.setdefault(r.VEH_MAKE_ID, []).append(int(text))
    got = X.approx_model_year_quartiles(units).collect()
    assert {r.VEH_MAKE_ID for r in got} == set(years)
    for r in got:
        values = sorted(years[r.VEH_MAKE_ID])
        n = len(values)
        assert r.vehicles == n
        for q, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert value in values
            target = max(0, math.ceil(q * n) - 1)
            lo = values.index(value)
            hi = n - 1 - values[::-1].index(value)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
