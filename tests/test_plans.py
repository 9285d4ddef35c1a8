"""Plan checks: what the optimizer is given must stay the plan one wants at scale."""

from __future__ import annotations

import re

import pytest
from helpers import scale_folder

from roadlens import jobs
from roadlens.plans import analyses as A

BATCH_JOBS = [
    "male_fatality_crashes",
    "charged_two_wheelers",
    "top_makes_airbag_fatalities",
    "licensed_hit_and_run_vehicles",
    "top_state_male_only_crashes",
    "makes_by_casualty_rank",
    "top_ethnicity_per_body_style",
    "top_alcohol_zip_codes",
    "severe_insured_crashes",
    "top_speeding_makes",
    "crash_summary",
    "orphan_references",
    "unit_person_wide",
    "state_offence_profile",
    "missing_value_profile",
    "approx_distinct_crashes_by_state",
    "approx_model_year_quartiles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, scale_folder("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["top_speeding_makes", "severe_insured_crashes", "charged_two_wheelers"])
def test_scans_read_only_needed_columns(spark, name):
    df = getattr(jobs, name)(spark, scale_folder("sf0.001"))
    plan = _plan(df)
    assert "VIN" not in plan and "CONTRIB_FACTR_1_ID" not in plan and "CITATION_NBR" not in plan


def test_filters_reach_the_scan(spark):
    df = jobs.charged_two_wheelers(spark, scale_folder("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [In(VEH_BODY_STYL_ID, [MOTORCYCLE,POLICE MOTORCYCLE])" in plan


def test_only_bounded_lists_are_broadcast_by_hint(spark):
    df = jobs.top_speeding_makes(spark, scale_folder("sf0.001"))
    hints = df._jdf.queryExecution().analyzed().toString().count("broadcast")
    assert hints == 2


def test_top_k_is_not_a_global_sort(spark):
    plan = _plan(jobs.top_vehicle_colours(spark, scale_folder("sf0.001")))
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "limit=10" in plan.replace(" ", "")


def test_crash_keyed_anti_join_sees_one_row_per_crash(spark):
    df = A.severe_insured_crashes(
        jobs._units(spark, scale_folder("sf0.001")), jobs._damages(spark, scale_folder("sf0.001"))
    )
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in optimized and "LeftSemi" not in optimized
    join_at = optimized.index("Join LeftOuter")
    # Both sides of the join are aggregated on CRASH_ID below it.
    assert len(re.findall(r"Aggregate \[CRASH_ID#\d+\]", optimized[join_at:])) >= 2


def test_crash_keyed_semi_join_keeps_distinct_states(spark):
    folder = scale_folder("sf0.001")
    df = A.top_state_male_only_crashes(jobs._units(spark, folder), jobs._persons(spark, folder))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    below = optimized[join_at:]
    assert re.search(r"Aggregate \[CRASH_ID#\d+, VEH_LIC_STATE_ID#\d+\]", below)
    assert re.search(r"Aggregate \[CRASH_ID#\d+\]", below)


def test_key_dedups_combine_before_the_shuffle(spark):
    folder = scale_folder("sf0.001")
    units, persons = jobs._units(spark, folder), jobs._persons(spark, folder)
    # First row per unit key: a partial per-group limit runs before the exchange.
    ranked = _plan(A.makes_by_casualty_rank(units))
    partial = ranked.find("WindowGroupLimit")
    assert partial != -1 and "Partial" in ranked
    # Smallest value per key: a partial min runs before the exchange.
    assert "partial_min" in _plan(A.top_ethnicity_per_body_style(units, persons))
    # Distinct keys: a partial aggregate runs before the exchange.
    assert _plan(A.top_vehicle_colours(units)).count("HashAggregate") >= 2
