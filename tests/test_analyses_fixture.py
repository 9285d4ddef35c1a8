"""The report analyses on a hand-made fixture whose answers are worked out by hand."""

from __future__ import annotations

import pytest
from helpers import as_multiset, normalise_rows
from fixture_tables import EXPECTED, RANKED, write_fixture_csv

from roadlens.plans import analyses as A
from roadlens.plans import summaries as S
from roadlens.sources import CrashTables, TableSource


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture"))
    paths = write_fixture_csv(folder)
    return CrashTables.read(spark, {t: TableSource(p, "csv") for t, p in paths.items()})


def _plan(name, t):
    plans = {
        "top_offence_states": lambda: A.top_offence_states(t.units, t.charges),
        "top_vehicle_colours": lambda: A.top_vehicle_colours(t.units),
        "licensed_speeding_drivers": lambda: A.licensed_speeding_drivers(t.persons, t.charges),
    }
    return plans[name]() if name in plans else A.run_analysis(name, t)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_fixture_answer(tables, name):
    got = normalise_rows(_plan(name, tables).collect())
    expected = normalise_rows(EXPECTED[name])
    if name in RANKED:
        assert got == expected
    else:
        assert as_multiset(got) == as_multiset(expected)


def test_dead_count_text_is_exact_in_first_analysis(tables):
    # '01' is a death under the numeric rule but not under the text rule.
    rows = A.male_fatality_crashes(tables.persons, more_than=0).collect()
    assert {r.CRASH_ID for r in rows} == {"1"}


def test_unknown_analysis_name_is_rejected(tables):
    with pytest.raises(KeyError):
        A.run_analysis("analytics_11", tables)


def test_headline_lists_state_each_answer_in_order(tables):
    expected = set()
    for name in S.HEADLINE_LISTS:
        for position, (label, value) in enumerate(EXPECTED[name], 1):
            ranked = name != "top_ethnicity_per_body_style"
            stated = None if name == "top_speeding_makes" or value is None else str(value)
            expected.add((name, position if ranked else None, label, stated))
    assert {tuple(r) for r in S.ranked_headline_lists(tables).collect()} == expected
