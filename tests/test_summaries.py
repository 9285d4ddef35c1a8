"""Crash facts and rankings on small made-up tables, answers worked out by hand."""

from __future__ import annotations

from roadlens.plans import summaries as S
from roadlens.schema import EXPORT_COLUMNS


def _units(spark, rows):
    columns = EXPORT_COLUMNS["units"]
    full = []
    for crash, unit, make, inj, dth in rows:
        values = dict.fromkeys(columns)
        values.update(CRASH_ID=crash, UNIT_NBR=unit, VEH_MAKE_ID=make, TOT_INJRY_CNT=inj, DEATH_CNT=dth)
        full.append(tuple(values[c] for c in columns))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in columns))


def test_crash_summary_by_hand(spark):
    # Made-up records. Unit (1,1) has a conflicting row; the kept one sorts first by
    # all columns (make 'A' before 'B'). Unit (1,2) has an unreadable injury count.
    units = _units(spark, [
        ("1", "1", "B", "5", "5"),
        ("1", "1", "A", "2", "1"),
        ("1", "2", "C", "NA", " 1 "),
        ("2", "1", "D", "0", "0"),
    ])
    persons = spark.createDataFrame(
        [("1", "1", "1", "01"), ("1", "1", "1", "0"), ("1", "2", "1", "NA"), ("3", "1", "1", "1")],
        "CRASH_ID string, UNIT_NBR string, PRSN_NBR string, DEATH_CNT string",
    )
    charges = spark.createDataFrame([("1", "1", "1"), ("1", "1", "1"), ("3", "1", "1")],
                                    "CRASH_ID string, UNIT_NBR string, PRSN_NBR string")
    damages = spark.createDataFrame([("2",), ("2",), ("9",)], "CRASH_ID string")
    got = {r.CRASH_ID: tuple(r)[1:] for r in S.crash_summary(units, persons, charges, damages).collect()}
    assert got == {
        # vehicles, persons, injuries, deaths, dead_persons, charges, property_damage
        "1": (2, 2, 2, 2, 1, 2, False),
        "2": (1, 0, 0, 0, 0, 0, True),
    }


def test_make_ranking_positions_are_consecutive(spark):
    units = _units(spark, [
        ("1", "1", "A", "1", "1"),
        ("1", "2", "B", "1", "1"),
        ("1", "3", None, "5", "0"),
        ("1", "4", "C", "NA", "0"),
    ])
    got = [(r.VEH_MAKE_ID, r.total_injury, r.position) for r in S.make_casualty_ranking(units).orderBy("position").collect()]
    # Ties break by make ascending; NULL total sorts last; NULL make is a make.
    assert got == [(None, 5, 1), ("A", 2, 2), ("B", 2, 3), ("C", None, 4)]


def test_dead_male_distribution(spark):
    persons = spark.createDataFrame(
        # Made-up people: crash 1 has three dead males (one repeated), crash 2 one.
        [("1", "1", "1", "MALE", "1"), ("1", "1", "1", "MALE", "1"), ("1", "1", "2", "MALE", "1"),
         ("1", "2", "1", "MALE", "1"), ("2", "1", "1", "MALE", "1"), ("2", "1", "2", "male", "1"),
         ("3", "1", "1", "MALE", "01")],
        "CRASH_ID string, UNIT_NBR string, PRSN_NBR string, PRSN_GNDR_ID string, DEATH_CNT string",
    )
    got = sorted(tuple(r) for r in S.male_fatality_distribution(persons).collect())
    assert got == [(1, 1), (3, 1)]
