"""Export drift and person releases on small made-up tables, answers worked out by hand."""

from __future__ import annotations

from roadlens.plans import releases
from roadlens.schema import EXPORT_COLUMNS, TABLES
from roadlens.sources import CrashTables


def tables(spark, makes):
    """Units with the given makes, all else NULL, and no other rows."""
    frames = []
    for t in TABLES:
        rows = [tuple(m if c == "VEH_MAKE_ID" else None for c in EXPORT_COLUMNS[t]) for m in makes if t == "units"]
        frames.append(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXPORT_COLUMNS[t])))
    return CrashTables(*frames)


def test_drift_by_hand(spark):
    found = {(r.table, r.column): tuple(r)[2:] for r in releases.export_drift(
        tables(spark, ["A", "A", "B", None]), tables(spark, ["A", "C", "C", None])).collect()}
    assert len(found) == 18
    # Shares: A 2/4 against 1/4, B 1/4 against 0, C 0 against 2/4, NULL the same.
    assert found["units", "VEH_MAKE_ID"] == (0.5, 1, 2)
    assert found["units", "VEH_COLOR_ID"] == (0.0, 0, 0)
    assert found["charges", "CHARGE"] == (None, 0, 0)


def test_nobody_is_singled_out(spark, monkeypatch):
    monkeypatch.setattr(releases, "ROWS_AT_ONCE", 4)
    # Made-up people: ten of one area, nine more alike but for it, and one alone.
    people = [(str(i), "34", "male ", "75001") for i in range(10)] + [(str(i), "39", "MALE", f"7{i}001") for i in range(10, 19)]
    people += [(str(i), "31", "MALE", None) for i in range(19, 21)] + [("99", "80", "MALE", "75001")]
    rows = [(c, "1", "1", age, sex, None, zip_, "x", None) for c, age, sex, zip_ in people]
    columns = "CRASH_ID UNIT_NBR PRSN_NBR PRSN_AGE PRSN_GNDR_ID PRSN_ETHNICITY_ID DRVR_ZIP PRSN_INJRY_SEV_ID PRSN_AIRBAG_ID"
    persons = spark.createDataFrame(rows + rows[:5], ", ".join(f"{c} string" for c in columns.split()))
    found = [tuple(r) for r in releases.deidentified_person_release(persons).collect()]
    assert sorted(found, key=str) == sorted(
        [(30, "MALE", None, "750", "x", None)] * 10 + [(30, "MALE", None, None, "x", None)] * 11, key=str
    )
