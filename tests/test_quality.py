"""Data-quality profiles on small made-up tables with odd rows."""

from __future__ import annotations

from roadlens.operators import row_digest
from roadlens.plans import quality as Q
from roadlens.schema import REQUIRED_COLUMNS

# Made-up rows: every spelling of missing data, copies and a conflicting key.
UNIT_ROWS = [
    ("1", "1", None),
    ("1", "1", None),
    ("1", "2", "NA"),
    ("1", "3", " NA "),
    ("2", "1", "unknown "),
    ("2", "2", ""),
    ("2", "3", "  "),
    ("2", "3", "x"),
]


def _frame(spark, rows, columns):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def _tables(spark):
    units = _frame(spark, UNIT_ROWS, ["CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID"])
    persons = _frame(spark, [("1", "1", "1"), ("3", "1", "1")], ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"])
    charges = _frame(spark, [("1", "1", "1"), ("1", "1", "2"), ("1", "1", "2")], ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"])
    damages = _frame(spark, [("1",), ("9",), ("9",)], ["CRASH_ID"])
    return {"units": units, "primary_person": persons, "charges": charges, "damages": damages}


def test_missing_spellings_are_counted_apart(spark):
    rows = Q.missing_value_profile(_tables(spark)).where("table = 'units' AND column = 'VEH_COLOR_ID'").collect()
    (row,) = rows
    assert (row.rows, row.nulls, row.na, row.unknown, row.blank) == (8, 2, 1, 1, 2)


def test_key_conflicts_ignore_pure_copies(spark):
    got = {(r.CRASH_ID, r.UNIT_NBR): (r.rows, r.variants) for r in Q.unit_key_conflicts(_tables(spark)["units"]).collect()}
    assert got == {("2", "3"): (2, 2)}


def test_clean_units_keep_the_first_row_by_columns(spark):
    clean = {(r.CRASH_ID, r.UNIT_NBR): r.VEH_COLOR_ID for r in Q.dedup_units(_tables(spark)["units"]).collect()}
    assert len(clean) == 6
    assert clean[("2", "3")] == "  "
    assert clean[("1", "1")] is None


def test_exact_repeats(spark):
    got = {r.table: (r.rows, r.distinct_rows, r.repeats) for r in Q.exact_duplicate_rows(_tables(spark)).collect()}
    assert got == {
        "units": (8, 7, 1),
        "primary_person": (2, 2, 0),
        "charges": (3, 2, 1),
        "damages": (3, 2, 1),
    }


def test_orphans(spark):
    got = {r.relation: (r.orphan_rows, r.orphan_keys) for r in Q.orphan_references(_tables(spark)).collect()}
    assert got == {
        "primary_person->units": (1, 1),
        "charges->primary_person": (2, 1),
        "damages->units": (2, 1),
    }


def test_required_columns_report(spark):
    got = {(r.table, r.column): r.present for r in Q.validate_required_columns(spark, _tables(spark)).collect()}
    assert len(got) == sum(len(v) for v in REQUIRED_COLUMNS.values())
    assert got[("units", "CRASH_ID")] and not got[("units", "VEH_BODY_STYL_ID")]
    assert got[("damages", "CRASH_ID")] and not got[("charges", "CHARGE")]


def test_driver_role_audit_is_nested(spark):
    persons = _frame(
        spark,
        # Made-up roles covering each of the three driver rules.
        [("1", "1", "1", "DRIVER"), ("1", "1", "1", "DRIVER"), ("1", "2", "1", " driver "),
         ("1", "3", "1", "DRIVER OF MOTORCYCLE TYPE VEHICLE"), ("1", "4", "1", None)],
        ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID"],
    )
    got = {r.definition: (r.rows, r.person_keys) for r in Q.driver_role_audit(persons).collect()}
    assert got == {"exact": (2, 1), "normalised": (3, 2), "loose": (4, 3)}


def test_rows_are_counted_by_digest_not_moved_whole(spark):
    tables = _tables(spark)
    for df in (Q.exact_duplicate_rows(tables), Q.unit_key_conflicts(tables["units"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert moved and not any("VEH_COLOR_ID" in line for line in moved)


def test_digests_tell_null_empty_and_shifted_text_apart(spark):
    # Made-up values that would run together if they were only joined.
    rows = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("", "ab"), ("-", None), (None, "-"), ("1:a", "b"), ("a1:b", "")]
    df = _frame(spark, rows * 2, ["CRASH_ID", "x"])
    assert df.select(row_digest(df.columns).alias("d")).distinct().count() == len(rows)


def test_persons_are_dealt_evenly_before_one_is_chosen(spark):
    # Made-up records: one key with very many rows, in a single part.
    persons = spark.range(0, 5000, 1, 1).selectExpr(
        "cast(id % 3 as string) CRASH_ID", "'1' UNIT_NBR", "'1' PRSN_NBR", "if(id < 3, null, cast(10000 - id as string)) PRSN_AGE"
    )
    clean = Q.dedup_persons(persons)
    assert sorted((r.CRASH_ID, r.PRSN_AGE) for r in clean.collect()) == [("0", "5002"), ("1", "5001"), ("2", "5003")]
    assert "RebalancePartitions" in clean._jdf.queryExecution().optimizedPlan().toString()
