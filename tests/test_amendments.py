"""Merging amended vehicle records into a clean units table."""

from __future__ import annotations

from roadlens.plans.amendments import VERSION, store_upserted, upsert_unit_amendments


def test_newest_amendment_wins_and_new_keys_are_added(spark, scratch):
    # Made-up vehicles and amendments.
    clean = spark.createDataFrame(
        [("1", "1", "FORD"), ("1", "2", "HONDA"), ("2", "1", None)], "CRASH_ID string, UNIT_NBR string, VEH_MAKE_ID string"
    )
    amendments = spark.createDataFrame(
        [("1", "1", "TOYOTA", 1), ("1", "1", "NISSAN", 2), ("3", "1", "DODGE", 1), ("2", "1", "KIA", 5)],
        f"CRASH_ID string, UNIT_NBR string, VEH_MAKE_ID string, {VERSION} long",
    )
    got = sorted(tuple(r) for r in upsert_unit_amendments(clean, amendments).collect())
    assert got == [("1", "1", "NISSAN"), ("1", "2", "HONDA"), ("2", "1", "KIA"), ("3", "1", "DODGE")]
    dest = store_upserted(clean, amendments, f"{scratch}/units_v2")
    assert spark.read.parquet(dest).count() == 4


def test_tied_versions_pick_by_columns(spark):
    clean = spark.createDataFrame([("1", "1", "FORD")], "CRASH_ID string, UNIT_NBR string, VEH_MAKE_ID string")
    amendments = spark.createDataFrame(
        [("1", "1", "ZETA", 3), ("1", "1", "ALPHA", 3)],
        f"CRASH_ID string, UNIT_NBR string, VEH_MAKE_ID string, {VERSION} long",
    )
    assert [tuple(r) for r in upsert_unit_amendments(clean, amendments).collect()] == [("1", "1", "ALPHA")]


def test_late_older_amendment_changes_nothing(spark, scratch):
    schema = "CRASH_ID string, UNIT_NBR string, VEH_MAKE_ID string"
    clean = spark.createDataFrame([("1", "1", "FORD"), ("2", "1", None)], schema)
    amend = lambda *rows: spark.createDataFrame(list(rows), f"{schema}, {VERSION} long")
    first = spark.read.parquet(store_upserted(clean, amend(("1", "1", "NISSAN", 2)), f"{scratch}/v1"))
    late = amend(("1", "1", "TOYOTA", 1), ("3", "1", "KIA", 1))
    second = spark.read.parquet(store_upserted(first, late, f"{scratch}/v2"))
    assert {tuple(r) for r in second.collect()} == {("1", "1", "NISSAN", 2), ("2", "1", None, None), ("3", "1", "KIA", 1)}
