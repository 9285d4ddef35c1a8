"""Reading exports and writing results: round trips, guards and layouts."""

from __future__ import annotations

import glob
import os

import pytest
from helpers import as_multiset, scale_folder

from roadlens.functions import fill_missing
from roadlens.schema import CHARGES, DAMAGES, PERSONS, UNITS, MissingColumnError
from roadlens.sources import (
    TableSource,
    UnsupportedFormatError,
    load_table,
    read_table,
)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_keeps_text_exactly(spark, scratch):
    # Made-up rows covering quoting, spaces, leading zeros and missing spellings.
    path = _write(
        os.path.join(scratch, "damages.csv"),
        'CRASH_ID,DAMAGED_PROPERTY\n007,"FENCE, WOOD"\n008,  GATE  \n009,NA\n010,\n011,"say ""hi"""\n',
    )
    rows = read_table(spark, DAMAGES, TableSource(path, "csv")).collect()
    got = {r.CRASH_ID: r.DAMAGED_PROPERTY for r in rows}
    assert got == {"007": "FENCE, WOOD", "008": "  GATE  ", "009": "NA", "010": None, "011": 'say "hi"'}


def test_csv_other_separator(spark, scratch):
    path = _write(os.path.join(scratch, "d.csv"), "CRASH_ID;DAMAGED_PROPERTY\n1;a,b\n")
    rows = read_table(spark, DAMAGES, TableSource(path, "csv", sep=";")).collect()
    assert [tuple(r) for r in rows] == [("1", "a,b")]


def test_missing_required_column_is_named(spark, scratch):
    path = _write(os.path.join(scratch, "c.csv"), "CRASH_ID,UNIT_NBR,CHARGE\n1,1,X\n")
    with pytest.raises(MissingColumnError, match="PRSN_NBR"):
        read_table(spark, CHARGES, TableSource(path, "csv"))


def test_unsupported_format_names_both(spark):
    with pytest.raises(UnsupportedFormatError, match="csv and parquet"):
        TableSource("/data/x.json", "json")


def test_parquet_scan_gives_strings(spark, scratch):
    path = os.path.join(scratch, "p.parquet")
    spark.createDataFrame([(1, 2, 3, "DRIVER")], "CRASH_ID int, UNIT_NBR int, PRSN_NBR int, CHARGE string").write.parquet(path)
    df = read_table(spark, CHARGES, TableSource(path, "parquet"))
    assert dict(df.dtypes)["CRASH_ID"] == "string"
    assert df.collect()[0].CRASH_ID == "1"


def test_parquet_scan_keeps_every_row(spark):
    folder = scale_folder("sf0.001")
    df = load_table(spark, folder, PERSONS)
    import duckdb

    n = duckdb.sql(f"SELECT count(*) FROM '{folder}/primary_person.parquet'").fetchall()[0][0]
    assert df.count() == n


def test_fill_missing_only_touches_null_strings(spark):
    df = spark.createDataFrame([(None, "", " ", "NA", None)], "a string, b string, c string, d string, n int")
    row = fill_missing(df).collect()[0]
    assert tuple(row) == ("NA", "", " ", "NA", None)
    assert fill_missing(fill_missing(df)).collect() == fill_missing(df).collect()


def test_units_scan_from_text_matches_parquet(spark, scratch):
    units = load_table(spark, scale_folder("sf0.001"), UNITS)
    dest = os.path.join(scratch, "units_text")
    units.repartition(3).write.options(
        header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(dest)
    back = read_table(spark, UNITS, TableSource(dest, "csv"))
    assert back.columns == units.columns
    assert as_multiset(back.collect()) == as_multiset(units.collect())
