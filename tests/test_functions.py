"""Column builders against plain Python statements of the same rules.

Inputs are generated: digits, signs, spaces, tabs, letters and non-ASCII
digits mixed at random, plus the NULL and NA spellings.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from roadlens.functions import (
    damage_level,
    is_car,
    is_leaving_scene,
    is_licensed,
    is_normalised_driver,
    is_unsafe_speed,
    whole_number,
)

PIECES = st.sampled_from(
    ["", " ", "  ", "\t", "+", "-", "0", "01", "7", "42", "1.9", "NA", "x", "DMG LVL ", "05", "٣", " ",
     "car", "CAR", "leaving", "LEAVING", " the ", "SCENE", "accident", "UNSAFE SPEED", "unsafe speed",
     "DRIVER", "driver", "UNKNOWN", "unknown", "99999999999"]
)
TEXTS = st.one_of(st.none(), st.lists(PIECES, min_size=0, max_size=5).map("".join))
BATCHES = st.lists(TEXTS, min_size=1, max_size=40)


def py_whole_number(v):
    if v is None:
        return None
    t = v.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) is None:
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


def py_damage_level(v):
    if v is None:
        return None
    m = re.search(r"[0-9]+", v)
    if m is None:
        return None
    n = int(m.group(0))
    return n if n < 2**31 else None


def py_licensed(v):
    return v is not None and v.strip(" ").upper() not in ("", "NA", "UNKNOWN")


def py_contains_upper(v, word):
    return None if v is None else word in v.upper()


def py_leaving(v):
    return None if v is None else re.search(r"LEAVING.*(SCENE|ACCIDENT)", v.upper(), re.S) is not None


def _eval(spark, values, column):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(column).collect()]


@settings(max_examples=15, deadline=None)
@given(BATCHES)
def test_number_and_level_parsing(spark, values):
    assert _eval(spark, values, whole_number("v")) == [py_whole_number(v) for v in values]
    assert _eval(spark, values, damage_level("v")) == [py_damage_level(v) for v in values]


def test_comparisons_hold_any_run_of_digits(spark):
    values = ["DAMAGED 99999999999", "9" * 400, "DAMAGED 4", None]
    assert _eval(spark, values, damage_level("v", "double") > 4) == [True, True, False, None]
    assert _eval(spark, ["99999999999", "-" + "9" * 50, "0"], whole_number("v", "double") > 0) == [True, False, False]


@settings(max_examples=15, deadline=None)
@given(BATCHES)
def test_text_rules(spark, values):
    assert _eval(spark, values, is_licensed("v")) == [py_licensed(v) for v in values]
    assert _eval(spark, values, is_car("v")) == [py_contains_upper(v, "CAR") for v in values]
    assert _eval(spark, values, is_leaving_scene("v")) == [py_leaving(v) for v in values]
    assert _eval(spark, values, is_unsafe_speed("v")) == [None if v is None else "UNSAFE SPEED" in v for v in values]
    assert _eval(spark, values, is_normalised_driver("v")) == [
        None if v is None else v.strip(" ").upper() == "DRIVER" for v in values
    ]
