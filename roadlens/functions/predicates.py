"""Boolean column builders shared by the analyses.

The exports spell the same fact in several ways, and the analyses are
deliberately not uniform about it: "driver" has three definitions, and a
licence is tested with a deny-list. Each rule is named here once so the
analyses can say which one they use. Every predicate is NULL-rejecting: a
NULL input never satisfies it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body styles that count as two-wheelers, compared exactly as stored.
TWO_WHEELER_STYLES = ["MOTORCYCLE", "POLICE MOTORCYCLE"]
# Licence types, trimmed and upper-cased, that mean "no licence on record".
NOT_A_LICENCE = ["", "NA", "UNKNOWN"]

# A charge for leaving the scene: LEAVING, then anywhere later SCENE or ACCIDENT.
_LEAVING_SCENE = "(?s)LEAVING.*(SCENE|ACCIDENT)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalised(c) -> Column:
    """Trimmed and upper-cased text."""
    return F.upper(F.trim(col_of(c)))


def is_car(style="VEH_BODY_STYL_ID") -> Column:
    """The body style, upper-cased, contains ``CAR`` (so ``CARGO VAN`` counts)."""
    return F.upper(col_of(style)).contains("CAR")


def is_two_wheeler(style="VEH_BODY_STYL_ID") -> Column:
    """The body style is exactly a motorcycle style (case and spaces matter)."""
    return col_of(style).isin(TWO_WHEELER_STYLES)


def is_exact_driver(role="PRSN_TYPE_ID") -> Column:
    """The role equals ``DRIVER`` exactly as stored."""
    return col_of(role) == "DRIVER"


def is_normalised_driver(role="PRSN_TYPE_ID") -> Column:
    """The role, trimmed and upper-cased, equals ``DRIVER``."""
    return normalised(role) == "DRIVER"


def is_loose_driver(role="PRSN_TYPE_ID") -> Column:
    """The role, upper-cased, contains ``DRIVER`` (motorcycle drivers too)."""
    return F.upper(col_of(role)).contains("DRIVER")


def is_licensed(licence="DRVR_LIC_TYPE_ID") -> Column:
    """A licence is on record: not blank, ``NA`` or ``UNKNOWN``; NULL fails.

    This is a deny-list, so ``UNLICENSED`` passes.
    """
    return col_of(licence).isNotNull() & ~normalised(licence).isin(NOT_A_LICENCE)


def is_leaving_scene(charge="CHARGE") -> Column:
    """The charge, upper-cased, has LEAVING followed later by SCENE or ACCIDENT."""
    return F.upper(col_of(charge)).rlike(_LEAVING_SCENE)


def is_unsafe_speed(charge="CHARGE") -> Column:
    """The charge contains ``UNSAFE SPEED`` exactly: case-sensitive, ordinary space."""
    return col_of(charge).contains("UNSAFE SPEED")


def is_alcohol_positive(result="PRSN_ALC_RSLT_ID") -> Column:
    """The alcohol result, upper-cased, contains ``POSITIVE``."""
    return F.upper(col_of(result)).contains("POSITIVE")


def has_insurance(fin_resp="FIN_RESP_TYPE_ID") -> Column:
    """Proof of financial responsibility mentions insurance, in any case."""
    return F.upper(col_of(fin_resp)).contains("INSURANCE")


def is_known(c) -> Column:
    """Neither NULL nor the ``NA`` marker."""
    return col_of(c) != "NA"


def is_dead_male(gender="PRSN_GNDR_ID", death="DEATH_CNT") -> Column:
    """Gender exactly ``MALE`` and death flag exactly ``'1'`` (text comparison)."""
    return (col_of(gender) == "MALE") & (col_of(death) == "1")
