"""Table names, keys and the columns each crash table must carry.

Every crash table is read as nullable strings. Keys are never enforced by the
exports, so each analysis decides for itself how to treat repeated keys.
"""

from __future__ import annotations

UNITS = "units"
PERSONS = "primary_person"
CHARGES = "charges"
DAMAGES = "damages"

TABLES = (UNITS, PERSONS, CHARGES, DAMAGES)

CRASH_KEY = ["CRASH_ID"]
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]

# Columns the analyses read, per table, in the order the exports list them.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    UNITS: [
        "CRASH_ID",
        "UNIT_NBR",
        "VEH_BODY_STYL_ID",
        "VEH_MAKE_ID",
        "VEH_COLOR_ID",
        "VEH_LIC_STATE_ID",
        "TOT_INJRY_CNT",
        "DEATH_CNT",
        "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID",
        "FIN_RESP_TYPE_ID",
    ],
    PERSONS: [
        "CRASH_ID",
        "UNIT_NBR",
        "PRSN_NBR",
        "PRSN_TYPE_ID",
        "PRSN_GNDR_ID",
        "PRSN_ETHNICITY_ID",
        "PRSN_AIRBAG_ID",
        "PRSN_ALC_RSLT_ID",
        "DEATH_CNT",
        "DRVR_LIC_TYPE_ID",
        "DRVR_ZIP",
    ],
    CHARGES: ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE"],
    DAMAGES: ["CRASH_ID"],
}


# Every column of the exports, in file order. Jobs work with whatever columns a
# table has; these lists state the usual layout (and drive the DuckDB statements).
EXPORT_COLUMNS: dict[str, list[str]] = {
    UNITS: [
        "CRASH_ID",
        "UNIT_NBR",
        "UNIT_DESC_ID",
        "VIN",
        "VEH_HNR_FL",
        "VEH_LIC_STATE_ID",
        "VEH_MOD_YEAR",
        "VEH_COLOR_ID",
        "VEH_MAKE_ID",
        "VEH_BODY_STYL_ID",
        "FIN_RESP_TYPE_ID",
        "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID",
        "CONTRIB_FACTR_1_ID",
        "TOT_INJRY_CNT",
        "DEATH_CNT",
    ],
    PERSONS: [
        "CRASH_ID",
        "UNIT_NBR",
        "PRSN_NBR",
        "PRSN_TYPE_ID",
        "PRSN_INJRY_SEV_ID",
        "PRSN_AGE",
        "PRSN_ETHNICITY_ID",
        "PRSN_GNDR_ID",
        "PRSN_AIRBAG_ID",
        "PRSN_ALC_RSLT_ID",
        "DEATH_CNT",
        "DRVR_LIC_TYPE_ID",
        "DRVR_LIC_STATE_ID",
        "DRVR_ZIP",
    ],
    CHARGES: ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR"],
    DAMAGES: ["CRASH_ID", "DAMAGED_PROPERTY"],
}


class MissingColumnError(ValueError):
    """A crash table lacks a column the analyses need."""

    def __init__(self, table: str, columns: list[str]):
        self.table = table
        self.columns = list(columns)
        super().__init__(f"table {table!r} lacks required column(s): {', '.join(columns)}")


def missing_columns(table: str, present: list[str]) -> list[str]:
    """Required columns of ``table`` absent from ``present`` (exact names)."""
    have = set(present)
    return [c for c in REQUIRED_COLUMNS[table] if c not in have]


def check_required(table: str, present: list[str]) -> None:
    """Raise :class:`MissingColumnError` naming what ``table`` lacks."""
    missing = missing_columns(table, present)
    if missing:
        raise MissingColumnError(table, missing)
