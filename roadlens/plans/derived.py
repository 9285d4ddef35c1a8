"""Per-row views and key sets the analyses are built from, exposed on their own.

These make each rule of the analyses inspectable: which damage level a rating
holds, which vehicles count as cars, who counts as charged with leaving the
scene. They keep repeated rows where they describe rows, and return distinct
keys where they describe keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import damage_level, is_car, is_leaving_scene, whole_number
from roadlens.operators import matching, not_matching_distinct
from roadlens.plans.analyses import SQL_IS_CAR, SQL_LEVEL, SQL_NUMBER
from roadlens.schema import CRASH_KEY, PERSON_KEY, UNIT_KEY


def unit_damage_levels(units: DataFrame) -> DataFrame:
    """Both damage ratings of every vehicle row as numbers (NULL without a digit)."""
    return units.select(
        *UNIT_KEY,
        damage_level("VEH_DMAG_SCL_1_ID").alias("level_1"),
        damage_level("VEH_DMAG_SCL_2_ID").alias("level_2"),
    )


UNIT_DAMAGE_LEVELS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR,
       try_cast({SQL_LEVEL.format('VEH_DMAG_SCL_1_ID')} AS INTEGER) AS level_1,
       try_cast({SQL_LEVEL.format('VEH_DMAG_SCL_2_ID')} AS INTEGER) AS level_2
FROM units
"""


def unit_casualties(units: DataFrame) -> DataFrame:
    """Injuries plus deaths of every vehicle row; NULL when either is unreadable."""
    return units.select(
        *UNIT_KEY,
        "VEH_MAKE_ID",
        F.try_add(whole_number("TOT_INJRY_CNT"), whole_number("DEATH_CNT")).alias("casualties"),
    )


UNIT_CASUALTIES_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID,
       try_cast({SQL_NUMBER.format('TOT_INJRY_CNT')} + {SQL_NUMBER.format('DEATH_CNT')} AS INTEGER) AS casualties
FROM units
"""


def car_units(units: DataFrame) -> DataFrame:
    """Distinct (unit key, body style) of vehicles whose style counts as a car."""
    return units.where(is_car()).select(*UNIT_KEY, "VEH_BODY_STYL_ID").distinct()


CAR_UNITS_SQL = f"""
SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units
WHERE {SQL_IS_CAR.format('VEH_BODY_STYL_ID')}
"""


def leaving_scene_charges(charges: DataFrame) -> DataFrame:
    """Person keys charged with leaving the scene, recorded as a person or not."""
    return charges.where(is_leaving_scene()).select(*PERSON_KEY).distinct()


LEAVING_SCENE_CHARGES_SQL = """
SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM charges
WHERE regexp_matches(upper(CHARGE), '(?s)LEAVING.*(SCENE|ACCIDENT)')
"""


def charged_units(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Recorded vehicles with charges on their unit key, and how many charge rows.

    Charges are counted per unit key with map-side combining before the
    shuffle, then kept where the vehicle is recorded.
    """
    per_unit = charges.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("charges"))
    return matching(per_unit, units, UNIT_KEY)


CHARGED_UNITS_SQL = """
SELECT c.CRASH_ID, c.UNIT_NBR, count(*) AS charges FROM charges c
WHERE EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR)
GROUP BY c.CRASH_ID, c.UNIT_NBR
"""


def crashes_without_property_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes of units with no damages row at all, whatever the row says."""
    return not_matching_distinct(units.select("CRASH_ID").distinct(), damages, CRASH_KEY)


CRASHES_WITHOUT_PROPERTY_DAMAGE_SQL = """
SELECT DISTINCT CRASH_ID FROM units u
WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
"""

WIDE_UNIT_COLUMNS = ["VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_LIC_STATE_ID"]
WIDE_PERSON_COLUMNS = ["PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID"]


def unit_person_wide(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons joined to their vehicle rows, distinct over the wide columns.

    Each side is first cut to its distinct projections, so repeated rows do
    not multiply in the join; conflicting rows yield one row per combination.
    """
    u = units.select(*UNIT_KEY, *WIDE_UNIT_COLUMNS).distinct()
    p = persons.select(*PERSON_KEY, *WIDE_PERSON_COLUMNS).distinct()
    return p.join(u, UNIT_KEY, "inner").select(*PERSON_KEY, *WIDE_UNIT_COLUMNS, *WIDE_PERSON_COLUMNS)


UNIT_PERSON_WIDE_SQL = """
SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, u.VEH_BODY_STYL_ID, u.VEH_MAKE_ID, u.VEH_LIC_STATE_ID,
       p.PRSN_TYPE_ID, p.PRSN_GNDR_ID, p.PRSN_ETHNICITY_ID
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""
