"""The single steps the analyses are built from, each runnable on the crash tables.

Every function here is one relational or scalar step in the role it plays
inside an analysis: the projection, filter, join, grouping, window or text
function, applied to whole tables. They exist so each step can be run,
inspected and tested on its own; the analyses compose the same building
blocks from :mod:`roadlens.functions` and :mod:`roadlens.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import (
    damage_level,
    has_insurance,
    is_dead_male,
    is_known,
    is_leaving_scene,
    is_licensed,
    is_loose_driver,
    is_two_wheeler,
    whole_number,
)
from roadlens.operators import (
    first_per_key,
    matching,
    matching_distinct,
    matching_top_values,
    ranking_order,
    smallest_per_key,
)
from roadlens.plans import analyses as A
from roadlens.plans.analyses import SQL_LEVEL, SQL_LICENSED, SQL_NUMBER
from roadlens.schema import CRASH_KEY, PERSON_KEY, UNIT_KEY

# ---------------------------------------------------------------- projections


def project_columns(persons: DataFrame) -> DataFrame:
    """The person key with the two columns the dead-male analysis reads."""
    return persons.select(*PERSON_KEY, "PRSN_GNDR_ID", "DEATH_CNT")


PROJECT_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_GNDR_ID, DEATH_CNT FROM primary_person"


def derive_column(persons: DataFrame) -> DataFrame:
    """Each person row with a flag: is the upper-cased gender other than MALE?"""
    return persons.select("CRASH_ID", "PRSN_GNDR_ID", (F.upper("PRSN_GNDR_ID") != "MALE").alias("other_gender"))


DERIVE_COLUMN_SQL = "SELECT CRASH_ID, PRSN_GNDR_ID, upper(PRSN_GNDR_ID) <> 'MALE' AS other_gender FROM primary_person"


# ---------------------------------------------------------------- filters


def filter_equals(persons: DataFrame) -> DataFrame:
    """Person rows whose gender is exactly MALE and death flag exactly '1'."""
    return persons.where(is_dead_male())


FILTER_EQUALS_SQL = "SELECT * FROM primary_person WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = '1'"


def filter_known(units: DataFrame) -> DataFrame:
    """Vehicle rows whose make is neither the NA marker nor NULL."""
    return units.where(is_known("VEH_MAKE_ID"))


FILTER_KNOWN_SQL = "SELECT * FROM units WHERE VEH_MAKE_ID <> 'NA'"


def filter_range(units: DataFrame, above: int = 4) -> DataFrame:
    """Vehicle rows whose first damage rating has a level above ``above``."""
    return units.where(damage_level("VEH_DMAG_SCL_1_ID", "double") > above)


FILTER_RANGE_SQL = f"SELECT * FROM units WHERE {SQL_LEVEL.format('VEH_DMAG_SCL_1_ID')} > 4"


def filter_in(units: DataFrame) -> DataFrame:
    """Vehicle rows whose body style is exactly a two-wheeler style."""
    return units.where(is_two_wheeler())


FILTER_IN_SQL = "SELECT * FROM units WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')"


def filter_not_in(persons: DataFrame) -> DataFrame:
    """Person rows holding some licence by the deny-list (NULL fails)."""
    return persons.where(is_licensed())


FILTER_NOT_IN_SQL = f"SELECT * FROM primary_person WHERE {SQL_LICENSED.format('DRVR_LIC_TYPE_ID')}"


def filter_and_or(units: DataFrame, above: int = 4) -> DataFrame:
    """Vehicle rows with either damage level above ``above`` and insurance."""
    severe = (damage_level("VEH_DMAG_SCL_1_ID", "double") > above) | (damage_level("VEH_DMAG_SCL_2_ID", "double") > above)
    return units.where(severe & has_insurance())


FILTER_AND_OR_SQL = (
    f"SELECT * FROM units WHERE ({SQL_LEVEL.format('VEH_DMAG_SCL_1_ID')} > 4 "
    f"OR {SQL_LEVEL.format('VEH_DMAG_SCL_2_ID')} > 4) AND contains(upper(FIN_RESP_TYPE_ID), 'INSURANCE')"
)


# ---------------------------------------------------------------- joins


def join_units_persons(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every person row paired with the kept vehicle row of its unit key.

    A one-to-many join: the vehicle side is cut to one row per unit key first
    (the smallest body style, NULL last), so repeated or conflicting vehicle
    rows never multiply the persons. Persons without a vehicle row drop out.
    """
    u = smallest_per_key(units, UNIT_KEY, "VEH_BODY_STYL_ID")
    p = persons.select(*PERSON_KEY, "PRSN_ETHNICITY_ID")
    return p.join(u, UNIT_KEY, "inner").select(*PERSON_KEY, "PRSN_ETHNICITY_ID", "VEH_BODY_STYL_ID")


JOIN_UNITS_PERSONS_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_ETHNICITY_ID, u.VEH_BODY_STYL_ID
FROM primary_person p
JOIN (SELECT CRASH_ID, UNIT_NBR, min(VEH_BODY_STYL_ID) AS VEH_BODY_STYL_ID FROM units GROUP BY 1, 2) u
  ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def match_on_unit(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Vehicle rows whose unit key has at least one charge."""
    return matching(units.select(*UNIT_KEY, "VEH_BODY_STYL_ID"), charges, UNIT_KEY)


MATCH_ON_UNIT_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_BODY_STYL_ID FROM units u
WHERE EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)
"""


def match_on_person(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Licensed loose-driver rows whose person key was charged with leaving the scene."""
    drivers = persons.where(is_loose_driver() & is_licensed()).select(*PERSON_KEY)
    return matching(drivers, charges.where(is_leaving_scene()), PERSON_KEY)


MATCH_ON_PERSON_SQL = f"""
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR FROM primary_person p
WHERE contains(upper(p.PRSN_TYPE_ID), 'DRIVER') AND {SQL_LICENSED.format('p.DRVR_LIC_TYPE_ID')}
  AND EXISTS (SELECT 1 FROM charges c
              WHERE c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
                AND regexp_matches(upper(c.CHARGE), '(?s)LEAVING.*(SCENE|ACCIDENT)'))
"""


def match_on_crash(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct (crash, plate state) of crashes whose persons are all male."""
    states = units.where(is_known("VEH_LIC_STATE_ID")).select("CRASH_ID", "VEH_LIC_STATE_ID").distinct()
    return matching_distinct(states, A.male_only_crashes(persons), CRASH_KEY)


MATCH_ON_CRASH_SQL = f"""
SELECT DISTINCT CRASH_ID, VEH_LIC_STATE_ID FROM units
WHERE VEH_LIC_STATE_ID <> 'NA' AND CRASH_ID IN (SELECT CRASH_ID FROM ({A.MALE_ONLY_CRASHES_SQL}))
"""


def match_top_values(units: DataFrame, charges: DataFrame, k: int = 25) -> DataFrame:
    """Distinct (unit key, plate state) of vehicles whose state is among the top offence states."""
    vehicles = units.select(*UNIT_KEY, "VEH_LIC_STATE_ID").distinct()
    return matching_top_values(vehicles, A.top_offence_states(units, charges, k), "VEH_LIC_STATE_ID", k)


MATCH_TOP_VALUES_SQL = f"""
SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units
WHERE VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM ({A.TOP_OFFENCE_STATES_SQL}) WHERE VEH_LIC_STATE_ID IS NOT NULL)
"""


# ---------------------------------------------------------------- grouping


def group_count(units: DataFrame) -> DataFrame:
    """Vehicle rows per body style."""
    return units.groupBy("VEH_BODY_STYL_ID").agg(F.count(F.lit(1)).alias("count"))


GROUP_COUNT_SQL = 'SELECT VEH_BODY_STYL_ID, count(*) AS "count" FROM units GROUP BY 1'


def group_count_non_null(persons: DataFrame) -> DataFrame:
    """Non-NULL genders recorded per crash."""
    return persons.groupBy("CRASH_ID").agg(F.count("PRSN_GNDR_ID").alias("genders"))


GROUP_COUNT_NON_NULL_SQL = "SELECT CRASH_ID, count(PRSN_GNDR_ID) AS genders FROM primary_person GROUP BY 1"


def group_count_distinct(persons: DataFrame) -> DataFrame:
    """Distinct dead males (unit, person) per crash, for every crash with one."""
    return (
        persons.where(is_dead_male())
        .groupBy("CRASH_ID")
        .agg(F.count_distinct("UNIT_NBR", "PRSN_NBR").alias("people_involved"))
    )


GROUP_COUNT_DISTINCT_SQL = """
SELECT CRASH_ID, count(DISTINCT (UNIT_NBR, PRSN_NBR)) AS people_involved FROM primary_person
WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = '1' GROUP BY 1
"""


def group_any(persons: DataFrame) -> DataFrame:
    """Per crash, whether any person's upper-cased gender is other than MALE (NULL if none known)."""
    return persons.groupBy("CRASH_ID").agg(F.bool_or(F.upper("PRSN_GNDR_ID") != "MALE").alias("other_gender"))


GROUP_ANY_SQL = "SELECT CRASH_ID, bool_or(upper(PRSN_GNDR_ID) <> 'MALE') AS other_gender FROM primary_person GROUP BY 1"


def group_having(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Crashes whose count of dead-male rows exceeds ``more_than`` (repeats counted)."""
    return (
        persons.where(is_dead_male())
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > more_than)
    )


GROUP_HAVING_SQL = """
SELECT CRASH_ID, count(*) AS "rows" FROM primary_person
WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = '1' GROUP BY 1 HAVING count(*) > 2
"""


def headline_count(persons: DataFrame) -> DataFrame:
    """The headline of the dead-male analysis: its row count, as one row."""
    return A.male_fatality_crashes(persons).agg(F.count(F.lit(1)).alias("headline"))


HEADLINE_COUNT_SQL = f"SELECT count(*) AS headline FROM ({A.MALE_FATALITY_CRASHES_SQL})"


def distinct_rows(units: DataFrame) -> DataFrame:
    """Distinct (unit key, colour) of all vehicle rows."""
    return units.select(*UNIT_KEY, "VEH_COLOR_ID").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM units"


def one_row_per_key(units: DataFrame) -> DataFrame:
    """One vehicle row per unit key: first by make, injury count and death count."""
    return first_per_key(units.select(*UNIT_KEY, *A.CASUALTY_ORDER), UNIT_KEY, A.CASUALTY_ORDER)


ONE_ROW_PER_KEY_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, TOT_INJRY_CNT, DEATH_CNT FROM (
  SELECT *, row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR
    ORDER BY VEH_MAKE_ID ASC NULLS LAST, TOT_INJRY_CNT ASC NULLS LAST, DEATH_CNT ASC NULLS LAST) AS rn
  FROM units) WHERE rn = 1
"""


# ---------------------------------------------------------------- sorting


def sort_rows(units: DataFrame, persons: DataFrame) -> DataFrame:
    """All alcohol ZIP counts in ranking order (count descending, ZIP ascending)."""
    return A.alcohol_zip_counts(units, persons).orderBy(*ranking_order("count", "DRVR_ZIP"))


SORT_ROWS_SQL = f'SELECT * FROM ({A.ALCOHOL_ZIP_COUNTS_SQL}) ORDER BY "count" DESC, DRVR_ZIP ASC NULLS LAST'


# ---------------------------------------------------------------- scalar functions


def text_upper(units: DataFrame) -> DataFrame:
    """Each distinct body style with its upper-cased form."""
    return units.select("VEH_BODY_STYL_ID", F.upper("VEH_BODY_STYL_ID").alias("upper_style")).distinct()


TEXT_UPPER_SQL = "SELECT DISTINCT VEH_BODY_STYL_ID, upper(VEH_BODY_STYL_ID) AS upper_style FROM units"


def text_trim(persons: DataFrame) -> DataFrame:
    """Each distinct licence type with its space-trimmed form."""
    return persons.select("DRVR_LIC_TYPE_ID", F.trim("DRVR_LIC_TYPE_ID").alias("trimmed")).distinct()


TEXT_TRIM_SQL = "SELECT DISTINCT DRVR_LIC_TYPE_ID, trim(DRVR_LIC_TYPE_ID) AS trimmed FROM primary_person"


def text_matches(charges: DataFrame) -> DataFrame:
    """Each charge row with whether it reads as leaving the scene."""
    return charges.select(*PERSON_KEY, "CHARGE", is_leaving_scene().alias("leaving_scene"))


TEXT_MATCHES_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE,
       regexp_matches(upper(CHARGE), '(?s)LEAVING.*(SCENE|ACCIDENT)') AS leaving_scene
FROM charges
"""


def lenient_int(persons: DataFrame) -> DataFrame:
    """Each person row's death count as a number (NULL when unreadable)."""
    return persons.select(*PERSON_KEY, "DEATH_CNT", whole_number("DEATH_CNT").alias("deaths"))


LENIENT_INT_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DEATH_CNT, CAST({SQL_NUMBER.format('DEATH_CNT')} AS INTEGER) AS deaths
FROM primary_person
"""
