"""The ten crash analyses and the three lists the last one is built from.

Each analysis is a pure function from DataFrames to a lazy DataFrame, with the
report's constants as defaults. None collects, caches or writes: the report
jobs in :mod:`roadlens.plans.reports` own I/O and persistence.

Conventions shared by all of them:

* Values are compared as stored. Only the rules in
  :mod:`roadlens.functions.predicates` trim or case-fold, and only where
  they say so.
* Ranked answers order by measure descending, then label ascending, NULL
  last, so ties never depend on row order.
* Where an analysis keeps one row per key it names the columns that pick the
  row (see :func:`roadlens.operators.first_per_key`).

Each ``*_SQL`` constant states the same answer in DuckDB's dialect over views
named after the tables; the tests hold the DataFrame code to it.

Scale notes. All joins are semi or anti joins on the unit or person key,
which spread evenly (the bulk-report crash holds millions of unit numbers).
The two questions keyed on the crash alone first reduce each side to one row
per crash with map-side combining, and join with inner or outer joins that the
optimizer leaves above those reductions, so the bulk-report crash reaches the
join as a single row. The only broadcasts are the two top-k lists, bounded by k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import (
    damage_level,
    has_insurance,
    is_alcohol_positive,
    is_car,
    is_dead_male,
    is_exact_driver,
    is_known,
    is_leaving_scene,
    is_licensed,
    is_loose_driver,
    is_normalised_driver,
    is_two_wheeler,
    is_unsafe_speed,
    whole_number,
)
from roadlens.operators import (
    first_per_key,
    matching,
    matching_distinct,
    matching_top_values,
    not_matching_distinct,
    rank_slice,
    smallest_per_key,
    top_k,
    top_per_group,
)
from roadlens.schema import CRASH_KEY, PERSON_KEY, UNIT_KEY

# DuckDB fragments shared by the SQL below.
SQL_NUMBER = (
    "(CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') "
    "THEN try_cast(trim({0}) AS BIGINT) END)"
)
SQL_LEVEL = "try_cast(regexp_extract({0}, '[0-9]+') AS HUGEINT)"
SQL_IS_CAR = "contains(upper({0}), 'CAR')"
SQL_LICENSED = "({0} IS NOT NULL AND upper(trim({0})) NOT IN ('', 'NA', 'UNKNOWN'))"


def _num(c: str) -> str:
    return SQL_NUMBER.format(c)


# --------------------------------------------------------------------------
# male_fatality_crashes


def male_fatality_crashes(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Crashes in which more than ``more_than`` males died, with how many.

    A dead male is a person row with gender exactly ``MALE`` and death flag
    exactly ``'1'``; repeated rows of one person count once.
    """
    dead = persons.where(is_dead_male()).select(*PERSON_KEY).distinct()
    return (
        dead.groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("people_involved"))
        .where(F.col("people_involved") > more_than)
    )


MALE_FATALITY_CRASHES_SQL = """
SELECT CRASH_ID, count(*) AS people_involved
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person
      WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = '1')
GROUP BY CRASH_ID
HAVING count(*) > 2
"""


# --------------------------------------------------------------------------
# charged_two_wheelers


def charged_two_wheelers(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Motorcycles and police motorcycles with at least one charge on their unit key."""
    bikes = units.where(is_two_wheeler()).select(*UNIT_KEY).distinct()
    return matching(bikes, charges, UNIT_KEY)


CHARGED_TWO_WHEELERS_SQL = """
SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM units u
WHERE u.VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
  AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)
"""


# --------------------------------------------------------------------------
# top_makes_airbag_fatalities


def airbag_fatality_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Cars per make whose driver died with the airbag not deployed.

    Only the dead driver's own vehicle counts. Each (vehicle, make) counts
    once; a vehicle recorded under two makes counts for both.
    """
    dead_drivers = persons.where(
        is_exact_driver()
        & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
        & (whole_number("DEATH_CNT", "double") == 1)
    )
    cars = (
        units.where(is_car() & is_known("VEH_MAKE_ID") & (whole_number("DEATH_CNT", "double") > 0))
        .select(*UNIT_KEY, "VEH_MAKE_ID")
        .distinct()
    )
    return matching(cars, dead_drivers, UNIT_KEY).groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("occurrences"))


def top_makes_airbag_fatalities(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` makes with the most cars whose driver died with the airbag not deployed."""
    return top_k(airbag_fatality_counts(units, persons), k, "occurrences", "VEH_MAKE_ID")


TOP_MAKES_AIRBAG_FATALITIES_SQL = f"""
WITH dead AS (
  SELECT CRASH_ID, UNIT_NBR FROM primary_person
  WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND {_num('DEATH_CNT')} = 1),
cars AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units
  WHERE {SQL_IS_CAR.format('VEH_BODY_STYL_ID')} AND VEH_MAKE_ID <> 'NA' AND {_num('DEATH_CNT')} > 0)
SELECT VEH_MAKE_ID, count(*) AS occurrences FROM cars
WHERE EXISTS (SELECT 1 FROM dead WHERE dead.CRASH_ID = cars.CRASH_ID AND dead.UNIT_NBR = cars.UNIT_NBR)
GROUP BY VEH_MAKE_ID
ORDER BY occurrences DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


# --------------------------------------------------------------------------
# licensed_hit_and_run_vehicles


def licensed_hit_and_run_vehicles(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Vehicles whose licensed driver was charged with leaving the scene.

    Driver here is the loose rule (role contains DRIVER), and the charge and
    the licence must be on the same person key.
    """
    charged = charges.where(is_leaving_scene()).select(*PERSON_KEY)
    drivers = persons.where(is_loose_driver() & is_licensed()).select(*PERSON_KEY)
    return matching(drivers, charged, PERSON_KEY).select(*UNIT_KEY).distinct()


LICENSED_HIT_AND_RUN_VEHICLES_SQL = f"""
WITH charged AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM charges
  WHERE regexp_matches(upper(CHARGE), '(?s)LEAVING.*(SCENE|ACCIDENT)')),
drivers AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person
  WHERE contains(upper(PRSN_TYPE_ID), 'DRIVER') AND {SQL_LICENSED.format('DRVR_LIC_TYPE_ID')})
SELECT DISTINCT d.CRASH_ID, d.UNIT_NBR FROM drivers d
WHERE EXISTS (SELECT 1 FROM charged c
              WHERE c.CRASH_ID = d.CRASH_ID AND c.UNIT_NBR = d.UNIT_NBR AND c.PRSN_NBR = d.PRSN_NBR)
"""


# --------------------------------------------------------------------------
# male_only_crashes and top_state_male_only_crashes


def male_only_crashes(persons: DataFrame) -> DataFrame:
    """Crashes whose non-NULL genders are all ``MALE`` once upper-cased (not trimmed).

    NULL genders are ignored; a crash with no non-NULL gender is out.
    Aggregated per crash with map-side combining, so one crash holding a
    large share of the rows is summed in parallel before the shuffle.
    """
    return (
        persons.groupBy("CRASH_ID")
        .agg(
            F.count("PRSN_GNDR_ID").alias("known"),
            F.count_if(F.upper("PRSN_GNDR_ID") != "MALE").alias("other"),
        )
        .where((F.col("known") > 0) & (F.col("other") == 0))
        .select("CRASH_ID")
    )


MALE_ONLY_CRASHES_SQL = """
SELECT CRASH_ID FROM primary_person
GROUP BY CRASH_ID
HAVING count(PRSN_GNDR_ID) > 0 AND count(*) FILTER (WHERE upper(PRSN_GNDR_ID) <> 'MALE') = 0
"""


def male_only_state_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Male-only crashes per plate state (not licence state).

    A crash with plates of two states counts for each; state ``NA`` and NULL
    are left out.
    """
    states = units.where(is_known("VEH_LIC_STATE_ID")).select("CRASH_ID", "VEH_LIC_STATE_ID").distinct()
    return (
        matching_distinct(states, male_only_crashes(persons), CRASH_KEY)
        .groupBy(F.col("VEH_LIC_STATE_ID").alias("state"))
        .agg(F.count(F.lit(1)).alias("total_accidents"))
    )


def top_state_male_only_crashes(units: DataFrame, persons: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` plate states with the most male-only crashes."""
    return top_k(male_only_state_counts(units, persons), k, "total_accidents", "state")


TOP_STATE_MALE_ONLY_CRASHES_SQL = f"""
WITH m AS ({MALE_ONLY_CRASHES_SQL}),
s AS (SELECT DISTINCT CRASH_ID, VEH_LIC_STATE_ID FROM units WHERE VEH_LIC_STATE_ID <> 'NA')
SELECT VEH_LIC_STATE_ID AS state, count(*) AS total_accidents FROM s
WHERE CRASH_ID IN (SELECT CRASH_ID FROM m)
GROUP BY VEH_LIC_STATE_ID
ORDER BY total_accidents DESC, state ASC NULLS LAST
LIMIT 1
"""


# --------------------------------------------------------------------------
# makes_by_casualty_rank


CASUALTY_ORDER = ["VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT"]


def casualty_totals(units: DataFrame) -> DataFrame:
    """Injuries plus deaths per make, over one row per unit key.

    The row kept per unit key is the first by make, injury count and death
    count. A row adds nothing when either count is unreadable, and a make
    whose rows all add nothing has a NULL total.
    """
    kept = first_per_key(units.select(*UNIT_KEY, *CASUALTY_ORDER), UNIT_KEY, CASUALTY_ORDER)
    casualties = whole_number("TOT_INJRY_CNT", "bigint") + whole_number("DEATH_CNT", "bigint")
    return kept.groupBy("VEH_MAKE_ID").agg(F.sum(casualties).alias("total_injury"))


def makes_by_casualty_rank(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at positions ``first`` to ``last`` by injuries plus deaths."""
    return rank_slice(casualty_totals(units), first, last, "total_injury", "VEH_MAKE_ID")


CASUALTY_TOTALS_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT VEH_MAKE_ID, TOT_INJRY_CNT, DEATH_CNT,
           row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR
                              ORDER BY VEH_MAKE_ID ASC NULLS LAST, TOT_INJRY_CNT ASC NULLS LAST,
                                       DEATH_CNT ASC NULLS LAST) AS rn
    FROM units) WHERE rn = 1)
SELECT VEH_MAKE_ID, CAST(sum({_num('TOT_INJRY_CNT')} + {_num('DEATH_CNT')}) AS BIGINT) AS total_injury
FROM kept GROUP BY VEH_MAKE_ID
"""

MAKES_BY_CASUALTY_RANK_SQL = f"""
SELECT VEH_MAKE_ID, total_injury FROM ({CASUALTY_TOTALS_SQL})
ORDER BY total_injury DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 3 OFFSET 2
"""


# --------------------------------------------------------------------------
# top_ethnicity_per_body_style


def ethnicity_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """People per vehicle body style and ethnicity.

    One row per unit key (smallest body style) and per person key (smallest
    ethnicity); persons without a vehicle row drop out. Every role counts,
    nothing is trimmed, and NULL is a style and an ethnicity like any other.
    """
    styles = smallest_per_key(units, UNIT_KEY, "VEH_BODY_STYL_ID")
    people = smallest_per_key(persons, PERSON_KEY, "PRSN_ETHNICITY_ID")
    return (
        people.join(styles, UNIT_KEY, "inner")
        .groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
        .agg(F.count(F.lit(1)).alias("people"))
    )


def commonest_ethnicity(counts: DataFrame) -> DataFrame:
    """Of :func:`ethnicity_counts`, the most frequent ethnicity of each body style."""
    return top_per_group(counts, ["VEH_BODY_STYL_ID"], "people", "PRSN_ETHNICITY_ID").select(
        "VEH_BODY_STYL_ID", F.col("PRSN_ETHNICITY_ID").alias("top_ethnic_group")
    )


def top_ethnicity_per_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each body style, the ethnicity most frequent among people in such vehicles."""
    return commonest_ethnicity(ethnicity_counts(units, persons))


TOP_ETHNICITY_PER_BODY_STYLE_SQL = """
WITH u AS (SELECT CRASH_ID, UNIT_NBR, min(VEH_BODY_STYL_ID) AS style FROM units GROUP BY 1, 2),
p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, min(PRSN_ETHNICITY_ID) AS eth FROM primary_person GROUP BY 1, 2, 3),
c AS (SELECT u.style, p.eth, count(*) AS n FROM p JOIN u USING (CRASH_ID, UNIT_NBR) GROUP BY 1, 2),
r AS (SELECT style, eth, row_number() OVER (PARTITION BY style ORDER BY n DESC, eth ASC NULLS LAST) AS rn FROM c)
SELECT style AS VEH_BODY_STYL_ID, eth AS top_ethnic_group FROM r WHERE rn = 1
"""


# --------------------------------------------------------------------------
# alcohol_zip_counts and top_alcohol_zip_codes


def alcohol_zip_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Alcohol-positive drivers of cars per driver ZIP, all ZIPs but ``NA`` and NULL.

    Persons are filtered first and then cut to one per person key, keeping
    the smallest ZIP; the vehicle must be a car on any of its rows.
    """
    drivers = persons.where(is_alcohol_positive() & is_normalised_driver())
    kept = smallest_per_key(drivers, PERSON_KEY, "DRVR_ZIP")
    cars = units.where(is_car()).select(*UNIT_KEY)
    return (
        matching(kept, cars, UNIT_KEY)
        .where(is_known("DRVR_ZIP"))
        .groupBy("DRVR_ZIP")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_alcohol_zip_codes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` driver ZIPs with the most alcohol-positive car drivers."""
    return top_k(alcohol_zip_counts(units, persons), k, "count", "DRVR_ZIP")


ALCOHOL_ZIP_COUNTS_SQL = f"""
WITH cars AS (SELECT CRASH_ID, UNIT_NBR FROM units WHERE {SQL_IS_CAR.format('VEH_BODY_STYL_ID')}),
d AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, min(DRVR_ZIP) AS DRVR_ZIP FROM primary_person
      WHERE contains(upper(PRSN_ALC_RSLT_ID), 'POSITIVE') AND upper(trim(PRSN_TYPE_ID)) = 'DRIVER'
      GROUP BY 1, 2, 3)
SELECT DRVR_ZIP, count(*) AS "count" FROM d
WHERE EXISTS (SELECT 1 FROM cars WHERE cars.CRASH_ID = d.CRASH_ID AND cars.UNIT_NBR = d.UNIT_NBR)
  AND DRVR_ZIP <> 'NA'
GROUP BY DRVR_ZIP
"""

TOP_ALCOHOL_ZIP_CODES_SQL = f"""
SELECT * FROM ({ALCOHOL_ZIP_COUNTS_SQL}) ORDER BY "count" DESC, DRVR_ZIP ASC NULLS LAST LIMIT 5
"""


# --------------------------------------------------------------------------
# severe_insured_crashes


SEVERITY_ORDER = ["VEH_BODY_STYL_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID"]


def severe_insured_units(units: DataFrame, above: int = 4) -> DataFrame:
    """Insured cars with a damage level above ``above``, one row per unit key.

    The row kept per unit key is chosen before the car test (the reverse of
    the alcohol analysis), first by body style, the two ratings and the
    financial-responsibility type. One missing level does not block the other.
    """
    kept = first_per_key(units.select(*UNIT_KEY, *SEVERITY_ORDER), UNIT_KEY, SEVERITY_ORDER)
    severe = (damage_level("VEH_DMAG_SCL_1_ID", "double") > above) | (damage_level("VEH_DMAG_SCL_2_ID", "double") > above)
    return kept.where(is_car() & severe & has_insurance())


def severe_insured_crashes(units: DataFrame, damages: DataFrame, above: int = 4) -> DataFrame:
    """Crashes with an insured, badly damaged car and no damaged-property record.

    Any damages row removes its crash, whatever it says. Both sides are cut
    to distinct crash ids before the anti join, so the join moves one row
    per crash.
    """
    crashes = severe_insured_units(units, above).select("CRASH_ID").distinct()
    return not_matching_distinct(crashes, damages, CRASH_KEY)


SEVERE_INSURED_CRASHES_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT CRASH_ID, VEH_BODY_STYL_ID, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID, FIN_RESP_TYPE_ID,
           row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR
                              ORDER BY VEH_BODY_STYL_ID ASC NULLS LAST, VEH_DMAG_SCL_1_ID ASC NULLS LAST,
                                       VEH_DMAG_SCL_2_ID ASC NULLS LAST, FIN_RESP_TYPE_ID ASC NULLS LAST) AS rn
    FROM units) WHERE rn = 1)
SELECT DISTINCT CRASH_ID FROM kept
WHERE {SQL_IS_CAR.format('VEH_BODY_STYL_ID')}
  AND ({SQL_LEVEL.format('VEH_DMAG_SCL_1_ID')} > 4 OR {SQL_LEVEL.format('VEH_DMAG_SCL_2_ID')} > 4)
  AND contains(upper(FIN_RESP_TYPE_ID), 'INSURANCE')
  AND NOT EXISTS (SELECT 1 FROM damages WHERE damages.CRASH_ID = kept.CRASH_ID)
"""


# --------------------------------------------------------------------------
# top_offence_states, top_vehicle_colours, licensed_speeding_drivers


def charged_vehicle_states(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Charged vehicles per plate state, all states (``NA`` and NULL included).

    The different states of a unit key are gathered first, so that units move
    once, by unit key.
    """
    states = F.collect_set(F.struct("VEH_LIC_STATE_ID")).alias("states")
    vehicles = units.groupBy(*UNIT_KEY).agg(states)
    return (
        matching_distinct(vehicles, charges, UNIT_KEY)
        .select(F.inline("states"))
        .groupBy("VEH_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("total_charges"))
    )


def top_offence_states(units: DataFrame, charges: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` plate states with the most charged vehicles (not charges)."""
    return top_k(charged_vehicle_states(units, charges), k, "total_charges", "VEH_LIC_STATE_ID")


TOP_OFFENCE_STATES_SQL = """
SELECT VEH_LIC_STATE_ID, count(*) AS total_charges
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units u
      WHERE EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR))
GROUP BY VEH_LIC_STATE_ID
ORDER BY total_charges DESC, VEH_LIC_STATE_ID ASC NULLS LAST
LIMIT 25
"""


def colour_counts(units: DataFrame) -> DataFrame:
    """Vehicles per colour, a unit key recorded with two colours counting for each."""
    return (
        units.select(*UNIT_KEY, "VEH_COLOR_ID").distinct()
        .groupBy("VEH_COLOR_ID")
        .agg(F.count(F.lit(1)).alias("total_use"))
    )


def top_vehicle_colours(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common vehicle colours, charged or not."""
    return top_k(colour_counts(units), k, "total_use", "VEH_COLOR_ID")


TOP_VEHICLE_COLOURS_SQL = """
SELECT VEH_COLOR_ID, count(*) AS total_use
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM units)
GROUP BY VEH_COLOR_ID
ORDER BY total_use DESC, VEH_COLOR_ID ASC NULLS LAST
LIMIT 10
"""


def licensed_driver_keys(persons: DataFrame) -> DataFrame:
    """Person keys with a row that is a normalised driver holding some licence."""
    drivers = persons.where(is_normalised_driver() & is_licensed())
    return drivers.select(*PERSON_KEY).distinct()


LICENSED_DRIVER_KEYS_SQL = f"""
SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person
WHERE upper(trim(PRSN_TYPE_ID)) = 'DRIVER' AND {SQL_LICENSED.format('DRVR_LIC_TYPE_ID')}
"""


def speeding_charges(charges: DataFrame) -> DataFrame:
    """Person keys charged with ``UNSAFE SPEED`` (case-sensitive match)."""
    return charges.where(is_unsafe_speed()).select(*PERSON_KEY).distinct()


SPEEDING_CHARGES_SQL = """
SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM charges WHERE contains(CHARGE, 'UNSAFE SPEED')
"""


def licensed_speeding_drivers(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Licensed drivers charged with unsafe speed, one row per person key."""
    return matching(licensed_driver_keys(persons), charges.where(is_unsafe_speed()), PERSON_KEY)


LICENSED_SPEEDING_DRIVERS_SQL = f"""
SELECT * FROM ({LICENSED_DRIVER_KEYS_SQL}) d
WHERE EXISTS (SELECT 1 FROM charges c
              WHERE c.CRASH_ID = d.CRASH_ID AND c.UNIT_NBR = d.UNIT_NBR AND c.PRSN_NBR = d.PRSN_NBR
                AND contains(c.CHARGE, 'UNSAFE SPEED'))
"""


# --------------------------------------------------------------------------
# top_speeding_makes


SPEEDING_ORDER = ["VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"]


def speeding_cars(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Cars with a licensed driver charged with unsafe speed, one row per unit key.

    The row kept is the first by body style, make, colour and state. The
    speeding drivers are matched first: few vehicles are left to pick rows of.
    """
    speeding = matching(units.select(*UNIT_KEY, *SPEEDING_ORDER), licensed_speeding_drivers(persons, charges), UNIT_KEY)
    return first_per_key(speeding, UNIT_KEY, SPEEDING_ORDER).where(is_car())


def top_speeding_makes(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    k: int = 5,
    colours: int = 10,
    states: int = 25,
) -> DataFrame:
    """Top ``k`` car makes with a licensed speeding driver, a top colour and a top state.

    Of the :func:`speeding_cars`, those whose plate state is among the ``states``
    states with most charged vehicles and whose colour is among the ``colours``
    commonest. The two top lists are bounded by their k and broadcast.
    """
    cars = speeding_cars(units, persons, charges)
    cars = matching_top_values(cars, top_offence_states(units, charges, states), "VEH_LIC_STATE_ID", states)
    cars = matching_top_values(cars, top_vehicle_colours(units, colours), "VEH_COLOR_ID", colours)
    counts = cars.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, "count", "VEH_MAKE_ID")


TOP_SPEEDING_MAKES_SQL = f"""
WITH h1 AS ({TOP_OFFENCE_STATES_SQL}),
h2 AS ({TOP_VEHICLE_COLOURS_SQL}),
h3 AS ({LICENSED_SPEEDING_DRIVERS_SQL}),
kept AS (
  SELECT * FROM (
    SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, VEH_MAKE_ID, VEH_COLOR_ID, VEH_LIC_STATE_ID,
           row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR
                              ORDER BY VEH_BODY_STYL_ID ASC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST,
                                       VEH_COLOR_ID ASC NULLS LAST, VEH_LIC_STATE_ID ASC NULLS LAST) AS rn
    FROM units) WHERE rn = 1)
SELECT VEH_MAKE_ID, count(*) AS "count" FROM kept
WHERE {SQL_IS_CAR.format('VEH_BODY_STYL_ID')}
  AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM h1 WHERE VEH_LIC_STATE_ID IS NOT NULL)
  AND VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM h2 WHERE VEH_COLOR_ID IS NOT NULL)
  AND EXISTS (SELECT 1 FROM h3 WHERE h3.CRASH_ID = kept.CRASH_ID AND h3.UNIT_NBR = kept.UNIT_NBR)
GROUP BY VEH_MAKE_ID
ORDER BY "count" DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


# The ten analyses of the report, in the report's order.
REPORT_ANALYSES = (
    "male_fatality_crashes",
    "charged_two_wheelers",
    "top_makes_airbag_fatalities",
    "licensed_hit_and_run_vehicles",
    "top_state_male_only_crashes",
    "makes_by_casualty_rank",
    "top_ethnicity_per_body_style",
    "top_alcohol_zip_codes",
    "severe_insured_crashes",
    "top_speeding_makes",
)


def run_analysis(name: str, tables) -> DataFrame:
    """The named report analysis over :class:`~roadlens.sources.CrashTables`."""
    t = tables
    plans = {
        "male_fatality_crashes": lambda: male_fatality_crashes(t.persons),
        "charged_two_wheelers": lambda: charged_two_wheelers(t.units, t.charges),
        "top_makes_airbag_fatalities": lambda: top_makes_airbag_fatalities(t.units, t.persons),
        "licensed_hit_and_run_vehicles": lambda: licensed_hit_and_run_vehicles(t.persons, t.charges),
        "top_state_male_only_crashes": lambda: top_state_male_only_crashes(t.units, t.persons),
        "makes_by_casualty_rank": lambda: makes_by_casualty_rank(t.units),
        "top_ethnicity_per_body_style": lambda: top_ethnicity_per_body_style(t.units, t.persons),
        "top_alcohol_zip_codes": lambda: top_alcohol_zip_codes(t.units, t.persons),
        "severe_insured_crashes": lambda: severe_insured_crashes(t.units, t.damages),
        "top_speeding_makes": lambda: top_speeding_makes(t.units, t.persons, t.charges),
    }
    if name not in plans:
        raise KeyError(f"unknown analysis {name!r}; known: {', '.join(REPORT_ANALYSES)}")
    return plans[name]()
