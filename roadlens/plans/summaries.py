"""Fact tables and full rankings behind the report's headline answers.

Where an analysis reports a cut (top five, positions three to five), these
give the whole picture it was cut from, and :func:`crash_summary` gives one
fact row per crash for downstream use.

Scale: every per-crash figure is aggregated on its own table with map-side
combining, so each join input is one row per crash; the bulk-report crash,
which holds a tenth of the rows, becomes one row before any shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import is_dead_male, whole_number
from roadlens.operators import first_per_key_all_columns, top_per_group, with_position
from roadlens.plans import analyses as A
from roadlens.plans.analyses import SQL_NUMBER
from roadlens.plans.quality import DEDUP_UNITS_SQL
from roadlens.schema import PERSON_KEY, UNIT_KEY


def _num_sql(c: str) -> str:
    return SQL_NUMBER.format(c)


# --------------------------------------------------------------------------
# crash_summary


def crash_summary(
    units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """One row per crash of ``units``: vehicles, persons, casualties, charges, damage.

    Casualties come from one units row per unit key (first by all columns),
    summing readable counts; dead persons are person keys with a row whose
    death count reads as 1; charges count rows, repeats included.
    """
    vehicles = (
        first_per_key_all_columns(units, UNIT_KEY)
        .groupBy("CRASH_ID")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            F.coalesce(F.sum(whole_number("TOT_INJRY_CNT", "bigint")), F.lit(0)).alias("injuries"),
            F.coalesce(F.sum(whole_number("DEATH_CNT", "bigint")), F.lit(0)).alias("deaths"),
        )
    )
    people = (
        persons.groupBy(*PERSON_KEY)
        .agg(F.max((whole_number("DEATH_CNT", "double") == 1).cast("int")).alias("__dead"))
        .groupBy("CRASH_ID")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.coalesce(F.sum("__dead"), F.lit(0)).cast("bigint").alias("dead_persons"),
        )
    )
    charged = charges.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("charges"))
    damaged = damages.select("CRASH_ID").distinct().withColumn("property_damage", F.lit(True))
    return (
        vehicles.join(people, "CRASH_ID", "left")
        .join(charged, "CRASH_ID", "left")
        .join(damaged, "CRASH_ID", "left")
        .select(
            "CRASH_ID",
            "vehicles",
            F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"),
            "injuries",
            "deaths",
            F.coalesce("dead_persons", F.lit(0)).cast("bigint").alias("dead_persons"),
            F.coalesce("charges", F.lit(0)).cast("bigint").alias("charges"),
            F.coalesce("property_damage", F.lit(False)).alias("property_damage"),
        )
    )


CRASH_SUMMARY_SQL = f"""
WITH kept AS ({DEDUP_UNITS_SQL}),
v AS (SELECT CRASH_ID, count(*) AS vehicles,
             coalesce(sum({_num_sql('TOT_INJRY_CNT')}), 0) AS injuries,
             coalesce(sum({_num_sql('DEATH_CNT')}), 0) AS deaths
      FROM kept GROUP BY CRASH_ID),
p AS (SELECT CRASH_ID, count(*) AS persons, sum(dead) AS dead_persons FROM (
        SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, max(CASE WHEN {_num_sql('DEATH_CNT')} = 1 THEN 1 ELSE 0 END) AS dead
        FROM primary_person GROUP BY 1, 2, 3) GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, count(*) AS charges FROM charges GROUP BY CRASH_ID),
d AS (SELECT DISTINCT CRASH_ID FROM damages)
SELECT v.CRASH_ID, v.vehicles, CAST(coalesce(p.persons, 0) AS BIGINT) AS persons,
       CAST(v.injuries AS BIGINT) AS injuries, CAST(v.deaths AS BIGINT) AS deaths,
       CAST(coalesce(p.dead_persons, 0) AS BIGINT) AS dead_persons,
       CAST(coalesce(c.charges, 0) AS BIGINT) AS charges,
       d.CRASH_ID IS NOT NULL AS property_damage
FROM v LEFT JOIN p USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID) LEFT JOIN d USING (CRASH_ID)
"""


# --------------------------------------------------------------------------
# state_offence_profile


def state_offence_profile(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per plate state: vehicles, charged vehicles and the charged share."""
    vehicles = units.select(*UNIT_KEY, "VEH_LIC_STATE_ID").distinct()
    charged = charges.select(*UNIT_KEY).distinct().withColumn("__charged", F.lit(1))
    return (
        vehicles.join(charged, UNIT_KEY, "left")
        .groupBy("VEH_LIC_STATE_ID")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            F.count("__charged").alias("charged_vehicles"),
        )
        .withColumn("charged_share", F.col("charged_vehicles") / F.col("vehicles"))
    )


STATE_OFFENCE_PROFILE_SQL = """
WITH v AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units),
c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges)
SELECT VEH_LIC_STATE_ID, count(*) AS vehicles, count(c.CRASH_ID) AS charged_vehicles,
       count(c.CRASH_ID) / count(*) AS charged_share
FROM v LEFT JOIN c USING (CRASH_ID, UNIT_NBR)
GROUP BY VEH_LIC_STATE_ID
"""


# --------------------------------------------------------------------------
# make_casualty_ranking


def make_casualty_ranking(units: DataFrame) -> DataFrame:
    """Every make with its injuries-plus-deaths total and its position (1 = highest)."""
    return with_position(A.casualty_totals(units), "total_injury", "VEH_MAKE_ID")


MAKE_CASUALTY_RANKING_SQL = f"""
SELECT VEH_MAKE_ID, total_injury,
       CAST(row_number() OVER (ORDER BY total_injury DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER)
         AS position
FROM ({A.CASUALTY_TOTALS_SQL})
"""


# --------------------------------------------------------------------------
# top_make_per_state


def top_make_per_state(units: DataFrame) -> DataFrame:
    """For each plate state, the make with the most vehicles, and that count."""
    counts = (
        units.select(*UNIT_KEY, "VEH_LIC_STATE_ID", "VEH_MAKE_ID")
        .distinct()
        .groupBy("VEH_LIC_STATE_ID", "VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )
    return top_per_group(counts, ["VEH_LIC_STATE_ID"], "vehicles", "VEH_MAKE_ID")


TOP_MAKE_PER_STATE_SQL = """
WITH c AS (SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, count(*) AS vehicles
           FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID, VEH_MAKE_ID FROM units)
           GROUP BY 1, 2)
SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, vehicles FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_LIC_STATE_ID
                               ORDER BY vehicles DESC, VEH_MAKE_ID ASC NULLS LAST) AS rn FROM c)
WHERE rn = 1
"""


# --------------------------------------------------------------------------
# male_fatality_distribution


def male_fatality_distribution(persons: DataFrame) -> DataFrame:
    """How many crashes had each number (at least 1) of dead males."""
    per_crash = (
        persons.where(is_dead_male())
        .select(*PERSON_KEY)
        .distinct()
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("dead_males"))
    )
    return per_crash.groupBy("dead_males").agg(F.count(F.lit(1)).alias("crashes"))


MALE_FATALITY_DISTRIBUTION_SQL = """
SELECT dead_males, count(*) AS crashes FROM (
  SELECT CRASH_ID, count(*) AS dead_males FROM (
    SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person
    WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = '1') GROUP BY CRASH_ID)
GROUP BY dead_males
"""


# --------------------------------------------------------------------------
# body_style_casualties


def body_style_casualties(units: DataFrame) -> DataFrame:
    """Per body style of the clean units table: vehicles, injuries, deaths, unreadable rows."""
    injuries = whole_number("TOT_INJRY_CNT", "bigint")
    deaths = whole_number("DEATH_CNT", "bigint")
    return (
        first_per_key_all_columns(units, UNIT_KEY)
        .groupBy("VEH_BODY_STYL_ID")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            F.coalesce(F.sum(injuries), F.lit(0)).alias("injuries"),
            F.coalesce(F.sum(deaths), F.lit(0)).alias("deaths"),
            F.count_if(injuries.isNull() | deaths.isNull()).alias("unreadable"),
        )
    )


BODY_STYLE_CASUALTIES_SQL = f"""
SELECT VEH_BODY_STYL_ID, count(*) AS vehicles,
       CAST(coalesce(sum({_num_sql('TOT_INJRY_CNT')}), 0) AS BIGINT) AS injuries,
       CAST(coalesce(sum({_num_sql('DEATH_CNT')}), 0) AS BIGINT) AS deaths,
       count(*) FILTER (WHERE {_num_sql('TOT_INJRY_CNT')} IS NULL OR {_num_sql('DEATH_CNT')} IS NULL)
         AS unreadable
FROM ({DEDUP_UNITS_SQL})
GROUP BY VEH_BODY_STYL_ID
"""


# --------------------------------------------------------------------------
# analysis_headlines


def analysis_headlines(
    units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """Row counts of the four list-valued analyses, one row each."""
    results = {
        "male_fatality_crashes": A.male_fatality_crashes(persons),
        "charged_two_wheelers": A.charged_two_wheelers(units, charges),
        "licensed_hit_and_run_vehicles": A.licensed_hit_and_run_vehicles(persons, charges),
        "severe_insured_crashes": A.severe_insured_crashes(units, damages),
    }
    frames = [
        df.agg(F.count(F.lit(1)).alias("headline")).select(F.lit(name).alias("analysis"), "headline")
        for name, df in results.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


ANALYSIS_HEADLINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, (SELECT count(*) FROM ({sql})) AS headline"
    for name, sql in {
        "male_fatality_crashes": A.MALE_FATALITY_CRASHES_SQL,
        "charged_two_wheelers": A.CHARGED_TWO_WHEELERS_SQL,
        "licensed_hit_and_run_vehicles": A.LICENSED_HIT_AND_RUN_VEHICLES_SQL,
        "severe_insured_crashes": A.SEVERE_INSURED_CRASHES_SQL,
    }.items()
)


# --------------------------------------------------------------------------
# ranked_headline_lists


# Label and measure of the analyses whose answer is a list to be read out.
HEADLINE_LISTS = {
    "top_makes_airbag_fatalities": ("VEH_MAKE_ID", "occurrences"),
    "top_state_male_only_crashes": ("state", "total_accidents"),
    "makes_by_casualty_rank": ("VEH_MAKE_ID", "total_injury"),
    "top_ethnicity_per_body_style": ("VEH_BODY_STYL_ID", "top_ethnic_group"),
    "top_alcohol_zip_codes": ("DRVR_ZIP", "count"),
    "top_speeding_makes": ("VEH_MAKE_ID", "count"),
}


def headline_list(analysis: str, result: DataFrame) -> DataFrame:
    """One analysis's result as (analysis, position, label, value).

    Positions start at 1 in rank order. Body styles are not ranked, so theirs
    is NULL; speeding makes are stated without their counts. ``result`` may
    also be read back from text, where numbers are strings.
    """
    label, measure = HEADLINE_LISTS[analysis]
    if analysis == "top_ethnicity_per_body_style":
        placed = result.withColumn("position", F.lit(None).cast("int")).withColumn("value", F.col(measure))
    else:
        number = F.col(measure).try_cast("long")
        placed = with_position(result.withColumn("__n", number), "__n", label)
        placed = placed.withColumn("value", F.lit(None) if analysis == "top_speeding_makes" else F.col("__n"))
    return placed.select(
        F.lit(analysis).alias("analysis"), "position", F.col(label).alias("label"), F.col("value").cast("string")
    )


def ranked_headline_lists(tables) -> DataFrame:
    """The lists that the report's six ranking analyses give as their answers."""
    lists = [headline_list(name, A.run_analysis(name, tables)) for name in HEADLINE_LISTS]
    out = lists[0]
    for f in lists[1:]:
        out = out.unionByName(f)
    return out


def _headline_list_sql(analysis: str) -> str:
    label, measure = HEADLINE_LISTS[analysis]
    position = f'CAST(row_number() OVER (ORDER BY "{measure}" DESC NULLS LAST, "{label}" ASC NULLS LAST) AS INTEGER)'
    value = f'CAST("{measure}" AS VARCHAR)'
    if analysis == "top_ethnicity_per_body_style":
        position = "CAST(NULL AS INTEGER)"
    if analysis == "top_speeding_makes":
        value = "CAST(NULL AS VARCHAR)"
    rows = getattr(A, f"{analysis.upper()}_SQL")
    return f"SELECT '{analysis}' AS analysis, {position} AS position, \"{label}\" AS label, {value} AS value FROM ({rows})"


RANKED_HEADLINE_LISTS_SQL = "\nUNION ALL\n".join(_headline_list_sql(name) for name in HEADLINE_LISTS)


# --------------------------------------------------------------------------
# charged_vehicle_share_by_body_style


def charged_vehicle_share_by_body_style(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per body style, as stored: vehicles, and the share of them with any charge.

    One row per unit key counts, the first comparing all columns. Any charges
    row on the unit key makes it a charged vehicle.
    """
    styles = first_per_key_all_columns(units, UNIT_KEY).select(*UNIT_KEY, "VEH_BODY_STYL_ID")
    charged = charges.select(*UNIT_KEY).distinct().withColumn("_charged", F.lit(1))
    return (
        styles.join(charged, UNIT_KEY, "left")
        .groupBy("VEH_BODY_STYL_ID")
        .agg(F.count(F.lit(1)).alias("vehicles"), (F.count("_charged") / F.count(F.lit(1))).alias("charged_share"))
    )


CHARGED_VEHICLE_SHARE_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, count(*) AS vehicles, count(c.CRASH_ID) / count(*) AS charged_share
FROM ({DEDUP_UNITS_SQL}) u LEFT JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges) c USING (CRASH_ID, UNIT_NBR)
GROUP BY VEH_BODY_STYL_ID
"""
