"""Consistency audits of the exports' free text and flags.

The analyses match charges by substring and trust the plate state and the
hit-and-run flag as recorded. These audits show how far that trust goes:
how many spellings each charge wording has, how often a driver's licence
state differs from the vehicle's plate state, and whether the hit-and-run
flag agrees with leaving-the-scene charges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import is_known, is_leaving_scene, is_normalised_driver
from roadlens.schema import PERSON_KEY, UNIT_KEY

# Runs of whitespace, non-breaking spaces included, inside a charge text.
_SPACE_RUN = "[\\s\\x{00A0}]+"


def charge_wording(charge="CHARGE") -> Column:
    """A charge text with whitespace runs made single spaces, trimmed and upper-cased."""
    c = F.col(charge) if isinstance(charge, str) else charge
    return F.upper(F.trim(F.regexp_replace(c, _SPACE_RUN, " ")))


def charge_wording_profile(charges: DataFrame) -> DataFrame:
    """Per normalised charge wording: charge rows, persons charged and raw spellings.

    NULL charges form their own group.
    """
    return (
        charges.select(*PERSON_KEY, "CHARGE", charge_wording().alias("wording"))
        .groupBy("wording")
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.count_distinct(*PERSON_KEY).alias("persons"),
            F.count_distinct("CHARGE").alias("spellings"),
        )
    )


CHARGE_WORDING_PROFILE_SQL = """
SELECT upper(trim(regexp_replace(CHARGE, '[\\s\\x{00A0}]+', ' ', 'g'))) AS wording,
       count(*) AS charges,
       count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS persons,
       count(DISTINCT CHARGE) AS spellings
FROM charges
GROUP BY 1
"""


def plate_licence_state_mismatch(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Drivers whose licence state differs from their vehicle's plate state, per pair.

    A driver is a normalised driver; both states must be known (not NULL or
    ``NA``) and are compared exactly. A person key counts once per pair, and
    a vehicle recorded with two plate states pairs with each.
    """
    drivers = (
        persons.where(is_normalised_driver() & is_known("DRVR_LIC_STATE_ID"))
        .select(*PERSON_KEY, "DRVR_LIC_STATE_ID")
        .distinct()
    )
    plates = units.where(is_known("VEH_LIC_STATE_ID")).select(*UNIT_KEY, "VEH_LIC_STATE_ID").distinct()
    return (
        drivers.join(plates, UNIT_KEY, "inner")
        .where(F.col("DRVR_LIC_STATE_ID") != F.col("VEH_LIC_STATE_ID"))
        .groupBy("DRVR_LIC_STATE_ID", "VEH_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("drivers"))
    )


PLATE_LICENCE_STATE_MISMATCH_SQL = """
WITH d AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID FROM primary_person
           WHERE upper(trim(PRSN_TYPE_ID)) = 'DRIVER' AND DRVR_LIC_STATE_ID <> 'NA'),
p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units WHERE VEH_LIC_STATE_ID <> 'NA')
SELECT d.DRVR_LIC_STATE_ID, p.VEH_LIC_STATE_ID, count(*) AS drivers
FROM d JOIN p USING (CRASH_ID, UNIT_NBR)
WHERE d.DRVR_LIC_STATE_ID <> p.VEH_LIC_STATE_ID
GROUP BY 1, 2
"""


def hit_and_run_flag_audit(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Vehicles per recorded hit-and-run flag and whether someone in them was charged
    with leaving the scene.

    A vehicle is a distinct (unit key, flag) of units; the flag is taken as
    stored, NULL included.
    """
    flagged = units.select(*UNIT_KEY, "VEH_HNR_FL").distinct()
    left_scene = charges.where(is_leaving_scene()).select(*UNIT_KEY).distinct().withColumn("__left", F.lit(True))
    return (
        flagged.join(left_scene, UNIT_KEY, "left")
        .groupBy("VEH_HNR_FL", F.coalesce("__left", F.lit(False)).alias("leaving_scene_charge"))
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )


HIT_AND_RUN_FLAG_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_HNR_FL FROM units),
c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges
      WHERE regexp_matches(upper(CHARGE), '(?s)LEAVING.*(SCENE|ACCIDENT)'))
SELECT v.VEH_HNR_FL, c.CRASH_ID IS NOT NULL AS leaving_scene_charge, count(*) AS vehicles
FROM v LEFT JOIN c USING (CRASH_ID, UNIT_NBR)
GROUP BY 1, 2
"""


def offences_charged_together(charges: DataFrame) -> DataFrame:
    """Pairs of offences charged against one person, and how strongly one foretells the other.

    Offences are normalised wordings; NULL, empty text and ``NA`` are none. One
    row per ordered pair that at least one person has: the ``persons`` with both,
    their ``share`` of the persons with the first offence, and the ``lift`` of that
    share over the second offence's frequency among all persons.
    """
    offences = (
        charges.select(*PERSON_KEY, charge_wording().alias("offence")).where(~F.col("offence").isin("", "NA")).distinct()
    )
    frequency = offences.groupBy("offence").agg(F.count(F.lit(1)).alias("n"))
    everyone = offences.select(*PERSON_KEY).distinct().agg(F.count(F.lit(1)).alias("everyone"))
    pairs = (
        offences.join(offences.withColumnRenamed("offence", "other_offence"), PERSON_KEY)
        .where("offence != other_offence")
        .groupBy("offence", "other_offence")
        .agg(F.count(F.lit(1)).alias("persons"))
    )
    share = F.col("persons") / F.col("n")
    return (
        pairs.join(frequency, "offence")
        .join(frequency.select(F.col("offence").alias("other_offence"), F.col("n").alias("other_n")), "other_offence")
        .join(F.broadcast(everyone))  # one row
        .select(
            "offence", "other_offence", "persons", share.alias("share"),
            (share * F.col("everyone") / F.col("other_n")).alias("lift"),
        )
    )


OFFENCES_CHARGED_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR,
                  upper(trim(regexp_replace(CHARGE, '[\\s\\x{00A0}]+', ' ', 'g'))) AS offence
           FROM charges),
k AS (SELECT * FROM o WHERE offence NOT IN ('', 'NA')),
n AS (SELECT offence, count(*) AS n FROM k GROUP BY offence)
SELECT a.offence, b.offence AS other_offence, count(*) AS persons, count(*) / any_value(x.n) AS share,
       count(*) / any_value(x.n) / (any_value(y.n) / (SELECT count(*) FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM k))) AS lift
FROM k a JOIN k b USING (CRASH_ID, UNIT_NBR, PRSN_NBR) JOIN n x ON x.offence = a.offence JOIN n y ON y.offence = b.offence
WHERE a.offence <> b.offence
GROUP BY a.offence, b.offence
"""
