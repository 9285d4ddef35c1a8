"""Checks and protection at the borders of the data: what comes in, and what goes out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import normalised
from roadlens.operators import first_per_key_all_columns
from roadlens.plans.quality import DEDUP_PERSONS_SQL
from roadlens.schema import CHARGES, PERSON_KEY, PERSONS, REQUIRED_COLUMNS, UNITS
from roadlens.sources import CrashTables

COMPARED = {t: [c for c in REQUIRED_COLUMNS[t] if c not in PERSON_KEY] for t in (UNITS, PERSONS, CHARGES)}
ROWS_AT_ONCE = 10_000


def export_drift(earlier: CrashTables, new: CrashTables) -> DataFrame:
    """How far each column's values in a new export differ from those of earlier ones.

    One row per table and column that the analyses read, keys left out.
    ``distance`` is half the summed difference of the values' shares: 0 for equal
    shares, 1 for no common value, NULL if either side is empty.
    ``unseen_values`` and ``unseen_rows`` count values that only the new export
    has. Values are compared as stored, NULL included.

    Every table is read once. Values are counted before they move, so a common
    value is one row per task.
    """
    counted = []
    for t, columns in COMPARED.items():
        sides = earlier.by_name()[t].select(*columns, F.lit(0).alias("_new")).unionAll(
            new.by_name()[t].select(*columns, F.lit(1).alias("_new"))
        )
        cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
        counted.append(sides.select(F.lit(t).alias("table"), "_new", F.inline(cells)))
    values = (
        reduce(DataFrame.unionAll, counted)
        .groupBy("table", "column", "value")
        .agg(F.sum("_new").alias("new"), F.sum(1 - F.col("_new")).alias("old"))
    )
    totals = values.groupBy("table", "column").agg(F.sum("new").alias("all_new"), F.sum("old").alias("all_old"))
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    unseen = F.col("old") == 0
    drift = (
        values.join(F.broadcast(totals), ["table", "column"])  # one row per column
        .groupBy("table", "column")
        .agg(
            (F.sum(F.abs(share("new", "all_new") - share("old", "all_old"))) / 2).alias("distance"),
            F.count_if(unseen).alias("unseen_values"),
            F.sum(F.when(unseen, F.col("new")).otherwise(0)).alias("unseen_rows"),
        )
    )
    every = new.units.sparkSession.createDataFrame(
        [(t, c) for t, columns in COMPARED.items() for c in columns], "table string, column string"
    )
    return every.join(drift, ["table", "column"], "left").fillna(0, ["unseen_values", "unseen_rows"])


def deidentified_person_release(persons: DataFrame, k: int = 10) -> DataFrame:
    """Person records without keys, in which nobody shares their traits with fewer than ``k - 1`` others.

    Traits are the age in decades, sex, ethnicity and the first three digits of
    the ZIP code. In groups of fewer than ``k`` the ZIP area is dropped first, and
    whoever is still in such a group is withheld. Injury severity and airbag
    stay as stored. One clean row per person key counts.

    Equal records are counted, not compared, so a common combination of traits
    is a few rows until the released records are written out again.
    """
    age = F.trim("PRSN_AGE")
    traits = {
        "age_band": F.when(age.rlike(r"\A[0-9]{1,3}\z"), (F.floor(age.try_cast("int") / 10) * 10).cast("int")),
        "sex": normalised("PRSN_GNDR_ID"),
        "ethnicity": normalised("PRSN_ETHNICITY_ID"),
        "zip_area": F.when(F.col("DRVR_ZIP").rlike(r"\A[0-9]{5}"), F.substring("DRVR_ZIP", 1, 3)),
    }
    kept = ["PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID"]
    people = (
        first_per_key_all_columns(persons, PERSON_KEY)
        .groupBy(*[c.alias(name) for name, c in traits.items()], *kept)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    alike = F.sum("n").over(Window.partitionBy(*traits))
    coarser = people.withColumn("_alike", alike).withColumn("zip_area", F.when(F.col("_alike") >= k, F.col("zip_area")))
    released = coarser.withColumn("_alike", alike).where(F.col("_alike") >= k)
    # Written out in blocks, which are dealt to all tasks before they become single records.
    blocks = released.select(*traits, *kept, "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(ROWS_AT_ONCE))).alias("at"))
    size = F.least(F.lit(ROWS_AT_ONCE), F.col("n") - F.col("at")).cast("int")
    return blocks.repartition("at", *traits, *kept).select(
        *traits, *kept, F.explode(F.array_repeat(F.lit(0), size)).alias("_one")
    ).drop("_one")


DEIDENTIFIED_PERSON_RELEASE_SQL = f"""
WITH p AS (
  SELECT CASE WHEN regexp_full_match(trim(PRSN_AGE), '[0-9]{{1,3}}') THEN try_cast(trim(PRSN_AGE) AS INT) // 10 * 10 END AS age_band,
         upper(trim(PRSN_GNDR_ID)) AS sex, upper(trim(PRSN_ETHNICITY_ID)) AS ethnicity,
         CASE WHEN regexp_matches(DRVR_ZIP, '^[0-9]{{5}}') THEN DRVR_ZIP[1:3] END AS zip_area, PRSN_INJRY_SEV_ID, PRSN_AIRBAG_ID
  FROM ({DEDUP_PERSONS_SQL})),
q AS (SELECT * EXCLUDE (zip_area), CASE WHEN count(*) OVER (PARTITION BY age_band, sex, ethnicity, zip_area) >= 10 THEN zip_area END AS zip_area
      FROM p),
r AS (SELECT *, count(*) OVER (PARTITION BY age_band, sex, ethnicity, zip_area) AS n FROM q)
SELECT age_band, sex, ethnicity, zip_area, PRSN_INJRY_SEV_ID, PRSN_AIRBAG_ID FROM r WHERE n >= 10
"""
