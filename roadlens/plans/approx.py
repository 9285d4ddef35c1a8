"""Dashboard figures with bounded error, for very large inputs.

Each figure states the error it allows, and each uses the cheapest Spark
aggregate that meets that bound at any scale:

* distinct crashes per plate state: HyperLogLog++ sketches (a few KB per
  state and task) instead of shuffling every (state, crash) pair;
* model-year quartiles per make: Greenwald-Khanna summaries from
  ``percentile_approx`` instead of sorting every make's years;
* top driver ZIP codes: counted exactly. A 1% bound per ZIP would need
  HyperLogLog sketches of hundreds of KB for each of tens of thousands of
  ZIPs, which costs more than the exact two-stage distinct count (one shuffle
  of driver keys combined map-side, then a partial count per ZIP).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import is_known, is_normalised_driver
from roadlens.operators import first_per_key_all_columns, top_k
from roadlens.schema import PERSON_KEY, UNIT_KEY

# Relative standard deviation of the distinct-crash sketches: a 5% bound is
# five standard deviations.
CRASH_SKETCH_RSD = 0.01
# Rank accuracy of the quartile summaries: rank error at most n / accuracy.
QUARTILE_ACCURACY = 10_000


def approx_distinct_crashes_by_state(units: DataFrame, rsd: float = CRASH_SKETCH_RSD) -> DataFrame:
    """Estimated distinct crashes per plate state (every state listed exactly)."""
    return units.groupBy("VEH_LIC_STATE_ID").agg(
        F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("crashes")
    )


APPROX_DISTINCT_CRASHES_BY_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, CAST(count(DISTINCT CRASH_ID) AS DOUBLE) AS crashes
FROM units GROUP BY VEH_LIC_STATE_ID
"""


def driver_zip_counts(persons: DataFrame) -> DataFrame:
    """Distinct person keys of normalised drivers per ZIP, ``NA`` and NULL left out."""
    return (
        persons.where(is_normalised_driver() & is_known("DRVR_ZIP"))
        .select(*PERSON_KEY, "DRVR_ZIP")
        .distinct()
        .groupBy("DRVR_ZIP")
        .agg(F.count(F.lit(1)).cast("double").alias("drivers"))
    )


def approx_top_driver_zips(persons: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` driver ZIP codes with the most drivers, and their counts."""
    return top_k(driver_zip_counts(persons), k, "drivers", "DRVR_ZIP")


APPROX_TOP_DRIVER_ZIPS_SQL = """
SELECT DRVR_ZIP, CAST(count(*) AS DOUBLE) AS drivers FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_ZIP FROM primary_person
  WHERE upper(trim(PRSN_TYPE_ID)) = 'DRIVER' AND DRVR_ZIP <> 'NA')
GROUP BY DRVR_ZIP
ORDER BY drivers DESC, DRVR_ZIP ASC NULLS LAST
LIMIT 10
"""


def approx_model_year_quartiles(units: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of model year per make, over the clean units table.

    A year counts when, trimmed, it is digits. Each quartile is a year that
    occurs for the make; ``vehicles`` is the exact number of counted years.
    """
    year = F.trim("VEH_MOD_YEAR")
    years = (
        first_per_key_all_columns(units, UNIT_KEY)
        .where(year.rlike(r"\A[0-9]+\z"))
        .select("VEH_MAKE_ID", year.try_cast("int").alias("year"))
        .where(F.col("year").isNotNull())
    )
    q = F.percentile_approx("year", [0.25, 0.5, 0.75], accuracy)
    return (
        years.groupBy("VEH_MAKE_ID")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("vehicles"))
        .select(
            "VEH_MAKE_ID",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
            "vehicles",
        )
    )
