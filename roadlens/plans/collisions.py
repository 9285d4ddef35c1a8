"""What happens when exactly two vehicles meet in a crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import whole_number
from roadlens.operators import first_per_key_all_columns
from roadlens.plans.analyses import SQL_NUMBER
from roadlens.plans.quality import DEDUP_UNITS_SQL
from roadlens.schema import UNIT_KEY


def opponents(units: DataFrame, columns: list[str]) -> DataFrame:
    """Both vehicles of every two-vehicle crash, as ``own`` and ``other`` structs of ``columns``.

    One row per unit key counts, the first comparing all columns. The two
    vehicles of a crash are its first and last unit number. That needs no join
    and combines before the shuffle, so a crash with a great many vehicles is
    one row by the time its count rules it out.
    """
    vehicle = F.struct(*columns)
    pairs = (
        first_per_key_all_columns(units, UNIT_KEY)
        .groupBy("CRASH_ID")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            F.min_by(vehicle, "UNIT_NBR").alias("one"),
            F.max_by(vehicle, "UNIT_NBR").alias("two"),
        )
        .where(F.col("vehicles") == 2)
    )
    sides = F.array(
        F.struct(F.col("one").alias("own"), F.col("two").alias("other")),
        F.struct(F.col("two").alias("own"), F.col("one").alias("other")),
    )
    return pairs.select("CRASH_ID", F.inline(sides))


def two_vehicle_collision_matrix(units: DataFrame) -> DataFrame:
    """Vehicles, injuries and deaths per body style and the body style it collided with.

    Styles are taken as stored, NULL and ``NA`` included. Casualties are those
    in the vehicles of the first style; unreadable counts add nothing. A crash
    between two vehicles of one style adds both to the same row.
    """
    total = lambda c: F.coalesce(F.sum(whole_number(F.col(f"own.{c}"), "bigint")), F.lit(0)).cast("bigint")
    return (
        opponents(units, ["VEH_BODY_STYL_ID", "TOT_INJRY_CNT", "DEATH_CNT"])
        .groupBy(
            F.col("own.VEH_BODY_STYL_ID").alias("VEH_BODY_STYL_ID"),
            F.col("other.VEH_BODY_STYL_ID").alias("other_body_style"),
        )
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            total("TOT_INJRY_CNT").alias("injuries"),
            total("DEATH_CNT").alias("deaths"),
        )
    )


TWO_VEHICLE_COLLISION_MATRIX_SQL = f"""
WITH kept AS ({DEDUP_UNITS_SQL}),
two AS (SELECT * FROM kept WHERE CRASH_ID IN (SELECT CRASH_ID FROM kept GROUP BY CRASH_ID HAVING count(*) = 2))
SELECT a.VEH_BODY_STYL_ID, b.VEH_BODY_STYL_ID AS other_body_style, count(*) AS vehicles,
       CAST(coalesce(sum({SQL_NUMBER.format('a.TOT_INJRY_CNT')}), 0) AS BIGINT) AS injuries,
       CAST(coalesce(sum({SQL_NUMBER.format('a.DEATH_CNT')}), 0) AS BIGINT) AS deaths
FROM two a JOIN two b ON a.CRASH_ID = b.CRASH_ID AND a.UNIT_NBR <> b.UNIT_NBR
GROUP BY ALL
"""
