"""Risks compared with everything else held equal."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import damage_level, is_alcohol_positive, is_car, is_exact_driver, is_known, whole_number
from roadlens.operators import first_per_key_all_columns
from roadlens.plans.analyses import SQL_IS_CAR, SQL_LEVEL
from roadlens.plans.collisions import opponents
from roadlens.plans.quality import DEDUP_PERSONS_SQL, DEDUP_UNITS_SQL
from roadlens.schema import PERSON_KEY, UNIT_KEY

TRAITS = ("airbag_not_deployed", "alcohol_positive", "male", "car")


def _lowest(loss: Callable, slope_and_curve: Callable, weights: np.ndarray) -> np.ndarray:
    """Where ``loss``, which has a single lowest point, is lowest. Newton steps are halved until they improve it."""
    for _ in range(100):
        slope, curve = slope_and_curve(weights)
        step = np.linalg.solve(curve, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-12:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def fit_log_odds(traits: np.ndarray, people: np.ndarray, deaths: np.ndarray) -> np.ndarray:
    """Intercept and one coefficient per trait that explain ``deaths`` among ``people``.

    Each row is one combination of traits. Maximises the log-likelihood less
    half the sum of the squared coefficients; the intercept is free. Both
    outcomes must occur.
    """
    x = np.column_stack([np.ones(len(people)), traits]).astype(float)
    penalty = np.array([0.0] + [1.0] * traits.shape[1])
    weights = np.zeros(x.shape[1])
    weights[0] = np.log(deaths.sum() / (people - deaths).sum())

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return people @ np.logaddexp(0, z) - deaths @ z + penalty @ (w * w) / 2

    def slope_and_curve(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-x @ w))
        return (
            x.T @ (people * chance - deaths) + penalty * w,
            (x.T * (people * chance * (1 - chance))) @ x + np.diag(penalty),
        )

    return _lowest(loss, slope_and_curve, weights)


def fit_strengths(met: np.ndarray, won: np.ndarray) -> np.ndarray:
    """One score per contestant, so that the log-odds of i beating j are score i minus score j.

    ``met[i, j]`` is how often the two met, ``won[i, j]`` how often i won.
    Maximises the log-likelihood less half the sum of the squared scores, which
    keeps the scores of those who always won finite.
    """
    gaps = lambda scores: scores[:, None] - scores[None, :]

    def loss(scores: np.ndarray) -> float:
        return (won * np.logaddexp(0, -gaps(scores))).sum() + scores @ scores / 2

    def slope_and_curve(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-gaps(scores)))
        spread = met * chance * (1 - chance)
        return (met * chance - won).sum(1) + scores, np.diag(spread.sum(1) + 1) - spread

    return _lowest(loss, slope_and_curve, np.zeros(len(met)))


def driver_traits(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Drivers and deaths among them for every combination of traits: 16 rows at most.

    Drivers are clean person rows with the exact role and a readable death
    count. They rode in a car if the clean row of their unit key says so.
    """
    drivers = first_per_key_all_columns(persons, PERSON_KEY).where(
        is_exact_driver() & whole_number("DEATH_CNT", "double").isNotNull()
    )
    cars = first_per_key_all_columns(units, UNIT_KEY).where(is_car()).select(*UNIT_KEY, F.lit(True).alias("_car"))
    conditions = {
        "airbag_not_deployed": F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED",
        "alcohol_positive": is_alcohol_positive(),
        "male": F.col("PRSN_GNDR_ID") == "MALE",
        "car": F.col("_car"),
    }
    return (
        drivers.join(cars, UNIT_KEY, "left")
        .groupBy(*[F.coalesce(conditions[t], F.lit(False)).cast("int").alias(t) for t in TRAITS])
        .agg(F.count(F.lit(1)).alias("drivers"), F.count_if(whole_number("DEATH_CNT", "double") == 1).alias("deaths"))
    )


def driver_death_odds(units: DataFrame, persons: DataFrame) -> DataFrame:
    """By what factor each trait changes a driver's odds of dying, the other traits held equal.

    One row per trait: the drivers who have it, the dead among them and the
    odds ratio. Spark counts drivers per combination of traits; only those few
    counts are fitted on the driver. Without both dead and surviving drivers
    there is nothing to compare, and no row.
    """
    spark = persons.sparkSession
    counts = [tuple(r) for r in driver_traits(units, persons).collect()]
    table = np.array(counts, float).reshape(-1, len(TRAITS) + 2)
    traits, people, deaths = table[:, :-2], table[:, -2], table[:, -1]
    rows = []
    if 0 < deaths.sum() < people.sum():
        weights = fit_log_odds(traits, people, deaths)[1:]
        rows = [
            (t, int(people @ traits[:, k]), int(deaths @ traits[:, k]), float(np.exp(weights[k])))
            for k, t in enumerate(TRAITS)
        ]
    return spark.createDataFrame(rows, "trait string, drivers bigint, deaths bigint, odds_ratio double")


def make_duels(units: DataFrame) -> DataFrame:
    """Per make and make it collided with: crashes, and those in which the first came off better.

    Counts crashes of exactly two vehicles of different known makes, with
    readable and different casualties. The vehicle with fewer came off better.
    """
    count = lambda side, c: whole_number(F.col(f"{side}.{c}"), "double")
    casualties = lambda side: count(side, "TOT_INJRY_CNT") + count(side, "DEATH_CNT")
    make, other = F.col("own.VEH_MAKE_ID"), F.col("other.VEH_MAKE_ID")
    return (
        opponents(units, ["VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT"])
        .where((make != "NA") & (other != "NA") & (make != other) & (casualties("own") != casualties("other")))
        .groupBy(make.alias("make"), other.alias("other_make"))
        .agg(
            F.count(F.lit(1)).alias("collisions"),
            F.count_if(casualties("own") < casualties("other")).alias("came_off_better"),
        )
    )


def make_crash_protection(units: DataFrame) -> DataFrame:
    """How well each make protects its people when two vehicles collide, given the makes it met.

    A plain share of collisions that went well would favour makes that mostly
    meet weak ones. Here each make has one score, fitted to all collisions at
    once; ``protection`` is e to that score, so 2 against 1 means odds of 2 to 1
    of coming off better. Spark counts collisions per pair of makes; only those
    counts are fitted on the driver. They grow with the code list of makes, not
    with the crashes.
    """
    duels = make_duels(units).collect()
    makes = sorted({d["make"] for d in duels})
    place = {make: at for at, make in enumerate(makes)}
    met, won = np.zeros((2, len(makes), len(makes)))
    for d in duels:
        pair = place[d["make"]], place[d["other_make"]]
        met[pair], won[pair] = d["collisions"], d["came_off_better"]
    protection = np.exp(fit_strengths(met, won)) if makes else []
    rows = [(m, int(met[k].sum()), int(won[k].sum()), float(protection[k])) for k, m in enumerate(makes)]
    return units.sparkSession.createDataFrame(
        rows, "VEH_MAKE_ID string, collisions bigint, came_off_better bigint, protection double"
    )


def make_airbag_failure_ratio(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Undeployed airbags per make against what the damage to its cars leads to expect.

    Cars of a known make count with their higher damage level. For each level,
    the share of all drivers whose airbag stayed undeployed is what any make
    should show; ``expected`` adds that share over the make's own drivers. A
    ``ratio`` above 1 means more failures than the damage explains.
    """
    cars = first_per_key_all_columns(units, UNIT_KEY).where(is_car() & is_known("VEH_MAKE_ID")).select(
        *UNIT_KEY, "VEH_MAKE_ID", F.greatest(damage_level("VEH_DMAG_SCL_1_ID"), damage_level("VEH_DMAG_SCL_2_ID")).alias("level")
    )
    failed = F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED"
    drivers = first_per_key_all_columns(persons, PERSON_KEY).where(
        is_exact_driver() & (failed | F.col("PRSN_AIRBAG_ID").startswith("DEPLOYED"))
    )
    per_level = (
        drivers.join(cars.where("level is not null"), UNIT_KEY)
        .groupBy("VEH_MAKE_ID", "level")
        .agg(F.count(F.lit(1)).alias("drivers"), F.count_if(failed).alias("undeployed"))
    )
    # Levels are few, makes per level too: this no longer grows with the crashes.
    shares = per_level.groupBy("level").agg((F.sum("undeployed") / F.sum("drivers")).alias("share"))
    return (
        per_level.join(shares, "level")
        .groupBy("VEH_MAKE_ID")
        .agg(
            F.sum("drivers").alias("drivers"), F.sum("undeployed").alias("undeployed"),
            F.sum(F.col("drivers") * F.col("share")).alias("expected"),
        )
        .withColumn("ratio", F.when(F.col("expected") > 0, F.col("undeployed") / F.col("expected")))
    )


MAKE_AIRBAG_FAILURE_RATIO_SQL = f"""
WITH cars AS (
  SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID,
         greatest({SQL_LEVEL.format('VEH_DMAG_SCL_1_ID')}, {SQL_LEVEL.format('VEH_DMAG_SCL_2_ID')}) AS level
  FROM ({DEDUP_UNITS_SQL}) WHERE {SQL_IS_CAR.format('VEH_BODY_STYL_ID')} AND VEH_MAKE_ID <> 'NA'),
d AS (
  SELECT VEH_MAKE_ID, level, (PRSN_AIRBAG_ID = 'NOT DEPLOYED')::INT AS failed
  FROM ({DEDUP_PERSONS_SQL}) JOIN cars USING (CRASH_ID, UNIT_NBR)
  WHERE level IS NOT NULL AND PRSN_TYPE_ID = 'DRIVER'
    AND (PRSN_AIRBAG_ID = 'NOT DEPLOYED' OR starts_with(PRSN_AIRBAG_ID, 'DEPLOYED')))
SELECT VEH_MAKE_ID, count(*) AS drivers, CAST(sum(failed) AS BIGINT) AS undeployed, sum(share) AS expected,
       CASE WHEN sum(share) > 0 THEN sum(failed) / sum(share) END AS ratio
FROM d JOIN (SELECT level, avg(failed) AS share FROM d GROUP BY level) USING (level)
GROUP BY VEH_MAKE_ID
"""
