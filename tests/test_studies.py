"""Collisions, odds and report changes on small made-up tables, answers worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import scale_folder

from roadlens import jobs
from roadlens.plans import changes, odds
from roadlens.plans.collisions import two_vehicle_collision_matrix
from roadlens.schema import PERSONS
from roadlens.sources import load_table


def test_collision_matrix_by_hand(spark):
    # Made-up crashes: 1 is a car against a van with a repeated row, 2 two cars, 3 has one vehicle, 4 has three.
    units = spark.createDataFrame(
        [("1", "1", "CAR", "2", "1"), ("1", "1", "CAR", "2", "1"), ("1", "2", None, "NA", " 3 "),
         ("2", "1", "CAR", "1", "0"), ("2", "2", "CAR", "4", "1\n"), ("3", "1", "CAR", "9", "9"),
         ("4", "1", "CAR", "9", "9"), ("4", "2", "CAR", "9", "9"), ("4", "3", "CAR", "9", "9")],
        "CRASH_ID string, UNIT_NBR string, VEH_BODY_STYL_ID string, TOT_INJRY_CNT string, DEATH_CNT string",
    )
    assert {tuple(r) for r in two_vehicle_collision_matrix(units).collect()} == {
        ("CAR", None, 1, 2, 1), (None, "CAR", 1, 0, 3), ("CAR", "CAR", 2, 5, 0),
    }


def slowly_fitted(traits, dead):
    """Plain gradient ascent over single people, for comparison."""
    x = np.column_stack([np.ones(len(dead)), traits])
    w = np.zeros(x.shape[1])
    penalty = np.array([0.0] + [1.0] * traits.shape[1])
    for _ in range(60_000):
        w += (x.T @ (dead - 1 / (1 + np.exp(-x @ w))) - penalty * w) * 2 / len(dead)
    return w


def test_odds_equal_those_of_a_slow_fit():
    rng = np.random.default_rng(1)
    traits = (rng.random((400, 4)) < [0.5, 0.1, 0.6, 0.9]).astype(float)
    dead = (rng.random(400) < 0.05 + 0.3 * traits[:, 0] * traits[:, 1] + 0.1 * traits[:, 2]).astype(float)
    combined, which = np.unique(traits, axis=0, return_inverse=True)
    fitted = odds.fit_log_odds(combined, np.bincount(which).astype(float), np.bincount(which, dead))
    assert np.exp(fitted) == pytest.approx(np.exp(slowly_fitted(traits, dead)), rel=1e-3)


def test_driver_death_odds(spark):
    folder = scale_folder("sf0.001")
    found = {r.trait: r for r in jobs.driver_death_odds(spark, folder).collect()}
    assert tuple(found) == odds.TRAITS
    assert found["airbag_not_deployed"].odds_ratio > 0 and found["male"].drivers >= found["male"].deaths
    units, persons = load_table(spark, folder, "units"), load_table(spark, folder, PERSONS)
    assert odds.driver_death_odds(units, persons.where("DEATH_CNT = '0'")).count() == 0


def test_make_protection_by_hand(spark):
    # Made-up crashes. A beats B three times in four; C beats D once. Left out: a tie, one make twice,
    # an unknown make, an unreadable count, three vehicles. Repeated rows change nothing.
    crashes = [(("A", "0"), ("B", "1"))] * 3 + [(("A", "2"), ("B", " 1 ")), (("D", "5"), ("C", "+1"))]
    crashes += [(("A", "1"), ("B", "01")), (("A", "0"), ("A", "1")), (("NA", "0"), ("B", "1")), ((None, "0"), ("B", "1"))]
    crashes += [(("A", "x"), ("B", "1")), (("A", "0"), ("B", "1"), ("B", "1"))]
    rows = [(str(k), str(n), make, hurt, "0") for k, c in enumerate(crashes) for n, (make, hurt) in enumerate(c)]
    schema = "CRASH_ID string, UNIT_NBR string, VEH_MAKE_ID string, TOT_INJRY_CNT string, DEATH_CNT string"
    units = spark.createDataFrame(rows + rows[:5], schema)
    found = {r[0]: tuple(r)[1:] for r in odds.make_crash_protection(units).collect()}
    assert {m: v[:2] for m, v in found.items()} == {"A": (4, 3), "B": (4, 1), "C": (1, 1), "D": (1, 0)}
    # With scores s and -s the slope is wins - meetings / (1 + exp(-2s)) - s = 0.
    for better, worse, met, won in (("A", "B", 4, 3), ("C", "D", 1, 1)):
        s = np.log(found[better][2])
        assert won - met / (1 + np.exp(-2 * s)) - s == pytest.approx(0, abs=1e-9)
        assert found[better][2] * found[worse][2] == pytest.approx(1)
    assert odds.make_crash_protection(units.limit(0)).count() == 0


def test_strengths_have_the_best_fit():
    rng = np.random.default_rng(2)
    met = np.triu(rng.integers(0, 2000, (30, 30)), 1)
    won = rng.binomial(met, 0.7)
    met, won = met + met.T, won + (met - won).T
    scores = odds.fit_strengths(met.astype(float), won.astype(float))
    chance = 1 / (1 + np.exp(scores[None, :] - scores[:, None]))
    assert (won - met * chance).sum(1) == pytest.approx(scores, abs=1e-6) and scores.sum() == pytest.approx(0, abs=1e-8)
