"""Streaming jobs on small made-up file arrivals, across stops and restarts."""

from __future__ import annotations

import os
from roadlens.plans import summaries as S
from roadlens.schema import CHARGES, EXPORT_COLUMNS, PERSONS, UNITS
from roadlens.streaming import  live
from roadlens.streaming.sources import read_stream, table_schema


def _unit(crash, unit, style="PASSENGER CAR, 4-DOOR", dmg1="DAMAGED 6", fin="LIABILITY INSURANCE",
          colour="WHI", inj="1", dth="0"):
    values = {c: None for c in EXPORT_COLUMNS[UNITS]}
    values.update(
        CRASH_ID=crash, UNIT_NBR=unit, VEH_BODY_STYL_ID=style, VEH_DMAG_SCL_1_ID=dmg1, VEH_DMAG_SCL_2_ID="NA",
        FIN_RESP_TYPE_ID=fin, VEH_COLOR_ID=colour, TOT_INJRY_CNT=inj, DEATH_CNT=dth, VEH_MAKE_ID="FORD",
    )
    return tuple(values[c] for c in EXPORT_COLUMNS[UNITS])


def _person(crash, unit, prsn, gender="MALE", death="1"):
    values = {c: None for c in EXPORT_COLUMNS[PERSONS]}
    values.update(CRASH_ID=crash, UNIT_NBR=unit, PRSN_NBR=prsn, PRSN_GNDR_ID=gender, DEATH_CNT=death)
    return tuple(values[c] for c in EXPORT_COLUMNS[PERSONS])


def _land(spark, table, rows, folder):
    spark.createDataFrame(rows, table_schema(table)).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    query.stop()


def test_male_fatalities_and_colours_survive_restart(spark, scratch):
    persons_in, units_in = os.path.join(scratch, "p"), os.path.join(scratch, "u")
    # Made-up people: three dead males in crash 7, one of them repeated in a later file.
    _land(spark, PERSONS, [_person("7", "1", "1"), _person("7", "1", "2")], persons_in)
    _land(spark, UNITS, [_unit("7", "1", colour="RED"), _unit("7", "2", colour=None)], units_in)
    for wave in (0, 1):
        if wave == 1:
            _land(spark, PERSONS, [_person("7", "1", "1"), _person("7", "2", "1")], persons_in)
            _land(spark, UNITS, [_unit("7", "1", colour="RED"), _unit("8", "1", colour="RED")], units_in)
        _run(live.start_male_fatality_crashes(read_stream(spark, PERSONS, persons_in),
                                              os.path.join(scratch, "m"), os.path.join(scratch, "mck")))
        _run(live.start_vehicle_colour_counts(read_stream(spark, UNITS, units_in),
                                              os.path.join(scratch, "c"), os.path.join(scratch, "cck")))
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "m")).collect()] == [("7", 3)]
    colours = {r.VEH_COLOR_ID: r.total_use for r in spark.read.parquet(os.path.join(scratch, "c")).collect()}
    assert colours == {"RED": 2, None: 1}


def test_charged_motorcycles_pair_in_any_order(spark, scratch):
    units_in, charges_in = os.path.join(scratch, "u"), os.path.join(scratch, "c")
    # Made-up records: a charge arrives before its motorcycle, another after.
    _land(spark, UNITS, [_unit("1", "1", style="MOTORCYCLE")], units_in)
    _land(spark, CHARGES, [("2", "1", "1", "X", None)], charges_in)
    for wave in (0, 1):
        if wave == 1:
            _land(spark, UNITS, [_unit("2", "1", style="POLICE MOTORCYCLE"), _unit("3", "1", style="MOTORCYCLE ")],
                  units_in)
            _land(spark, CHARGES, [("1", "1", "1", None, None), ("1", "1", "2", "Y", None), ("3", "1", "1", "Z", None)],
                  charges_in)
        _run(live.start_charged_two_wheelers(read_stream(spark, UNITS, units_in), read_stream(spark, CHARGES, charges_in),
                                             os.path.join(scratch, "out"), os.path.join(scratch, "ck")))
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "out")).collect())
    assert got == [("1", "1"), ("2", "1")]


def test_state_partitions_setting_is_restored(spark):
    from roadlens.streaming import state_partitions

    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with state_partitions(spark, 3):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
