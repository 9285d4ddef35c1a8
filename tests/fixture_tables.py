"""A tiny hand-made set of crash tables with answers worked out by hand.

All rows are made up for the tests. They put each awkward case in front of
the analyses: repeated rows, a unit key recorded with two body styles, NULL
against the ``NA`` marker, ``'01'`` as a death count, lower-case roles and
charges, a leading-zero ZIP and a crash with a damages row.
"""

from __future__ import annotations

import os

UNITS_CSV = """\
CRASH_ID,UNIT_NBR,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,TOT_INJRY_CNT,DEATH_CNT,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID
1,1,"PASSENGER CAR, 4-DOOR",FORD,WHI,TX,1,2,DAMAGED 5,NA,LIABILITY INSURANCE
1,1,"PASSENGER CAR, 4-DOOR",FORD,WHI,TX,1,2,DAMAGED 5,NA,LIABILITY INSURANCE
1,2,"PASSENGER CAR, 2-DOOR",HONDA,BLK,OK,0,1,DAMAGED 4,NO DAMAGE,LIABILITY INSURANCE
2,1,MOTORCYCLE,HONDA,RED,TX,1,0,DAMAGED 7,NA,LIABILITY INSURANCE
2,2,POLICE MOTORCYCLE,NA,BLK,NA,5,0,NA,NA,NA
3,1,POLICE CAR/TRUCK,DODGE,WHI,TX,1,0,NO DAMAGE,DAMAGED 6,proof of insurance
4,1,"PASSENGER CAR, 4-DOOR",TOYOTA,,TX,NA,2,DAMAGED 6,NA,LIABILITY INSURANCE
5,1,"PASSENGER CAR, 4-DOOR",NISSAN,BLK,OK,0,0,DAMAGED 7,NA,LIABILITY INSURANCE
5,1,BUS,CHEVROLET,BLK,OK,4,0,NA,NA,NA
6,1,,FORD,WHI,OK,0,0,NA,NA,NA
7,1,"PASSENGER CAR, 2-DOOR",FORD,NA,OK,0,0,DAMAGED 4,DAMAGED 4,LIABILITY INSURANCE
"""

PERSONS_CSV = """\
CRASH_ID,UNIT_NBR,PRSN_NBR,PRSN_TYPE_ID,PRSN_GNDR_ID,PRSN_ETHNICITY_ID,PRSN_AIRBAG_ID,PRSN_ALC_RSLT_ID,DEATH_CNT,DRVR_LIC_TYPE_ID,DRVR_ZIP
1,1,1,DRIVER,MALE,WHITE,NOT DEPLOYED,Positive,1,DRIVER LICENSE,07001
1,1,1,DRIVER,MALE,WHITE,NOT DEPLOYED,Positive,1,DRIVER LICENSE,07001
1,1,2,PASSENGER,MALE,BLACK,NOT DEPLOYED,NA,1,NA,NA
1,2,1,DRIVER,MALE,WHITE,DEPLOYED,Positive,1,UNKNOWN,NA
2,1,1,DRIVER OF MOTORCYCLE,MALE,WHITE,NA,Positive,0,UNLICENSED,78521
2,2,1,DRIVER,,BLACK,NA,NA,0,,
3,1,1,driver,UNKNOWN,UNKNOWN,NOT DEPLOYED,Positive,0,DRIVER LICENSE,78521
4,1,1,DRIVER,FEMALE,UNKNOWN,NOT DEPLOYED,Negative,01,DRIVER LICENSE,76010
5,1,1,DRIVER,FEMALE,BLACK,NOT DEPLOYED,Positive,NA,DRIVER LICENSE,78521
6,1,1,DRIVER,,,NA,NA,0,NA,NA
"""

CHARGES_CSV = """\
CRASH_ID,UNIT_NBR,PRSN_NBR,CHARGE
1,1,1,UNSAFE SPEED
1,1,1,LEAVING THE SCENE
1,2,1,LEAVING SCENE OF ACCIDENT
2,1,1,leaving accident
2,1,1,UNSAFE SPEED
3,1,1,UNSAFE SPEED
4,1,1,UNSAFE SPEED
5,1,1,unsafe speed
5,1,1,HIT AND RUN
"""

DAMAGES_CSV = """\
CRASH_ID
4
4
99
"""

CSV_BY_TABLE = {
    "units": UNITS_CSV,
    "primary_person": PERSONS_CSV,
    "charges": CHARGES_CSV,
    "damages": DAMAGES_CSV,
}

# Answers derived by hand from the rules each analysis states. Ranked answers
# are in rank order.
EXPECTED = {
    "male_fatality_crashes": [("1", 3)],
    "charged_two_wheelers": [("2", "1")],
    "top_makes_airbag_fatalities": [("FORD", 1), ("TOYOTA", 1)],
    "licensed_hit_and_run_vehicles": [("1", "1"), ("2", "1")],
    "top_state_male_only_crashes": [("TX", 2)],
    "makes_by_casualty_rank": [("FORD", 3), ("HONDA", 2), ("DODGE", 1)],
    "top_ethnicity_per_body_style": [
        ("BUS", "BLACK"),
        ("MOTORCYCLE", "WHITE"),
        ("PASSENGER CAR, 2-DOOR", "WHITE"),
        ("PASSENGER CAR, 4-DOOR", "BLACK"),
        ("POLICE CAR/TRUCK", "UNKNOWN"),
        ("POLICE MOTORCYCLE", "BLACK"),
        (None, None),
    ],
    "top_alcohol_zip_codes": [("78521", 2), ("07001", 1)],
    "severe_insured_crashes": [("1",), ("3",)],
    "top_speeding_makes": [("DODGE", 1), ("FORD", 1)],
    "top_offence_states": [("TX", 4), ("OK", 2)],
    "top_vehicle_colours": [("BLK", 3), ("WHI", 3), ("NA", 1), ("RED", 1), (None, 1)],
    "licensed_speeding_drivers": [("1", "1", "1"), ("3", "1", "1"), ("4", "1", "1")],
}

RANKED = {
    "top_makes_airbag_fatalities",
    "top_state_male_only_crashes",
    "makes_by_casualty_rank",
    "top_alcohol_zip_codes",
    "top_speeding_makes",
    "top_offence_states",
    "top_vehicle_colours",
}


def write_fixture_csv(folder: str) -> dict[str, str]:
    """Writes the four tables as ``<folder>/<table>.csv``; returns their paths."""
    paths = {}
    for table, text in CSV_BY_TABLE.items():
        path = os.path.join(folder, f"{table}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        paths[table] = path
    return paths
