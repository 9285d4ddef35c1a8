"""Runnable jobs: each takes a session and the folder holding the crash tables.

The folder holds ``units``, ``primary_person``, ``charges`` and ``damages``
stored as ``<folder>/<table>.parquet`` (see :func:`roadlens.sources.folder_sources`
for text exports). Every job reads whole tables and returns a DataFrame; only
results of a few rows are ever collected on the driver.

Jobs that store a table take its ``destination``. Without one it has a fixed
place for each input folder under the session's state folder, where a new run
replaces what the last one stored.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import analyses as A
from roadlens.plans import approx as X
from roadlens.plans import audits as U
from roadlens.plans import collisions as V
from roadlens.plans import derived as D
from roadlens.plans import quality as Q
from roadlens.plans import odds as O
from roadlens.plans import publishing as P
from roadlens.plans import releases as L
from roadlens.plans import reports as R
from roadlens.plans import steps as T
from roadlens.plans import summaries as S
from roadlens.schema import CHARGES, DAMAGES, PERSONS, UNITS
from roadlens.schema import REQUIRED_COLUMNS
from roadlens.session import state_folder
from roadlens.sources import CrashTables, folder_sources, load_table, read_result, replace_table
from roadlens.sources import sink_csv as write_csv
from roadlens.sources import sink_parquet as write_parquet
from roadlens.sources.catalog import read_csv, read_parquet


def _units(spark, folder):
    return load_table(spark, folder, UNITS)


def _persons(spark, folder):
    return load_table(spark, folder, PERSONS)


def _charges(spark, folder):
    return load_table(spark, folder, CHARGES)


def _damages(spark, folder):
    return load_table(spark, folder, DAMAGES)


# ---------------------------------------------------------------- analyses


def male_fatality_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.male_fatality_crashes(_persons(spark, folder))


def charged_two_wheelers(spark: SparkSession, folder: str) -> DataFrame:
    return A.charged_two_wheelers(_units(spark, folder), _charges(spark, folder))


def top_makes_airbag_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_makes_airbag_fatalities(_units(spark, folder), _persons(spark, folder))


def licensed_hit_and_run_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return A.licensed_hit_and_run_vehicles(_persons(spark, folder), _charges(spark, folder))


def top_state_male_only_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_state_male_only_crashes(_units(spark, folder), _persons(spark, folder))


def makes_by_casualty_rank(spark: SparkSession, folder: str) -> DataFrame:
    return A.makes_by_casualty_rank(_units(spark, folder))


def top_ethnicity_per_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_ethnicity_per_body_style(_units(spark, folder), _persons(spark, folder))


def top_alcohol_zip_codes(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_alcohol_zip_codes(_units(spark, folder), _persons(spark, folder))


def severe_insured_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.severe_insured_crashes(_units(spark, folder), _damages(spark, folder))


def top_speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_speeding_makes(_units(spark, folder), _persons(spark, folder), _charges(spark, folder))


def top_offence_states(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_offence_states(_units(spark, folder), _charges(spark, folder))


def top_vehicle_colours(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_vehicle_colours(_units(spark, folder))


def licensed_speeding_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return A.licensed_speeding_drivers(_persons(spark, folder), _charges(spark, folder))


def alcohol_zip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.alcohol_zip_counts(_units(spark, folder), _persons(spark, folder))


def male_only_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.male_only_crashes(_persons(spark, folder))


def licensed_driver_keys(spark: SparkSession, folder: str) -> DataFrame:
    return A.licensed_driver_keys(_persons(spark, folder))


def speeding_charges(spark: SparkSession, folder: str) -> DataFrame:
    return A.speeding_charges(_charges(spark, folder))


def _all(spark, folder) -> CrashTables:
    return CrashTables.from_folder(spark, folder)


# ------------------------------------------------------------ derived views


def unit_damage_levels(spark: SparkSession, folder: str) -> DataFrame:
    return D.unit_damage_levels(_units(spark, folder))


def unit_casualties(spark: SparkSession, folder: str) -> DataFrame:
    return D.unit_casualties(_units(spark, folder))


def car_units(spark: SparkSession, folder: str) -> DataFrame:
    return D.car_units(_units(spark, folder))


def leaving_scene_charges(spark: SparkSession, folder: str) -> DataFrame:
    return D.leaving_scene_charges(_charges(spark, folder))


def charged_units(spark: SparkSession, folder: str) -> DataFrame:
    return D.charged_units(_units(spark, folder), _charges(spark, folder))


def crashes_without_property_damage(spark: SparkSession, folder: str) -> DataFrame:
    return D.crashes_without_property_damage(_units(spark, folder), _damages(spark, folder))


def _inputs(folder: str) -> list[str]:
    return [s.path for s in folder_sources(folder).values()]


def _place(spark: SparkSession, folder: str, name: str) -> str:
    """Where a job keeps what it makes of ``folder`` unless told otherwise."""
    return posixpath.join(state_folder(spark), "tables", name, hashlib.sha256(folder.encode()).hexdigest()[:16])


def _stored(spark: SparkSession, folder: str, name: str, df: DataFrame, destination: str | None) -> DataFrame:
    """Stores ``df`` as the newest version of a table and reads it back."""
    return replace_table(df, destination or _place(spark, folder, name), _inputs(folder))


def unit_person_wide(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """The wide person-vehicle table, stored as Parquet."""
    wide = D.unit_person_wide(_units(spark, folder), _persons(spark, folder))
    return _stored(spark, folder, "unit-person-wide", wide, destination)


def publish_clean_crash_tables(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Stores the publishable crash tables, and counts what was set aside per key."""
    place = destination or _place(spark, folder, "published")
    return P.publish_clean_crash_tables(spark, _all(spark, folder), place, _inputs(folder))


# ------------------------------------------------------------ data quality


def validate_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    frames = {}
    for table, source in folder_sources(folder).items():
        reader = read_parquet if source.format == "parquet" else read_csv
        frames[table] = reader(spark, source)
    return Q.validate_required_columns(spark, frames)


def fill_missing_markers(spark: SparkSession, folder: str) -> DataFrame:
    return Q.fill_missing_markers(_units(spark, folder))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.missing_value_profile(_all(spark, folder).by_name())


def unit_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unit_key_conflicts(_units(spark, folder))


def person_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.person_key_conflicts(_persons(spark, folder))


def dedup_units(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """The clean units table, stored as Parquet."""
    return _stored(spark, folder, "clean-units", Q.dedup_units(_units(spark, folder)), destination)


def dedup_persons(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """The clean person table, stored as Parquet."""
    return _stored(spark, folder, "clean-persons", Q.dedup_persons(_persons(spark, folder)), destination)


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.exact_duplicate_rows(_all(spark, folder).by_name())


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return Q.orphan_references(_all(spark, folder).by_name())


def driver_role_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.driver_role_audit(_persons(spark, folder))


# ------------------------------------------------------------ summaries


def crash_summary(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """The per-crash fact table, stored as Parquet."""
    t = _all(spark, folder)
    facts = S.crash_summary(t.units, t.persons, t.charges, t.damages)
    return _stored(spark, folder, "crash-summary", facts, destination)


# ------------------------------------------------------------ studies


def two_vehicle_collision_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return V.two_vehicle_collision_matrix(_units(spark, folder))


def driver_death_odds(spark: SparkSession, folder: str) -> DataFrame:
    return O.driver_death_odds(_units(spark, folder), _persons(spark, folder))


def make_crash_protection(spark: SparkSession, folder: str) -> DataFrame:
    return O.make_crash_protection(_units(spark, folder))


def make_airbag_failure_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return O.make_airbag_failure_ratio(_units(spark, folder), _persons(spark, folder))


def charged_vehicle_share_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return S.charged_vehicle_share_by_body_style(_units(spark, folder), _charges(spark, folder))


def deidentified_person_release(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Person records that single nobody out, stored as Parquet."""
    released = L.deidentified_person_release(_persons(spark, folder))
    return _stored(spark, folder, "released-persons", released, destination)


def offences_charged_together(spark: SparkSession, folder: str) -> DataFrame:
    return U.offences_charged_together(_charges(spark, folder))


def state_offence_profile(spark: SparkSession, folder: str) -> DataFrame:
    return S.state_offence_profile(_units(spark, folder), _charges(spark, folder))


def make_casualty_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return S.make_casualty_ranking(_units(spark, folder))


def top_make_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return S.top_make_per_state(_units(spark, folder))


def male_fatality_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return S.male_fatality_distribution(_persons(spark, folder))


def body_style_casualties(spark: SparkSession, folder: str) -> DataFrame:
    return S.body_style_casualties(_units(spark, folder))


def analysis_headlines(spark: SparkSession, folder: str) -> DataFrame:
    t = _all(spark, folder)
    return S.analysis_headlines(t.units, t.persons, t.charges, t.damages)


def ranked_headline_lists(spark: SparkSession, folder: str) -> DataFrame:
    return S.ranked_headline_lists(_all(spark, folder))


# ------------------------------------------------------------ approximate


def approx_distinct_crashes_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_crashes_by_state(_units(spark, folder))


def approx_top_driver_zips(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_top_driver_zips(_persons(spark, folder))


def approx_model_year_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_model_year_quartiles(_units(spark, folder))


# ------------------------------------------------------------ audits


def charge_wording_profile(spark: SparkSession, folder: str) -> DataFrame:
    return U.charge_wording_profile(_charges(spark, folder))


def plate_licence_state_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return U.plate_licence_state_mismatch(_units(spark, folder), _persons(spark, folder))


def hit_and_run_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    return U.hit_and_run_flag_audit(_units(spark, folder), _charges(spark, folder))


# ------------------------------------------------------------ sources and sinks


SCAN_CRASH_PARQUET_SQL = "SELECT " + ", ".join(REQUIRED_COLUMNS[PERSONS]) + " FROM primary_person"
SINK_CSV_SQL = (
    "SELECT coalesce(CRASH_ID, 'NA') AS CRASH_ID, coalesce(UNIT_NBR, 'NA') AS UNIT_NBR, "
    "coalesce(PRSN_NBR, 'NA') AS PRSN_NBR, coalesce(CHARGE, 'NA') AS CHARGE, "
    "coalesce(CITATION_NBR, 'NA') AS CITATION_NBR FROM charges"
)
SINK_PARQUET_SQL = (
    "SELECT coalesce(CRASH_ID, 'NA') AS CRASH_ID, coalesce(DAMAGED_PROPERTY, 'NA') AS DAMAGED_PROPERTY "
    "FROM damages"
)


def scan_crash_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The person table from Parquet, required columns as strings, every row kept."""
    return _persons(spark, folder).select(*REQUIRED_COLUMNS[PERSONS])


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the charges table as headed text to a fresh folder and reads it back."""
    source = folder_sources(folder)[CHARGES]
    dest = R.new_run_folder(spark, "sink-csv")
    write_csv(load_table(spark, folder, CHARGES), dest, inputs=[source.path])
    return read_result(spark, dest)


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the damages table as Parquet to a fresh folder and reads it back."""
    source = folder_sources(folder)[DAMAGES]
    dest = R.new_run_folder(spark, "sink-parquet")
    write_parquet(load_table(spark, folder, DAMAGES), dest, inputs=[source.path])
    return read_result(spark, dest, "parquet")


# ------------------------------------------------------------ reports


def report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All ten analyses over the folder's tables, each written as text to a fresh folder."""
    run = R.new_run_folder(spark, "report-batch")
    return R.report_batch(
        spark, folder_sources(folder), R.scratch_destinations(f"{run}/out"), state=f"{run}/state"
    )


def report_single(spark: SparkSession, folder: str, choice: str = "all") -> DataFrame:
    """The analyses a report choice selects (default all), written to a fresh folder."""
    run = R.new_run_folder(spark, "report-single")
    return R.report_single(
        spark, choice, folder_sources(folder), R.scratch_destinations(f"{run}/out"), state=f"{run}/state"
    )


# ------------------------------------------------------------ single steps


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return T.project_columns(_persons(spark, folder))


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    return T.derive_column(_persons(spark, folder))


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    return T.filter_equals(_persons(spark, folder))


def filter_known(spark: SparkSession, folder: str) -> DataFrame:
    return T.filter_known(_units(spark, folder))


def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    return T.filter_range(_units(spark, folder))


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    return T.filter_in(_units(spark, folder))


def filter_not_in(spark: SparkSession, folder: str) -> DataFrame:
    return T.filter_not_in(_persons(spark, folder))


def filter_and_or(spark: SparkSession, folder: str) -> DataFrame:
    return T.filter_and_or(_units(spark, folder))


def join_units_persons(spark: SparkSession, folder: str) -> DataFrame:
    return T.join_units_persons(_units(spark, folder), _persons(spark, folder))


def match_on_unit(spark: SparkSession, folder: str) -> DataFrame:
    return T.match_on_unit(_units(spark, folder), _charges(spark, folder))


def match_on_person(spark: SparkSession, folder: str) -> DataFrame:
    return T.match_on_person(_persons(spark, folder), _charges(spark, folder))


def match_on_crash(spark: SparkSession, folder: str) -> DataFrame:
    return T.match_on_crash(_units(spark, folder), _persons(spark, folder))


def match_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return T.match_top_values(_units(spark, folder), _charges(spark, folder))


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.group_count(_units(spark, folder))


def group_count_non_null(spark: SparkSession, folder: str) -> DataFrame:
    return T.group_count_non_null(_persons(spark, folder))


def group_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return T.group_count_distinct(_persons(spark, folder))


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    return A.casualty_totals(_units(spark, folder))


def group_any(spark: SparkSession, folder: str) -> DataFrame:
    return T.group_any(_persons(spark, folder))


def group_having(spark: SparkSession, folder: str) -> DataFrame:
    return T.group_having(_persons(spark, folder))


def headline_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.headline_count(_persons(spark, folder))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return T.distinct_rows(_units(spark, folder))


def one_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return T.one_row_per_key(_units(spark, folder))


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    return T.sort_rows(_units(spark, folder), _persons(spark, folder))


def text_upper(spark: SparkSession, folder: str) -> DataFrame:
    return T.text_upper(_units(spark, folder))


def text_trim(spark: SparkSession, folder: str) -> DataFrame:
    return T.text_trim(_persons(spark, folder))


def text_matches(spark: SparkSession, folder: str) -> DataFrame:
    return T.text_matches(_charges(spark, folder))


def lenient_int(spark: SparkSession, folder: str) -> DataFrame:
    return T.lenient_int(_persons(spark, folder))
