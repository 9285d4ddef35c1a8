"""Merging amended vehicle records into a clean units table.

A clean units table holds one row per unit key. Amended records arrive later
with a version number; for each unit key the amendment with the highest
version replaces the clean row, and amendments for unseen keys add rows.
Both sides are shuffled once on the unit key (an anti join and a union, no
row multiplication), so the merge scales with the tables and keeps working
when one crash holds millions of unit numbers. The result is written to a
new location; a table is never overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators import first_per_key
from roadlens.schema import UNIT_KEY
from roadlens.sources.sinks import store_table

VERSION = "AMENDMENT_VERSION"


def latest_amendments(amendments: DataFrame, version: str = VERSION) -> DataFrame:
    """One amendment per unit key: the highest version, ties by the other columns ascending."""
    columns = [c for c in amendments.columns if c != version]
    ranked = amendments.withColumn("__newest_first", -F.col(version).cast("long"))
    return first_per_key(ranked, UNIT_KEY, ["__newest_first", *columns]).select(*columns, version)


def upsert_unit_amendments(clean: DataFrame, amendments: DataFrame, version: str = VERSION) -> DataFrame:
    """The clean table with every amended unit key replaced by its newest amendment.

    Where the clean table has a ``version`` column, as :func:`store_upserted`
    writes it, an amendment older than the row in place changes nothing.
    """
    newest = latest_amendments(amendments, version)
    if version in clean.columns:
        current = clean.where(F.col(version).isNotNull()).select(*UNIT_KEY, F.col(version).alias("__current"))
        newest = newest.join(current, UNIT_KEY, "left").where(F.expr(f"__current is null or `{version}` >= __current"))
    newest = newest.select(*clean.columns)
    untouched = clean.join(newest.select(*UNIT_KEY), UNIT_KEY, "left_anti")
    return untouched.unionByName(newest)


def store_upserted(clean: DataFrame, amendments: DataFrame, destination: str, inputs=(), version: str = VERSION) -> str:
    """Writes the merged table as Parquet to ``destination`` (never one of ``inputs``).

    Each row keeps its version, NULL if never amended, for the next merge.
    """
    if version not in clean.columns:
        clean = clean.withColumn(version, F.lit(None).cast("long"))
    return store_table(upsert_unit_amendments(clean, amendments, version), destination, inputs)
