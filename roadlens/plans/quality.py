"""Data-quality profiles of the raw exports, and clean one-row-per-key tables.

The exports repeat rows, repeat keys with different values, spell missing
data four ways and reference records that do not exist. These jobs measure
each of those, and :func:`dedup_units` / :func:`dedup_persons` produce clean
tables with a fixed, order-independent choice of row per key.

Each profile scans a table once and aggregates with map-side combining; the
outputs are a handful of rows per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from roadlens.functions import (
    fill_missing,
    is_exact_driver,
    is_loose_driver,
    is_normalised_driver,
)
from roadlens.operators import first_per_key_all_columns, not_matching_distinct, row_digest
from roadlens.schema import (
    CHARGES,
    CRASH_KEY,
    DAMAGES,
    EXPORT_COLUMNS,
    PERSON_KEY,
    PERSONS,
    REQUIRED_COLUMNS,
    TABLES,
    UNIT_KEY,
    UNITS,
)


def _q(name: str) -> str:
    return f'"{name}"'


def _c(name: str):
    return F.col(f"`{name}`")


# --------------------------------------------------------------------------
# required columns


def validate_required_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, required column): whether the table has it.

    Reads only the tables' schemas; values are not inspected.
    """
    rows = [
        (table, column, column in set(tables[table].columns))
        for table in TABLES
        for column in REQUIRED_COLUMNS[table]
    ]
    schema = StructType(
        [
            StructField("table", StringType(), False),
            StructField("column", StringType(), False),
            StructField("present", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------
# fill_missing_markers


def fill_missing_markers(units: DataFrame) -> DataFrame:
    """Every NULL string becomes ``NA``, as the sinks write it; nothing else changes."""
    return fill_missing(units)


FILL_MISSING_MARKERS_SQL = "SELECT " + ", ".join(
    f"coalesce({_q(c)}, 'NA') AS {_q(c)}" for c in EXPORT_COLUMNS[UNITS]
) + " FROM units"


# --------------------------------------------------------------------------
# missing_value_profile


def _profile_one(table: str, df: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, name in enumerate(df.columns):
        c = _c(name)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.count_if(c == "NA").alias(f"a{i}"),
            F.count_if(F.upper(F.trim(c)) == "UNKNOWN").alias(f"u{i}"),
            F.count_if(c.isNotNull() & (F.trim(c) == "")).alias(f"b{i}"),
        ]
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"a{i}").alias("na"),
                F.col(f"u{i}").alias("unknown"),
                F.col(f"b{i}").alias("blank"),
            )
            for i, name in enumerate(df.columns)
        ]
    )
    return (
        df.agg(*aggs)
        .select(F.col("__rows").alias("rows"), F.inline(per_column))
        .select(F.lit(table).alias("table"), "column", "rows", "nulls", "na", "unknown", "blank")
    )


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, and counts of NULL, ``NA``, ``UNKNOWN`` and blank.

    The four spellings are kept apart: ``UNKNOWN`` is matched trimmed and
    case-folded, blank is non-NULL text that is empty once trimmed, and
    ``NA`` must be exact. One scan per table.
    """
    frames = [_profile_one(t, tables[t]) for t in TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*) AS \"rows\", "
    f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {_q(c)} = 'NA') AS na, "
    f"count(*) FILTER (WHERE upper(trim({_q(c)})) = 'UNKNOWN') AS unknown, "
    f"count(*) FILTER (WHERE {_q(c)} IS NOT NULL AND trim({_q(c)}) = '') AS blank "
    f"FROM {t}"
    for t in TABLES
    for c in EXPORT_COLUMNS[t]
)


# --------------------------------------------------------------------------
# key conflicts


def key_conflicts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys recorded with at least two different rows: all rows, and how many differ.

    Rows are grouped on the digest of every column first (NULL equals NULL, text
    exact), then per key; both steps combine map-side.
    """
    variants = df.groupBy(*keys, row_digest(df.columns).alias("__row")).agg(F.count(F.lit(1)).alias("__n"))
    return (
        variants.groupBy(*keys)
        .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def unit_key_conflicts(units: DataFrame) -> DataFrame:
    """Unit keys recorded with more than one different row."""
    return key_conflicts(units, UNIT_KEY)


def person_key_conflicts(persons: DataFrame) -> DataFrame:
    """Person keys recorded with more than one different row."""
    return key_conflicts(persons, PERSON_KEY)


def _key_conflicts_sql(table: str, keys: list[str]) -> str:
    cols = ", ".join(_q(c) for c in EXPORT_COLUMNS[table])
    k = ", ".join(keys)
    return (
        f"SELECT {k}, CAST(sum(n) AS BIGINT) AS \"rows\", count(*) AS variants "
        f"FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL) "
        f"GROUP BY {k} HAVING count(*) >= 2"
    )


UNIT_KEY_CONFLICTS_SQL = _key_conflicts_sql(UNITS, UNIT_KEY)
PERSON_KEY_CONFLICTS_SQL = _key_conflicts_sql(PERSONS, PERSON_KEY)


# --------------------------------------------------------------------------
# clean tables


def dedup_units(units: DataFrame) -> DataFrame:
    """One row per unit key: the first comparing all columns in order, NULL last."""
    return first_per_key_all_columns(units, UNIT_KEY)


def dedup_persons(persons: DataFrame) -> DataFrame:
    """One row per person key: the first comparing all columns in order, NULL last.

    Person records take some thirty times their stored size once they are read.
    They are dealt into parts of even size first, so that what a task sorts
    does not depend on how much of a file it reads.
    """
    return first_per_key_all_columns(persons.hint("rebalance"), PERSON_KEY)


def _dedup_sql(table: str, keys: list[str]) -> str:
    cols = ", ".join(_q(c) for c in EXPORT_COLUMNS[table])
    order = ", ".join(f"{_q(c)} ASC NULLS LAST" for c in EXPORT_COLUMNS[table])
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {', '.join(keys)} ORDER BY {order}) AS rn FROM {table}) WHERE rn = 1"
    )


DEDUP_UNITS_SQL = _dedup_sql(UNITS, UNIT_KEY)
DEDUP_PERSONS_SQL = _dedup_sql(PERSONS, PERSON_KEY)


# --------------------------------------------------------------------------
# exact_duplicate_rows


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equals NULL) and repeats."""
    frames = []
    for t in TABLES:
        df = tables[t]
        counted = df.groupBy(row_digest(df.columns).alias("__row")).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(
            counted.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(t).alias("table"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS \"rows\", "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats"
    for t in TABLES
)


# --------------------------------------------------------------------------
# orphan_references


def _orphans(name: str, child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    per_key = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return not_matching_distinct(per_key, parent, keys).agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    ).select(F.lit(name).alias("relation"), "orphan_rows", "orphan_keys")


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (and distinct keys) that reference no record in the parent table.

    Both sides are cut to one row per key before they meet, so the bulk-report
    crash reaches the crash-keyed join as one row of each.
    """
    u, p, c, d = (tables[t] for t in (UNITS, PERSONS, CHARGES, DAMAGES))
    return (
        _orphans("primary_person->units", p, u, UNIT_KEY)
        .unionByName(_orphans("charges->primary_person", c, p, PERSON_KEY))
        .unionByName(_orphans("damages->units", d, u, CRASH_KEY))
    )


def _orphans_sql(name: str, child: str, parent: str, keys: list[str]) -> str:
    cond = " AND ".join(f"x.{k} = y.{k}" for k in keys)
    k = ", ".join(f"x.{k}" for k in keys)
    return (
        f"SELECT '{name}' AS relation, count(*) AS orphan_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {k} FROM {child} x "
        f"WHERE NOT EXISTS (SELECT 1 FROM {parent} y WHERE {cond}))) AS orphan_keys "
        f"FROM {child} x WHERE NOT EXISTS (SELECT 1 FROM {parent} y WHERE {cond})"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    [
        _orphans_sql("primary_person->units", PERSONS, UNITS, UNIT_KEY),
        _orphans_sql("charges->primary_person", CHARGES, PERSONS, PERSON_KEY),
        _orphans_sql("damages->units", DAMAGES, UNITS, CRASH_KEY),
    ]
)


# --------------------------------------------------------------------------
# driver_role_audit


DRIVER_DEFINITIONS = {
    "exact": is_exact_driver,
    "normalised": is_normalised_driver,
    "loose": is_loose_driver,
}


def driver_role_audit(persons: DataFrame) -> DataFrame:
    """Rows and person keys qualifying under each of the three driver rules.

    Counted per person key first (map-side combined), then summed, so one
    pass over the table serves all three rules.
    """
    names = list(DRIVER_DEFINITIONS)
    per_key = persons.groupBy(*PERSON_KEY).agg(
        *[F.count_if(DRIVER_DEFINITIONS[n]()).alias(n) for n in names]
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(f"{n}_rows") for n in names],
        *[F.count_if(F.col(n) > 0).alias(f"{n}_keys") for n in names],
    )
    per_rule = F.array(
        *[
            F.struct(
                F.lit(n).alias("definition"),
                F.col(f"{n}_rows").alias("rows"),
                F.col(f"{n}_keys").alias("person_keys"),
            )
            for n in names
        ]
    )
    return totals.select(F.inline(per_rule))


_DRIVER_SQL = {
    "exact": "PRSN_TYPE_ID = 'DRIVER'",
    "normalised": "upper(trim(PRSN_TYPE_ID)) = 'DRIVER'",
    "loose": "contains(upper(PRSN_TYPE_ID), 'DRIVER')",
}

DRIVER_ROLE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS definition, "
    f"(SELECT count(*) FROM primary_person WHERE {cond}) AS \"rows\", "
    f"(SELECT count(*) FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person WHERE {cond})) "
    f"AS person_keys"
    for n, cond in _DRIVER_SQL.items()
)


VALIDATE_REQUIRED_COLUMNS_SQL = (
    "WITH required(\"table\", \"column\") AS (VALUES "
    + ", ".join(f"('{t}', '{c}')" for t in TABLES for c in REQUIRED_COLUMNS[t])
    + ") SELECT \"table\", \"column\", EXISTS (SELECT 1 FROM information_schema.columns i "
    "WHERE i.table_name = required.\"table\" AND i.column_name = required.\"column\") AS present "
    "FROM required"
)
