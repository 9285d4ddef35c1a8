"""What changed between two runs of the report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources import read_result

EARLIER, LATER = 1, 2


def _published(spark: SparkSession, destinations: dict[str, str], fmt: str, run: int) -> DataFrame:
    """All rows of a run: ``analysis``, ``row`` (its values as text, in column order) and ``run``."""

    def one(name: str) -> DataFrame:
        df = read_result(spark, destinations[name], fmt)
        values = F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns])
        return df.select(F.lit(name).alias("analysis"), values.alias("row"), F.lit(run).alias("run"))

    return reduce(DataFrame.unionAll, [one(name) for name in destinations])


def report_changes(
    spark: SparkSession, earlier: dict[str, str], later: dict[str, str], fmt: str = "csv"
) -> DataFrame:
    """Result rows that only one of two report runs has.

    ``earlier`` and ``later`` map analyses to the destinations their results were
    written to in format ``fmt``. Results are compared as sets of whole rows, as
    published: ``added`` rows are only in the later run, ``removed`` ones only in
    the earlier. A changed count gives one of each; a changed rank gives none.
    ``first_value`` and ``second_value`` are the row's first two columns as text.

    Both runs are read once and meet in one grouping of equal rows, so the work
    grows with the results and not with the exports behind them.
    """
    unknown = set(earlier) ^ set(later)
    if unknown:
        raise ValueError(f"only one of the runs has {', '.join(sorted(unknown))}")
    rows = _published(spark, earlier, fmt, EARLIER).unionAll(_published(spark, later, fmt, LATER))
    return (
        rows.groupBy("analysis", "row").agg(F.bit_or("run").alias("runs"))
        .where(F.col("runs") != EARLIER | LATER)
        .select(
            "analysis", F.when(F.col("runs") == LATER, "added").otherwise("removed").alias("change"),
            F.get("row", F.lit(0)).alias("first_value"), F.get("row", F.lit(1)).alias("second_value"),
        )
    )

