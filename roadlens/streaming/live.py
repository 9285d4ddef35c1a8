"""Answers kept current as records stream in, with Spark's own stateful operators.

Repeated rows can arrive at any time, so each job first drops rows whose key
it has already seen (``dropDuplicates`` with no watermark keeps every key in
the state store), then aggregates or joins. State and progress live in the
query's checkpoint, so a restart neither loses nor double-counts a row.
For large state, run with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).

Small answers (a list of crashes, counts per colour) are emitted whole on
every trigger and replace the target folder, which keeps the target equal to
the answer over all rows received so far. The charged-motorcycle list only
grows, so it is appended with the file sink's exactly-once log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import is_dead_male, is_two_wheeler
from roadlens.schema import PERSON_KEY, UNIT_KEY
from roadlens.streaming.sources import start


def _replace_target(target: str):
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return each_batch


def dead_males_per_crash(persons: DataFrame) -> DataFrame:
    """Streaming: distinct dead males per crash (repeated rows count once)."""
    return (
        persons.where(is_dead_male())
        .select(*PERSON_KEY)
        .dropDuplicates(PERSON_KEY)
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("people_involved"))
    )


def start_male_fatality_crashes(
    persons: DataFrame, target: str, checkpoint: str, more_than: int = 2, trigger: dict | None = None
):
    """Keeps ``target`` equal to the crashes with more than ``more_than`` dead males."""
    answer = dead_males_per_crash(persons).where(F.col("people_involved") > more_than)
    writer = (
        answer.writeStream.outputMode("complete")
        .foreachBatch(_replace_target(target))
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger)


def charged_two_wheeler_keys(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Streaming: unit keys of motorcycles with a charge, each emitted once.

    Both sides are cut to distinct unit keys first, so the stream-stream join
    matches each key at most once and never needs a de-dup after it. With no
    watermark, the join keeps both sides' keys, so a charge arriving long
    after its vehicle (or before it) still pairs.
    """
    bikes = units.where(is_two_wheeler()).select(*UNIT_KEY).dropDuplicates(UNIT_KEY)
    charged = charges.select(*UNIT_KEY).dropDuplicates(UNIT_KEY)
    return bikes.join(charged, UNIT_KEY, "inner")


def start_charged_two_wheelers(
    units: DataFrame, charges: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
):
    """Appends each newly charged motorcycle's unit key to the Parquet ``target``."""
    writer = (
        charged_two_wheeler_keys(units, charges)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger)


def colour_counts(units: DataFrame) -> DataFrame:
    """Streaming: distinct (unit key, colour) per colour."""
    return (
        units.select(*UNIT_KEY, "VEH_COLOR_ID")
        .dropDuplicates([*UNIT_KEY, "VEH_COLOR_ID"])
        .groupBy("VEH_COLOR_ID")
        .agg(F.count(F.lit(1)).alias("total_use"))
    )


def start_vehicle_colour_counts(units: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Keeps ``target`` equal to the vehicle count per colour over all rows received."""
    writer = (
        colour_counts(units)
        .writeStream.outputMode("complete")
        .foreachBatch(_replace_target(target))
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)
