"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadlens.session import state_folder
from roadlens.sources.buckets import bucketed, discard

# Folders that operators have filled in this process and may still read.
_MADE: list[str] = []


def discard_intermediate(spark: SparkSession) -> None:
    """Deletes what operators have stored since the last call, for steps whose results are written.

    DataFrames that such operators returned can't be read any more. What is
    stored from now on goes to folders of its own, to be deleted by the next call.
    """
    while _MADE:
        discard(spark, _MADE.pop())
    _new_state_folder(spark)


def _new_state_folder(spark: SparkSession) -> str:
    folder = state_folder(spark)  # also directs checkpoints to a new folder
    _MADE.append(spark.sparkContext.getCheckpointDir())
    return folder


def stored_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` written once, compressed and bucketed by ``key``, and read again.

    Later joins and groups on ``key`` find the rows in place and move only
    their other side. The files lie under the session's checkpoint folder.
    """
    spark = rows.sparkSession
    folder = f"{_new_state_folder(spark)}/stored_{uuid.uuid4().hex}"
    _MADE.append(folder)
    return bucketed(rows, [key], folder)
