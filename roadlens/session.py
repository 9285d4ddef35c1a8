"""Session settings the jobs are tuned for, and the shared folder for job state.

On a cluster the session is built by whoever submits the job; the jobs only
read settings from it. :func:`local_session` exists for running the library
on one machine (tests, trying it out).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution re-plans joins from runtime
# sizes, splits skewed shuffle partitions and merges small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def state_folder(spark: SparkSession) -> str:
    """The shared folder for job state: the session's ``spark.checkpoint.dir``.

    Report markers, stream checkpoints and lineage cuts live under it, so it
    must be visible to every executor (a distributed filesystem on a cluster).
    """
    return ensure_state_folder(spark)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_state_folder(spark: SparkSession, fallback: str | None = None) -> str:
    """The session's state folder, setting one only where none is configured.

    A configured setting is never replaced. Without one, a local-mode
    session gets ``fallback`` or a fresh temporary folder; a cluster session
    fails, since a machine-local folder is invisible to other executors.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        if fallback is None and not is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        folder = fallback or tempfile.mkdtemp(prefix="roadlens-state-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A single-machine session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("roadlens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
