"""Spark session helpers and the shared work folder.

Jobs that store tables (checkpoints, snapshots, embedding stores, streaming
sinks) write below one shared folder. On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir``; it is read from the session. Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def get_spark(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cohortlab") -> SparkSession:
    """A session configured the way the library expects: AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Image operators are the only Arrow users; a few hundred full-size images per batch.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# Fallback folders made for local sessions that name no checkpoint folder, one per application.
_LOCAL_FALLBACK: dict[str, str] = {}

WORK_DIR_KEY = "cohortlab.workDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local (tests, a laptop), a
    fresh folder is made once per application and used instead; on a cluster
    a missing setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="cohortlab-")
        root = _LOCAL_FALLBACK[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the library's work folder, e.g. ``work_path(spark, "snapshots", name)``.

    The work folder is ``<spark.checkpoint.dir>/cohortlab`` unless the session
    sets ``cohortlab.workDir`` (a shared folder too) to keep stored tables
    elsewhere.
    """
    base = spark.conf.get(WORK_DIR_KEY, None) or os.path.join(checkpoint_root(spark), "cohortlab")
    return os.path.join(base, *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Used by iterative jobs so a lost executor recomputes from the checkpoint,
    not from the start of the iteration.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
