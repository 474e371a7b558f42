"""Session-level helpers: the shared checkpoint folder and checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and job-owned intermediate tables.

    Uses the context's checkpoint folder, else the ``spark.checkpoint.dir``
    setting. Only a local-mode session without either gets a fresh temporary
    folder; on a cluster the setting must name a shared file system.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        configured = tempfile.mkdtemp(prefix="parcelflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved_rows(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, for jobs that need it more than once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise a small result and mark it for broadcast if it is small.

    The frame is checkpointed to the shared folder (which also cuts its
    lineage), its rows are counted, and only a frame with at most
    ``max_rows`` rows gets the broadcast hint; a larger one is joined by
    shuffle as usual.
    """
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    return F.broadcast(saved) if saved.count() <= max_rows else saved
