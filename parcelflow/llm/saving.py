"""Intermediate tables of jobs with many steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelflow.session import checkpoint_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed now and kept in the checkpoint folder.

    The shuffle files that it took are removed at once. They would otherwise
    stay on the executors' disks until the driver collects its garbage, so a
    job of many steps would hold the files of all of them.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        # the setting is read when a plan is made, so this one is made anew
        return df.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
