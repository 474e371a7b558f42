"""Readers for the workload's input tables.

Each input is a Parquet table in one folder, ``<folder>/<name>.parquet``. The
readers only name the table; callers select columns so that Catalyst prunes
the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STOP_LOG = "stop_log"
ROUTE_SUMMARY = "route_summary"
NOTE_LINES = "note_lines"
WORD_PAIRS = "word_pairs"
ZONE_PAIRS = "zone_pairs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(folder, name)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields far fewer splits than the session has cores.

    A small or unsplittable file (one Parquet row group, one gzip file) is
    read by a single task, which would then also run the whole parse. A scan
    with fewer splits than half the default parallelism is repartitioned
    round-robin over the cores. Round-robin, not a hash of ``line_id``: a
    line delivered very many times would put all its copies into one task,
    while round-robin spreads them and the copy removal later combines them
    map-side. Any scan that already keeps half of the cores busy is left as
    it is: its CPU-bound parse is cheaper than a shuffle of its raw text.
    """
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access (Spark Connect): keep the scan as it is
        return df
    if splits * 2 >= cores:
        return df
    return df.repartition(cores)


def stop_log(spark: SparkSession, folder: str) -> DataFrame:
    """Raw stop-log lines: line_id, source_file, received_at, value."""
    return read_table(spark, folder, STOP_LOG)


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The route-day cost summary, every column text."""
    return read_table(spark, folder, ROUTE_SUMMARY)


def note_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text lines: line_id, value."""
    return read_table(spark, folder, NOTE_LINES)


def word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a word-count map output: line_id, value."""
    return read_table(spark, folder, WORD_PAIRS)


def zone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a zone map output: line_id, value."""
    return read_table(spark, folder, ZONE_PAIRS)
