"""Readers for the raw upload formats: text lines, tab pairs and CSV.

Depots upload stop logs and notes as text files and the cost summary as a CSV
export. These readers turn such files into the table shapes the jobs read
(``line_id, source_file, received_at, value`` for logs; all-text columns for
the summary), so the same jobs run on files as on the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.text import pair_key, pair_value, strip_ws
from parcelflow.operators.ordering import with_positions

SUMMARY_COLUMNS = (
    "route",
    "stop_date",
    "total_cost",
    "total_weight",
    "total_distance",
    "total_time",
    "m",
)
# Raw header names of the summary export and the column each one feeds.
SUMMARY_HEADER = {
    "marsrutas": "route",
    "sustojimo data": "stop_date",
    "BendraKaina": "total_cost",
    "BendrasSvoris": "total_weight",
    "BendrasAtstumas": "total_distance",
    "BendrasLaikas": "total_time",
    "M": "m",
}

#: Bits of a line's id that hold its place in the file; the others number the file.
LINE_BITS = 38


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``.

    Columns: line_id, source_file, received_at, value. ``source_file`` is the
    file path and ``received_at`` its modification time (the upload time,
    as a UTC wall-clock timestamp). ``line_id`` is unique within the read
    (split number and position in the split), so no two lines ever share an
    id; the same files read with the same split settings get the same ids.
    A hash of path and text would be stable too, but 64-bit hashes of 10^11
    lines collide, and a collision would merge two lines.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        "source_file",
        # the instant's wall clock in UTC, independent of the session time zone
        F.convert_timezone(
            F.current_timezone(), F.lit("UTC"), F.col("modified").cast("timestamp_ntz")
        ).alias("received_at"),
        "value",
    )


def numbered_lines(spark: SparkSession, paths: str | list[str], registry: str) -> DataFrame:
    """Lines of a growing folder of text files, with ids that stay.

    Columns: source_file, line_no (from 1 in each file), value, line_id. An id is
    the number of its file and that of the line. ``registry`` is a folder of the
    file numbers given so far: files that it doesn't list yet get the next ones
    and are added, whatever their names. However a file is split for reading, its
    lines are counted in order. Loads that share a registry must not overlap.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    blocks = (
        lines.groupBy("source_file", "block")
        .agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
        .withColumn("before", F.expr("sum(n) over (partition by source_file order by block) - n"))
    )
    schema = "source_file string, file_no long"
    spark.createDataFrame([], schema).write.mode("append").parquet(registry)
    known = spark.read.schema(schema).parquet(registry)
    last = known.agg(F.coalesce(F.max("file_no"), F.lit(-1))).first()[0]
    new = with_positions(
        blocks.select("source_file").distinct().join(known, "source_file", "left_anti"), [F.col("source_file")]
    )
    new.select("source_file", (F.col("position") + last).alias("file_no")).write.mode("append").parquet(registry)
    numbered = blocks.join(spark.read.schema(schema).parquet(registry), "source_file")
    line_no = F.col("before") + F.col("row") - F.col("first") + 1
    return lines.join(numbered, ["source_file", "block"]).select(
        "source_file", line_no.alias("line_no"), "value",
        (F.shiftleft("file_no", LINE_BITS) + line_no).alias("line_id"),
    )


def scan_pairs(spark: SparkSession, path: str) -> DataFrame:
    """key, value from 'key<TAB>value' text files, without CSV quoting rules.

    Each line is stripped of white space at both ends and split at its first
    tab; a line without a tab has a null value. Quotes are ordinary text.
    """
    lines = scan_text(spark, path)
    s = strip_ws("value")
    return lines.select("line_id", pair_key(s).alias("key"), pair_value(s).alias("value"))


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header, every column read as text.

    Columns are bound by header name (an explicit schema would bind by
    position), then renamed to the summary's column names where the header
    uses the export's raw names.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return df.select(*[F.col(f"`{c}`").alias(SUMMARY_HEADER.get(c, c)) for c in df.columns])


def scan_route_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cost summary from a CSV export, in the summary table's columns;
    columns the file lacks are null."""
    df = scan_csv(spark, path)
    return df.select(
        *[
            F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
            for c in SUMMARY_COLUMNS
        ]
    )
