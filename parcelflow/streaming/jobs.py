"""Streaming versions of the stop-log and word-count jobs.

Sources are landing folders: upload files (Parquet with the stop_log or
note_lines schema) appear in a folder and Spark's file source picks up new
ones per micro-batch, in file-modification order.

Every job writes what one batch adds into ``<out>/result/batch=<id>``, with
overwrite: a batch that is replayed after a failure rewrites its own folder, so
a restart neither loses nor repeats input. The readers add the batches up, so no
job keeps state in memory and lines count however late they arrive.

A line delivered again under the same line_id adds nothing. Copies are identical
rows, so they share the day of received_at; ``<out>/seen`` lists the line ids of
each batch in order of that day, and a batch is held against the earlier batches'
lists between its own first and last day only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.text import is_blank
from parcelflow.operators import routes, words
from parcelflow.operators import stoplog as sl

STOP_LOG_SCHEMA = "line_id bigint, source_file string, received_at timestamp_ntz, value string"
NOTE_LINES_SCHEMA = "line_id bigint, value string"
SEEN_SCHEMA = "line_id bigint, batch bigint, day date"

Report = Callable[[DataFrame], DataFrame]


def landing_stream(
    spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of the uploads in a landing folder as they arrive."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def line_ids(rows: DataFrame) -> DataFrame:
    """The lines that a batch's rows come from, with the day they arrived."""
    return rows.select("line_id", "day").distinct()


def repeated_lines(rows: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The lines of a batch that an earlier batch has had.

    A replayed batch ignores the list that it wrote itself.
    """
    # Plain values, so that the scan skips the parts of the lists with other days.
    first, last = rows.agg(F.min("day"), F.max("day")).first()
    earlier = rows.sparkSession.read.schema(SEEN_SCHEMA).parquet(seen).where(
        (F.col("batch") < batch_id) & F.col("day").between(F.lit(first), F.lit(last))
    )
    return line_ids(rows).join(earlier, ["day", "line_id"], "left_semi")


def run(
    stream: DataFrame,
    reports: dict[str, Report],
    out: str,
    checkpoint: str,
    once: bool,
    parse: Report | None = None,
) -> None:
    """Write what each batch adds to the named reports, until all uploads are read.

    A later call with the same ``checkpoint`` continues where this one ended.
    With ``once``, copies of a line count once. ``parse`` turns the lines into
    the rows that all reports read; with ``once`` it keeps ``line_id`` and
    ``day``, the day a line arrived.

    Every use of a batch reads its files anew, so a batch with more than one use
    is cached, after ``parse``. One that is read only once isn't: a task would
    read its part of the files and of the cache.
    """
    cached = once or len(reports) > 1

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if once:
            day = F.coalesce(F.col("received_at").cast("date"), F.lit(dt.date(1970, 1, 1)))
            rows = rows.withColumn("day", day).dropDuplicates(["line_id"])
        if parse:
            rows = parse(rows)
        if cached:
            rows.persist()
        added, repeated = rows, None
        if once and batch_id > 0:
            repeated = repeated_lines(rows, batch_id, f"{out}/seen").persist()
            # counted first: with its size known, a short list is broadcast and
            # the rows stay where they are
            if repeated.count():
                added = rows.join(repeated, ["day", "line_id"], "left_anti")
        for name, report in reports.items():
            report(added).write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
        if once:
            seen = line_ids(rows).hint("rebalance", "day").sortWithinPartitions("day")
            seen.write.mode("overwrite").parquet(f"{out}/seen/batch={batch_id}")
        if repeated is not None:
            repeated.unpersist()
        if cached:
            rows.unpersist()

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, out: str, name: str = "result") -> DataFrame:
    """All rows that the batches have added to a report."""
    return spark.read.parquet(f"{out}/{name}").drop("batch")


# -- stop-log ingest ---------------------------------------------------------


def run_stop_log_ingest(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Append typed stops under ``<out>/stops`` and rejects under ``<out>/rejects``."""

    def records(lines: DataFrame) -> DataFrame:
        return sl.ingest_records(lines, drop_copies=False, keep=("day",))

    def stops(rows: DataFrame) -> DataFrame:
        return rows.where("kind = 'stop'").select("line_id", "stop_pos", *sl.STOP_COLUMNS)

    def rejects(rows: DataFrame) -> DataFrame:
        return rows.where("kind = 'reject'").select("line_id", "source_file", "reason", "value")

    lines = landing_stream(spark, source, STOP_LOG_SCHEMA, max_files)
    run(lines, {"stops": stops, "rejects": rejects}, out, checkpoint, once=True, parse=records)


def read_ingested_stops(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "stops").select("line_id", "stop_pos", *sl.STOP_COLUMNS)


def read_ingested_rejects(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "rejects")


# -- running totals ------------------------------------------------------------


def _typed(lines: DataFrame, columns: tuple[str, ...], carried: tuple[str, ...] = ()) -> DataFrame:
    return sl.with_typed(sl.explode_stops(lines, carried), columns)


def run_weekday_zone_totals(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None
) -> None:
    def totals(lines: DataFrame) -> DataFrame:
        return routes.weekday_zone_totals(_typed(lines, ("weekday", "zone_id", "parcels", "customers")))

    lines = landing_stream(spark, source, STOP_LOG_SCHEMA, max_files)
    run(lines, {"result": totals}, out, checkpoint, once=True)


def read_weekday_zone_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out).groupBy("weekday", "zone_id").agg(
        F.try_sum("parcels").alias("parcels"), F.try_sum("customers").alias("customers")
    )


def run_multi_zone_route_days(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Collect the distinct zones of each route-day; copies can't change a set."""

    def zones(lines: DataFrame) -> DataFrame:
        stops = _typed(lines, ("route", "stop_date", "zone_id"))
        named = stops.where("route is not null and stop_date is not null and zone_id is not null")
        return named.where(~is_blank("zone_id")).select("route", "stop_date", "zone_id").distinct()

    lines = landing_stream(spark, source, STOP_LOG_SCHEMA, max_files)
    run(lines, {"result": zones}, out, checkpoint, once=False)


def read_multi_zone_route_days(spark: SparkSession, out: str) -> DataFrame:
    days = read_batches(spark, out).groupBy("route", "stop_date").agg(
        F.sort_array(F.collect_set("zone_id")).alias("zones")
    )
    n_zones = F.size("zones").cast("bigint").alias("n_zones")
    return days.select("route", "stop_date", n_zones, "zones").where("n_zones > 1")


def run_word_count(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None
) -> None:
    lines = landing_stream(spark, source, NOTE_LINES_SCHEMA, max_files)
    run(lines, {"result": words.word_count}, out, checkpoint, once=False)


def read_word_count(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out).groupBy("word").agg(F.try_sum("n").alias("n"))


# -- daily parcels with a lateness cutoff ---------------------------------------

CUTOFF_DAYS = 8  # on time: received before midnight UTC starting stop_date + 8


def run_daily_zone_parcels(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Add up on-time parcels and late stops per day and zone.

    ``received_at`` is UTC without a time zone, and so is the cutoff: the
    session's time zone plays no part.
    """

    def stops(lines: DataFrame) -> DataFrame:
        columns = ("stop_date", "zone_id", "parcels")
        return _typed(lines, columns, ("day", "received_at")).drop("stop_pos", "tokens")

    def parcels(stops: DataFrame) -> DataFrame:
        cutoff = F.date_add("stop_date", CUTOFF_DAYS).cast("timestamp_ntz")
        on_time = F.col("received_at") < cutoff
        # filtered here, as a filter before the cache would parse its columns twice
        placed = stops.where("stop_date is not null and zone_id is not null")
        return placed.groupBy("stop_date", "zone_id").agg(
            F.try_sum(F.when(on_time, F.coalesce("parcels", F.lit(0))).otherwise(0)).alias("parcels"),
            F.count_if(on_time).alias("n_stops"),
            F.count_if(~on_time).alias("n_late_stops"),
        )

    lines = landing_stream(spark, source, STOP_LOG_SCHEMA, max_files)
    run(lines, {"result": parcels}, out, checkpoint, once=True, parse=stops)


def read_daily_zone_parcels(
    spark: SparkSession, out: str, as_of: dt.date | None = None
) -> DataFrame:
    """Parcels per day and zone; with ``as_of`` only days whose cutoff has passed.

    Late stops that arrive afterwards change a day's ``n_late_stops`` alone.
    """
    rows = read_batches(spark, out)
    if as_of is not None:
        rows = rows.where(F.date_add("stop_date", CUTOFF_DAYS) <= F.lit(as_of))
    return rows.groupBy("stop_date", "zone_id").agg(
        F.try_sum("parcels").alias("parcels"),
        F.sum("n_stops").alias("n_stops"),
        F.sum("n_late_stops").alias("n_late_stops"),
    )
