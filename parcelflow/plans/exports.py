"""File outputs of the jobs, in the formats downstream steps read.

Each writer takes ``(spark, folder, out)``: the input tables' folder and the
output path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import routes
from parcelflow.operators import stoplog as sl
from parcelflow.plans import costs, stops, summary, words
from parcelflow.sources import sinks, tables


def write_stop_log_ingest(spark: SparkSession, folder: str, out: str) -> None:
    """Typed stops under ``out/kind=stop`` and quarantined lines under
    ``out/kind=reject``, from a single parse of the log."""
    records = sl.ingest_records(tables.stop_log(spark, folder))
    sinks.write_partitioned(records, out, "kind")


def write_word_count(spark: SparkSession, folder: str, out: str) -> None:
    """'word<TAB>n' lines, replacing ``out``."""
    sinks.write_pairs(words.word_count(spark, folder), "word", "n", out)


def write_word_count_from_pairs(spark: SparkSession, folder: str, out: str) -> None:
    sinks.write_pairs(words.word_count_from_pairs(spark, folder), "word", "n", out)


def write_word_pairs_map(spark: SparkSession, folder: str, out: str) -> None:
    sinks.write_lines(words.word_pairs_map(spark, folder), F.col("value"), out)


def write_zone_pairs_map(spark: SparkSession, folder: str, out: str) -> None:
    sinks.write_lines(stops.zone_pairs_map(spark, folder), F.col("value"), out)


def write_sorted_word_pairs(spark: SparkSession, folder: str, out: str) -> None:
    """'key<TAB>count' lines in position order."""
    ranked = words.sorted_word_pairs(spark, folder)
    sinks.write_pairs(ranked, "key", "count", out, order=[F.col("position")])


def write_sorted_zone_pairs(spark: SparkSession, folder: str, out: str) -> None:
    ranked = words.sorted_zone_pairs(spark, folder)
    sinks.write_pairs(ranked, "key", "zone", out, order=[F.col("position")])


def write_multi_zone_from_pairs(spark: SparkSession, folder: str, out: str) -> None:
    """'1<TAB>key' per multi-zone key (1 marks the key, it is not a count)."""
    sinks.write_pairs(words.multi_zone_from_pairs(spark, folder), F.lit("1"), "key", out)


def write_multi_zone_route_days(spark: SparkSession, folder: str, out: str) -> None:
    """'1<TAB>route_yyyy-MM-dd' per multi-zone route-day."""
    days = stops.multi_zone_route_days(spark, folder)
    sinks.write_pairs(days, F.lit("1"), routes.route_day_key(), out)


def weekday_zone_line():
    """('{weekday}_{zone_id}', ({parcels}, {customers})) as text."""
    return F.format_string(
        "('%s', (%d, %d))", F.col("key"), F.col("parcels"), F.col("customers")
    )


def write_weekday_zone_totals(spark: SparkSession, folder: str, out: str) -> None:
    """Tuple-formatted totals sorted by their key text."""
    keyed = routes.weekday_zone_key(stops.weekday_zone_totals(spark, folder))
    sinks.write_lines(keyed, weekday_zone_line(), out, order=[F.col("key")])


def write_export_keyed_summary(spark: SparkSession, folder: str, out: str) -> None:
    """CSV folder total_cost, total_weight, id; fails if ``out`` exists."""
    sinks.write_csv(summary.export_keyed_summary(spark, folder), out)


def write_route_cost_training_set(spark: SparkSession, folder: str, out: str) -> None:
    costs.route_cost_training_set(spark, folder).write.mode("overwrite").parquet(out)
