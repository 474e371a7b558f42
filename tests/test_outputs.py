"""Written outputs read back as the jobs' rows, in order where it matters."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from parcelflow.operators.ordering import with_positions
from parcelflow.plans import exports, stops, summary, words


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _lines(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_word_count_file_round_trip(spark, folder, scratch):
    out = os.path.join(scratch, "wc")
    exports.write_word_count(spark, folder, out)
    exports.write_word_count(spark, folder, out)  # overwrites
    got = {}
    for line in _lines(out):
        w, n = line.split("\t")
        got[w] = int(n)
    assert got == {r.word: r.n for r in words.word_count(spark, folder).collect()}


def test_sorted_pairs_are_written_in_order(spark, folder, scratch):
    out = os.path.join(scratch, "sorted")
    exports.write_sorted_zone_pairs(spark, folder, out)
    lines = _lines(out)
    ranked = words.sorted_zone_pairs(spark, folder).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    assert lines == [f"{r.key}\t{r.zone}" for r in ranked]
    keys = [r.key.encode() for r in ranked]
    assert keys == sorted(keys)


def test_positions_across_many_partitions(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).cast("string").alias("key"), F.col("id").alias("line_id")
    ).repartition(13)
    rows = with_positions(df, [F.col("key"), F.col("line_id")]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    pairs = [(r.key, r.line_id) for r in rows]
    assert pairs == sorted(pairs)


def test_csv_export_fails_when_folder_exists(spark, folder, scratch):
    out = os.path.join(scratch, "csv")
    exports.write_export_keyed_summary(spark, folder, out)
    back = spark.read.csv(out, schema="total_cost string, total_weight string, id string")
    assert back.count() == summary.export_keyed_summary(spark, folder).count()
    with pytest.raises(Exception):
        exports.write_export_keyed_summary(spark, folder, out)


def test_ingest_writes_stops_and_quarantine_in_one_table(spark, folder, scratch):
    out = os.path.join(scratch, "ingest")
    exports.write_stop_log_ingest(spark, folder, out)
    back = spark.read.parquet(out)
    n_stops = back.where(F.col("kind") == "stop").count()
    n_rejects = back.where(F.col("kind") == "reject").count()
    assert n_stops == stops.stop_log_ingest(spark, folder).count()
    assert n_rejects == stops.stop_log_rejects(spark, folder).count()


def test_weekday_zone_lines(spark, folder, scratch):
    out = os.path.join(scratch, "wz")
    exports.write_weekday_zone_totals(spark, folder, out)
    lines = _lines(out)
    rows = stops.weekday_zone_totals(spark, folder).collect()
    expected = sorted(
        (f"{r.weekday}_{r.zone_id}", f"('{r.weekday}_{r.zone_id}', ({r.parcels}, {r.customers}))")
        for r in rows
    )
    assert lines == [line for _, line in expected]


def test_multi_zone_key_file(spark, folder, scratch):
    out = os.path.join(scratch, "mz")
    exports.write_multi_zone_route_days(spark, folder, out)
    expected = {
        f"1\t{r.route}_{r.stop_date.isoformat()}"
        for r in stops.multi_zone_route_days(spark, folder).collect()
    }
    assert set(_lines(out)) == expected


def test_weekday_zone_lines_are_sorted_by_their_bare_keys(spark, scratch):
    # made-up stops: a zone comes before the same one with a space behind it
    text = "".join(
        "{{sustojimo savaites diena=1}{geografine zona=%s}{siuntu skaicius=2}{sustojimo klientu skaicius=1}}" % zone
        for zone in ("Z1", "Z1 ")
    )
    lines = spark.createDataFrame([(1, "f", None, text)], "line_id long, source_file string, received_at timestamp_ntz, value string")
    lines.write.parquet(os.path.join(scratch, "stop_log.parquet"))
    exports.write_weekday_zone_totals(spark, scratch, os.path.join(scratch, "wz"))
    assert _lines(os.path.join(scratch, "wz")) == ["('1_Z1', (2, 1))", "('1_Z1 ', (2, 1))"]
