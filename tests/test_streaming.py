"""Streaming jobs: restarts lose and repeat nothing; copies count once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import routes
from parcelflow.operators import stoplog as sl
from parcelflow.streaming import jobs

SCHEMA = "line_id long, source_file string, received_at timestamp_ntz, value string"


def stop(route, day, zone, weekday, parcels, customers):
    return (
        f"{{{{marsrutas={route}}}{{sustojimo data={day}}}{{geografine zona={zone}}}"
        f"{{sustojimo savaites diena={weekday}}}{{siuntu skaicius={parcels}}}"
        f"{{sustojimo klientu skaicius={customers}}}}}"
    )


def batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def drop_file(spark, df, landing, index):
    """Append one upload file to the landing folder, newer than the last."""
    staging = os.path.join(landing, f".staging-{index}")
    df.coalesce(1).write.parquet(staging)
    (part,) = [p for p in os.listdir(staging) if p.endswith(".parquet")]
    target = os.path.join(landing, f"{index:04d}.parquet")
    os.replace(os.path.join(staging, part), target)
    os.utime(target, (1_000_000 + index, 1_000_000 + index))


@pytest.fixture()
def landing(scratch):
    path = os.path.join(scratch, "landing")
    os.makedirs(path)
    return path


def made_up_days():
    # invented upload history: two days, a late line and a re-delivered line
    t = dt.datetime(2023, 5, 4, 9)
    first = [
        (1, "d/1", t, stop(7, "2023-05-04", "Z1", 4, 3, 1) + stop(7, "2023-05-04", "Z2", 4, 2, 2)),
        (2, "d/1", t, stop(8, "2023-05-04", "Z1", 4, 1, 1)),
        (3, "d/1", t, "   "),
    ]
    second = [
        (1, "d/1", t, stop(7, "2023-05-04", "Z1", 4, 3, 1) + stop(7, "2023-05-04", "Z2", 4, 2, 2)),
        (4, "d/2", t + dt.timedelta(hours=20), stop(8, "2023-05-04", "z1", 4, 5, 5)),
        (5, "d/2", t + dt.timedelta(days=9), stop(9, "2023-05-03", "Z1", 3, 4, 0)),
    ]
    return first, second


def test_weekday_totals_restart_and_redelivery(spark, landing, scratch):
    first, second = made_up_days()
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    drop_file(spark, batch(spark, first), landing, 0)
    jobs.run_weekday_zone_totals(spark, landing, out, cp, 1)
    mid = {tuple(r) for r in jobs.read_weekday_zone_totals(spark, out).collect()}
    assert mid == {(4, "Z1", 4, 2), (4, "Z2", 2, 2)}
    drop_file(spark, batch(spark, second), landing, 1)
    jobs.run_weekday_zone_totals(spark, landing, out, cp, 1)
    jobs.run_weekday_zone_totals(spark, landing, out, cp, 1)  # nothing new
    got = {tuple(r) for r in jobs.read_weekday_zone_totals(spark, out).collect()}
    expected_lines = batch(spark, first + second)
    typed = sl.typed_stops(expected_lines, ("weekday", "zone_id", "parcels", "customers"))
    expected = {tuple(r) for r in routes.weekday_zone_totals(typed).collect()}
    assert got == expected


def test_stream_ingest_equals_batch_ingest(spark, landing, scratch):
    first, second = made_up_days()
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    drop_file(spark, batch(spark, first), landing, 0)
    jobs.run_stop_log_ingest(spark, landing, out, cp, 1)
    drop_file(spark, batch(spark, second), landing, 1)
    jobs.run_stop_log_ingest(spark, landing, out, cp, 1)
    got = {tuple(r) for r in jobs.read_ingested_stops(spark, out).collect()}
    expected = {tuple(r) for r in sl.typed_stops(batch(spark, first + second)).collect()}
    assert got == expected
    rejects = [r.line_id for r in jobs.read_ingested_rejects(spark, out).collect()]
    assert rejects == [3]


def test_multi_zone_days_appear_when_late_lines_arrive(spark, landing, scratch):
    first, second = made_up_days()
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    drop_file(spark, batch(spark, first), landing, 0)
    jobs.run_multi_zone_route_days(spark, landing, out, cp, 1)
    drop_file(spark, batch(spark, second), landing, 1)
    jobs.run_multi_zone_route_days(spark, landing, out, cp, 1)
    got = {(r.route, r.n_zones, tuple(r.zones)) for r in jobs.read_multi_zone_route_days(spark, out).collect()}
    assert got == {(7, 2, ("Z1", "Z2")), (8, 2, ("Z1", "z1"))}


def test_late_cutoff_counts_late_stops_apart(spark, landing, scratch):
    first, second = made_up_days()
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    drop_file(spark, batch(spark, first), landing, 0)
    drop_file(spark, batch(spark, second), landing, 1)
    # a later, invented upload moves arrival time past every cutoff
    t = dt.datetime(2023, 6, 1, 12)
    drop_file(spark, batch(spark, [(6, "d/3", t, stop(9, "2023-05-31", "Z3", 3, 1, 1))]), landing, 2)
    jobs.run_daily_zone_parcels(spark, landing, out, cp, 1)
    jobs.run_daily_zone_parcels(spark, landing, out, cp, 1)
    got = {tuple(r) for r in jobs.read_daily_zone_parcels(spark, out).collect()}
    d4, d3 = dt.date(2023, 5, 4), dt.date(2023, 5, 3)
    assert (d4, "Z1", 4, 2, 0) in got
    assert (d4, "Z2", 2, 1, 0) in got
    assert (d4, "z1", 5, 1, 0) in got
    assert (d3, "Z1", 0, 0, 1) in got


def test_word_count_stream_restart(spark, landing, scratch):
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    schema = "line_id long, value string"
    drop_file(spark, spark.createDataFrame([(1, "a b a"), (2, " ")], schema), landing, 0)
    jobs.run_word_count(spark, landing, out, cp, 1)
    drop_file(spark, spark.createDataFrame([(3, "b\tc")], schema), landing, 1)
    jobs.run_word_count(spark, landing, out, cp, 1)
    got = {tuple(r) for r in jobs.read_word_count(spark, out).collect()}
    assert got == {("a", 2), ("b", 2), ("c", 1)}


def test_lines_far_out_of_order_count_and_copies_do_not(spark, landing, scratch):
    # made-up uploads: the last brings a line five days older and an old copy
    t = dt.datetime(2023, 5, 10, 9)
    lines = [(i, "d/1", t, stop(i, "2023-05-10", "Z1", 3, i, 1)) for i in (1, 2)]
    old = (3, "d/0", t - dt.timedelta(days=5), stop(3, "2023-05-05", "Z2", 5, 7, 1))
    for i, rows in enumerate([lines[:1], lines[1:], [old, lines[0], old]]):
        drop_file(spark, batch(spark, rows), landing, i)
    outs = {name: os.path.join(scratch, name) for name in ("totals", "ingest", "days")}
    for _ in range(2):  # the second run finds nothing new
        jobs.run_weekday_zone_totals(spark, landing, outs["totals"], outs["totals"] + "-cp", 1)
        jobs.run_stop_log_ingest(spark, landing, outs["ingest"], outs["ingest"] + "-cp", 1)
        jobs.run_daily_zone_parcels(spark, landing, outs["days"], outs["days"] + "-cp", 1)
    totals = jobs.read_weekday_zone_totals(spark, outs["totals"]).collect()
    assert {tuple(r) for r in totals} == {(3, "Z1", 3, 2), (5, "Z2", 7, 1)}
    assert sorted(r.line_id for r in jobs.read_ingested_stops(spark, outs["ingest"]).collect()) == [1, 2, 3]
    days = {(r.zone_id, r.parcels, r.n_stops) for r in jobs.read_daily_zone_parcels(spark, outs["days"]).collect()}
    assert days == {("Z1", 3, 2), ("Z2", 7, 1)}


def test_cutoffs_of_far_dates_in_another_time_zone(spark, landing, scratch):
    t = dt.datetime(2023, 5, 12, 23, 30)  # half an hour before the cutoff of 5 May
    rows = [
        (1, "d/1", t, stop(1, "2023-05-05", "Z1", 5, 2, 1)),
        (2, "d/1", t + dt.timedelta(minutes=30), stop(1, "2023-05-05", "Z1", 5, 4, 1)),
        (3, "d/1", t, stop(1, "9999-12-31", "Z1", 5, 2**53 + 1, 1)),
    ]
    drop_file(spark, batch(spark, rows), landing, 0)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Vilnius")
    try:
        jobs.run_daily_zone_parcels(spark, landing, out, cp)
        found = {tuple(r)[2:] for r in jobs.read_daily_zone_parcels(spark, out).collect()}
        passed = jobs.read_daily_zone_parcels(spark, out, dt.date(2023, 5, 13)).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {(2, 1, 1), (2**53 + 1, 1, 0)}
    assert passed == 1


def test_a_batch_that_is_read_once_is_not_cached(spark, scratch, landing):
    drop_file(spark, batch(spark, made_up_days()[0]), landing, 0)
    cached = {}

    def report(name):
        def lines(df):
            cached[name] = df.is_cached
            return df

        return lines

    for name, names, once in (("one", "a", False), ("two", "bc", False), ("once", "d", True)):
        stream = jobs.landing_stream(spark, landing, SCHEMA)
        out = os.path.join(scratch, name)
        jobs.run(stream, {x: report(x) for x in names}, f"{out}/out", f"{out}/checkpoint", once)
        assert jobs.read_batches(spark, f"{out}/out", names[0]).count() == 3
    assert cached == {"a": False, "b": True, "c": True, "d": True}


def test_each_line_is_read_once(spark, scratch, landing):
    uploads = made_up_days()
    for i, rows in enumerate(uploads):
        drop_file(spark, batch(spark, rows), landing, i)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    stream = jobs.landing_stream(spark, landing, SCHEMA, 1).withColumn("value", counted("value"))
    out = os.path.join(scratch, "out")
    reports = {"lines": lambda df: df.select("line_id"), "texts": lambda df: df.select("value")}
    jobs.run(stream, reports, out, os.path.join(scratch, "cp"), once=True)
    assert sorted(r.line_id for r in jobs.read_batches(spark, out, "lines").collect()) == [1, 2, 3, 4, 5]
    assert read.value == sum(map(len, uploads))


def test_ingest_of_lines_with_missing_values(spark, scratch, landing):
    # made-up uploads: lines without an id can't be told apart from copies, so
    # each batch keeps one; a line without a time is still known when it returns
    t = dt.datetime(2023, 5, 10, 9)
    text = stop(1, "2023-05-10", "Z1", 3, 1, 1)
    rows = [(None, "d/1", t, text), (None, "d/1", t, text), (1, "d/1", None, text), (2, None, t, "{")]
    for i in range(2):
        drop_file(spark, batch(spark, [*rows, (3 + i, "d/1", t, None)]), landing, i)
    out = os.path.join(scratch, "out")
    jobs.run_stop_log_ingest(spark, landing, out, os.path.join(scratch, "cp"), 1)
    stops = [(r.line_id, r.stop_pos, r.route) for r in jobs.read_ingested_stops(spark, out).collect()]
    assert sorted(stops, key=str) == sorted(
        [(None, 0, 1), (None, 0, 1), (1, 0, 1), (3, None, None), (4, None, None)], key=str
    )
    rejects = [tuple(r) for r in jobs.read_ingested_rejects(spark, out).collect()]
    assert rejects == [(2, None, "malformed", "{")]


def test_daily_parcels_cache_stops_without_their_text(spark, scratch, landing, monkeypatch):
    # made-up uploads: the second repeats a line and brings one without a zone
    t = dt.datetime(2023, 5, 10, 9)
    known = (1, "d/1", t, stop(1, "2023-05-10", "Z1", 3, 2, 1))
    uploads = [[known, (2, "d/1", t, "")], [known, (3, None, None, stop(1, "2023-05-10", "Z1", 3, 4, 1))]]
    uploads[1].append((4, "d/1", t, stop(1, "2023-05-10", "", 3, 8, 1)))
    for i, rows in enumerate(uploads):
        drop_file(spark, batch(spark, rows), landing, i)
    frame = type(spark.range(1))
    persist, cached = frame.persist, set()

    def noted(df, *args):
        cached.update(df.columns)
        return persist(df, *args)

    monkeypatch.setattr(frame, "persist", noted)
    out = os.path.join(scratch, "out")
    jobs.run_daily_zone_parcels(spark, landing, out, os.path.join(scratch, "cp"), 1)
    days = [tuple(r) for r in jobs.read_daily_zone_parcels(spark, out).collect()]
    assert days == [(dt.date(2023, 5, 10), "Z1", 2, 1, 0)]
    assert "stop_date" in cached
    assert not cached & {"value", "tokens"}
