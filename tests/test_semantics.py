"""Query semantics on small, hand-built stop logs and summaries."""

from __future__ import annotations

import datetime as dt

import pytest

from parcelflow.operators import costs, routes, summary, words
from parcelflow.operators import stoplog as sl

D = dt.date(2023, 5, 4)
SCHEMA = "line_id long, source_file string, received_at timestamp_ntz, value string"


def stop(**kv) -> str:
    names = {
        "route": "marsrutas", "date": "sustojimo data", "zone": "geografine zona",
        "weekday": "sustojimo savaites diena", "parcels": "siuntu skaicius",
        "customers": "sustojimo klientu skaicius", "vehicle": "Masinos tipas",
        "weight": "svoris",
    }
    return "{{" + "}{".join(f"{names.get(k, k)}={v}" for k, v in kv.items()) + "}}"


def log(spark, *lines):
    rows = [
        (i, "depot/2023-05-04.txt", dt.datetime(2023, 5, 4, 8 + i), "".join(line))
        for i, line in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_weekday_zone_totals_ignore_other_attributes(spark):
    # the three lines of the worked example, plus a trailing weight attribute
    df = log(
        spark,
        ["{{tipas=B2C}{Firma=TRA}}", stop(zone="Z1", weekday=2, parcels=4, customers=4)],
        [stop(zone="Z2", weekday=3, parcels=1, customers=2)],
        [stop(zone="Z1", weekday=2, parcels=3, customers=3, weight=900)],
    )
    typed = sl.typed_stops(df, ("weekday", "zone_id", "parcels", "customers"))
    got = {tuple(r) for r in routes.weekday_zone_totals(typed).collect()}
    assert got == {(2, "Z1", 7, 7), (3, "Z2", 1, 2)}


def test_zone_named_none_is_kept_and_bad_numbers_drop_the_stop(spark):
    df = log(
        spark,
        [stop(zone="NoneSuch", weekday=1, parcels=2, customers=1)],
        [stop(zone="Z1", weekday=1, parcels="1.5", customers=2)],
    )
    typed = sl.typed_stops(df, ("weekday", "zone_id", "parcels", "customers"))
    got = {tuple(r) for r in routes.weekday_zone_totals(typed).collect()}
    assert got == {(1, "NoneSuch", 2, 1)}


def test_two_zones_in_one_line_make_a_multi_zone_day(spark):
    df = log(spark, [stop(route=102, date=D, zone="Z1"), stop(route="0102", date=D, zone="Z3")])
    typed = sl.typed_stops(df, ("route", "stop_date", "zone_id"))
    rows = routes.multi_zone_route_days(typed).collect()
    assert [(r.route, r.n_zones, list(r.zones)) for r in rows] == [(102, 2, ["Z1", "Z3"])]


def test_first_type_and_per_type_weights_differ(spark):
    df = log(
        spark,
        [stop(route=5, date=D, vehicle="van", weight=10)],
        [stop(route=5, date=D, vehicle="truck", weight=5)],
    )
    complete = sl.complete_stops(df, keep=("received_at",))
    first = routes.route_day_weight_first_type(complete).collect()
    assert [(r.vehicle_type, r.weight, r.n_types) for r in first] == [("van", 15.0, 2)]
    per_type = {
        (r.vehicle_type, r.weight)
        for r in routes.route_day_weights_by_type(complete).collect()
    }
    assert per_type == {("van", 10.0), ("truck", 5.0)}


def summary_df(spark, rows):
    cols = ["route", "stop_date", "total_cost", "total_weight", "total_distance", "total_time", "m"]
    full = [tuple(list(r) + [None] * (len(cols) - len(r))) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def test_training_join_keeps_matches_and_multiplies_repeats(spark):
    df = log(
        spark,
        [stop(route=1, date=D, vehicle="van", weight=1)],
        [stop(route=2, date=D, vehicle="van", weight=2)],
        [stop(route="007", date=D, vehicle="van", weight=3)],
    )
    weights = routes.route_day_weights_by_type(sl.complete_stops(df))
    summ = summary_df(
        spark,
        [
            ("2", "2023-05-04", "10"),
            ("7", "2023-05-04", "NA"),
            (" 7", "2023-05-04", " 12.5 "),
            ("4", "2023-05-04", "9"),
            (None, "2023-05-04", "1"),
        ],
    )
    c = summary.summary_costs(summ)
    training = {tuple(r) for r in costs.training_set(weights, c).collect()}
    assert training == {("van", 2, D, 2.0, 10.0), ("van", 7, D, 3.0, 12.5)}
    outer = costs.join_outer(weights, summary.route_summary_ingest(summ)).collect()
    assert len(outer) == 6  # 1 unmatched left, 3 matched, route 4, null-route row


def test_summary_typing_and_rejects(spark):
    summ = summary_df(
        spark,
        [
            ("0102", " 2023-05-04 ", "12,40", "1.5", "x", "+7"),
            ("a", "2023/05/04", "", None, None, None),
            ("5", "2023-05-04", "Infinity"),
        ],
    )
    typed = [tuple(r) for r in summary.route_summary_ingest(summ).collect()]
    assert (102, D, None, 1.5, None, 7) in typed
    rejects = {tuple(r.bad_fields) for r in summary.route_summary_rejects(summ).collect()}
    assert rejects == {("total_cost",), ("route", "stop_date", "total_cost")}


def test_word_tokens_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([(1, "a A  a,\ta"), (2, "   "), (3, "x　y\x1cz")], "line_id long, value string")
    got = {tuple(r) for r in words.word_count(df).collect()}
    assert got == {("a", 2), ("A", 1), ("a,", 1), ("x", 1), ("y", 1), ("z", 1)}


def test_pair_counts_skip_invalid_lines(spark):
    df = spark.createDataFrame(
        [(1, "a\t2"), (2, "a\t3"), (3, "b\tx"), (4, "c\t1_0"), (5, "d 1"), (6, "a\t +1 "),
         (7, "e\t٣")],
        "line_id long, value string",
    )
    got = {tuple(r) for r in words.word_count_from_pairs(df).collect()}
    assert got == {("a", 6)}


@pytest.mark.parametrize(
    "lines,expected",
    [
        (["1_x\tZ1", "1_x\tZ1", "1_x\tz1"], {("1_x", 2)}),
        (["01_x\tZ1", "1_x\tZ2", "2_x\t", "3_x Z1"], set()),
    ],
)
def test_multi_zone_from_pairs(spark, lines, expected):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    assert {tuple(r) for r in words.multi_zone_from_pairs(df).collect()} == expected
