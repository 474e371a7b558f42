"""Jobs on tiny hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from parcelflow.plans import costs, stops, summary, words

LOG = "line_id long, source_file string, received_at timestamp_ntz, value string"
SUMMARY = ", ".join(
    f"{c} string"
    for c in ("route", "stop_date", "total_cost", "total_weight", "total_distance", "total_time", "m")
)
T0 = dt.datetime(2023, 5, 4, 9, 0)


def stop(**kv) -> str:
    names = {
        "route": "marsrutas", "date": "sustojimo data", "zone": "geografine zona",
        "weekday": "sustojimo savaites diena", "parcels": "siuntu skaicius",
        "customers": "sustojimo klientu skaicius", "vehicle": "Masinos tipas",
        "weight": "svoris", "company": "Firma", "kind": "tipas",
    }
    return "{{" + "}{".join(f"{names[k]}={v}" for k, v in kv.items()) + "}}"


def tables(spark, folder, **rows):
    schemas = {"stop_log": LOG, "route_summary": SUMMARY, "note_lines": "line_id long, value string"}
    for name, data in rows.items():
        spark.createDataFrame(data, schemas[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def summary_row(route, day, cost):
    return (route, day, cost, None, None, None, None)


def test_duplicate_uploads_ties_and_blanks(spark, scratch):
    same = "{{marsrutas=1}}"
    folder = tables(
        spark, scratch,
        stop_log=[
            (5, "a", T0, same), (3, "b", T0, same), (9, "c", T0 + dt.timedelta(hours=1), same),
            (9, "c", T0 + dt.timedelta(hours=1), same),  # the same row loaded twice
            (11, "d", T0, "   "), (12, "e", T0, "   "),
            (20, "f", T0, same + " "),  # a trailing space makes another text
        ],
    )
    got = {tuple(r) for r in stops.duplicate_uploads(spark, folder).collect()}
    assert got == {(5, 3, T0), (9, 3, T0 + dt.timedelta(hours=1))}


def test_reconciliation_sides(spark, scratch):
    d = "2023-05-04"
    folder = tables(
        spark, scratch,
        stop_log=[
            (1, "f", T0, stop(route=1, date=d, vehicle="van", weight=1)),
            (2, "f", T0, stop(route=2, date=d, vehicle="van", weight=1)),
            (3, "f", T0, stop(route=3, date=d, vehicle="van", weight=1)),
            (4, "f", T0, stop(route=5, date=d, vehicle="van")),  # incomplete stop
        ],
        route_summary=[
            summary_row("2", d, "NA"), summary_row("2", d, None),
            summary_row("3", d, "10"), summary_row("4", d, "5"),
            summary_row("5", d, "7"), summary_row(None, d, "1"),
        ],
    )
    got = {tuple(r) for r in costs.unmatched_route_days(spark, folder).collect()}
    day = dt.date(2023, 5, 4)
    assert got == {
        ("no_summary", 1, day, 0),
        ("no_cost", 2, day, 2),
        ("no_stops", 4, day, 1),
        ("no_stops", 5, day, 1),
    }


def test_profile_cost_only_when_costs_agree(spark, scratch):
    d = "2023-05-04"
    folder = tables(
        spark, scratch,
        stop_log=[
            (1, "f", T0, stop(route=1, date=d, zone="Z1", parcels=2) + stop(route=1, date=d, zone=" ")),
            (2, "f", T0, stop(route=2, date=d, zone="Z1", vehicle="van")),
        ],
        route_summary=[
            summary_row("1", d, "10"), summary_row("01", d, "10.0"),
            summary_row("2", d, "10"), summary_row("2", d, "11"),
        ],
    )
    got = {r.route: r for r in stops.route_day_profile(spark, folder).collect()}
    assert (got[1].n_stops, got[1].parcels, got[1].n_zones, got[1].n_summary_rows) == (2, 2, 1, 2)
    assert got[1].total_cost == 10.0 and got[1].weight is None
    assert got[2].total_cost is None and got[2].n_vehicle_types == 1


def test_arrival_delay_can_be_negative(spark, scratch):
    folder = tables(
        spark, scratch,
        stop_log=[
            (1, "f", dt.datetime(2023, 5, 3, 23, 59), stop(date="2023-05-04") * 2),
            (2, "f", dt.datetime(2023, 5, 6, 0, 1), stop(date="2023-05-04")),
            (3, "f", T0, stop(route=1)),
        ],
    )
    got = {tuple(r) for r in stops.arrival_delay_profile(spark, folder).collect()}
    assert got == {(-1, 2, 1), (2, 1, 1)}


def test_inferred_schema_verdicts(spark, scratch):
    folder = tables(
        spark, scratch,
        route_summary=[
            ("1", "2023-05-04", "1.5", "NaN", " 7", "", None),
            ("-2", "2023-02-30", "3", "1e3", "x", "", None),
        ],
    )
    got = {r.column_name: (r.position, r.type) for r in summary.route_summary_inferred_schema(spark, folder).collect()}
    assert got == {
        "route": (1, "bigint"), "stop_date": (2, "string"), "total_cost": (3, "double"),
        "total_weight": (4, "double"), "total_distance": (5, "string"),
        "total_time": (6, "string"), "m": (7, "string"),
    }


def test_export_id_is_null_when_a_part_is(spark, scratch):
    folder = tables(
        spark, scratch,
        route_summary=[("007", "2023-05-04", "1", "2", "3", "4", "5"), (None, "2023-05-04", "1", "2", "3", "4", "5")],
    )
    got = sorted(summary.export_keyed_summary(spark, folder).collect(), key=lambda r: r.id or "")
    assert [tuple(r) for r in got] == [("1", "2", None), ("1", "2", "007_2023-05-04")]


def test_weekday_zone_top_orders_key_text(spark, scratch):
    folder = tables(
        spark, scratch,
        stop_log=[
            (i, "f", T0, stop(zone=z, weekday=w, parcels=1, customers=1))
            for i, (w, z) in enumerate([(2, "Z1"), (10, "Z1"), (1, "z1"), (1, "Z1"), (1, "Z1 ")])
        ],
    )
    got = [r.key for r in stops.weekday_zone_totals_top(spark, folder, k=4).orderBy("position").collect()]
    assert got == ["10_Z1", "1_Z1", "1_Z1 ", "1_z1"]


def test_top_words_break_ties_by_word(spark, scratch):
    folder = tables(spark, scratch, note_lines=[(1, "b a c b a"), (2, "　c  d")])
    got = [tuple(r) for r in words.top_words(spark, folder, k=3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


@pytest.mark.parametrize("k", [0, 10])
def test_top_words_k_bounds(spark, scratch, k):
    folder = tables(spark, scratch, note_lines=[(1, "x y")])
    assert words.top_words(spark, folder, k=k).count() == min(k, 2)


def test_duplicate_uploads_of_one_very_common_text(spark, scratch):
    # an invented log where one text is uploaded on most lines
    hot = "{{marsrutas=7}}"
    rows = [(i, "h", T0 + dt.timedelta(minutes=i % 5), hot) for i in range(1, 40)]
    rows += [(100, "x", T0, "{{marsrutas=8}}"), (101, "y", T0, "{{marsrutas=8}}"), (102, "z", T0, "{{a=1}}")]
    folder = tables(spark, scratch, stop_log=rows)
    got = {(r.line_id, r.first_line_id) for r in stops.duplicate_uploads(spark, folder).collect()}
    assert got == {(i, 5) for i in range(1, 40) if i != 5} | {(101, 100)}


def test_depot_daily_uploads(spark, scratch):
    two = "{{marsrutas=1}}{{marsrutas=2}}"
    folder = tables(
        spark, scratch,
        stop_log=[
            (1, "a/b/2023-05-04.txt", T0, two), (1, "a/b/2023-05-04.txt", T0, two),
            (2, "a/b/2023-05-04", T0, " "), (3, "a/b /2023-05-04.txt", T0, "broken"),
            (4, "2023-05-05.txt", T0, two), (5, "a/2023-02-30.txt", T0, two),
            (6, "a/2023-05-04.txt.txt", T0, two), (7, None, T0, two), (8, "notes.txt", T0, two),
        ],
    )
    day = dt.date(2023, 5, 4)
    got = {tuple(r) for r in stops.depot_daily_uploads(spark, folder).collect()}
    assert got == {
        ("a/b", day, 2, 2, 1), ("a/b ", day, 1, 0, 1), (None, dt.date(2023, 5, 5), 1, 2, 0),
        ("a", None, 2, 4, 0), (None, None, 2, 4, 0),
    }


def test_zone_overlap(spark, scratch):
    def served(route, date, *zones):
        return "".join(stop(route=route, date=date, zone=z) for z in zones)

    folder = tables(
        spark, scratch,
        stop_log=[
            (1, "a", T0, served(1, "2023-05-04", "Z2", "Z1", "Z1", "Z3")),
            (2, "a", T0, served(1, "2023-05-05", "Z1", "Z2")),
            (3, "a", T0, served(2, "2023-05-05", "Z1", " ")),
        ],
    )
    got = {tuple(r) for r in stops.zone_overlap(spark, folder).collect()}
    assert got == {("Z1", "Z2", 2, 1, 2 / 3), ("Z1", "Z3", 1, 1, 1 / 3), ("Z2", "Z3", 1, 1, 1 / 2)}
