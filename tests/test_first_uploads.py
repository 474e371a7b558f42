"""Reports that leave out repeated uploads, on small invented tables."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from test_small_tables import T0, stop, summary_row, tables

from parcelflow.plans import costs, first_uploads, stops, summary


def test_month_counts_a_repeated_upload_once(spark, scratch):
    first = stop(route=1, date="2023-05-04", zone="Z1", parcels=4, weight=2) + stop(
        route=1, date="2023-05-04", zone="Z2"
    )
    folder = tables(
        spark, scratch,
        stop_log=[
            (1, "a", T0, first), (2, "b", T0, first), (2, "b", T0, first),
            (3, "a", T0, stop(route=2, date="2023-05-31", zone="Z1", parcels=6)),
            (4, "a", T0, stop(route=1, date="2023-06-01", customers=3)),
        ],
        route_summary=[
            summary_row("1", "2023-05-04", "10"), summary_row("1", "2023-05-04", "10.0"),
            summary_row("2", "2023-05-31", "7"), summary_row("2", "2023-05-31", "8"),
            summary_row("1", "2023-07-01", "5"),
        ],
    )
    got = {tuple(r) for r in first_uploads.monthly_operations_report(spark, folder).collect()}
    assert got == {
        (dt.date(2023, 5, 1), 2, 1, 3, 10, None, 2.0, 1, 10.0, 2.5),
        (dt.date(2023, 6, 1), 1, 0, 1, None, 3, None, 0, None, None),
    }


def test_weights_of_log_and_summary(spark, scratch):
    day = "2023-05-04"
    load = stop(route=1, date=day, weight=1.5)
    folder = tables(
        spark, scratch,
        stop_log=[
            (1, "a", T0, load), (2, "b", T0, load), (3, "a", T0, stop(route=1, date=day)),
            (4, "a", T0, stop(route=2, date=day)), (5, "a", T0, stop(route=3, date=day, weight=1)),
        ],
        route_summary=[
            ("1", day, None, "1.5", None, None, None), ("2", day, None, "4", None, None, None),
            ("2", day, None, "5", None, None, None), ("3", day, None, "NA", None, None, None),
        ],
    )
    got = {tuple(r)[:1] + tuple(r)[2:] for r in first_uploads.weight_reconciliation(spark, folder).collect()}
    assert got == {(1, 3.0, 1, 1.5, 1.5, 1.5), (2, None, 1, 0.0, None, None)}


def test_models_are_tested_on_later_days(spark, scratch):
    # ten days; the first seven are fitted, and the cost is 10 a kilogram throughout
    days = [f"2023-05-{d:02}" for d in range(1, 11)]
    types = ["van", " VAN", "Van "]
    folder = tables(
        spark, scratch,
        stop_log=[
            (i, "a", T0, stop(route=1, date=d, vehicle=types[i % 3], weight=i + 1))
            for i, d in enumerate(days)
        ],
        route_summary=[summary_row("1", d, str(10 * (i + 1))) for i, d in enumerate(days)],
    )
    (row,) = first_uploads.validated_cost_models(spark, folder).collect()
    assert (row.vehicle_type, row.last_fit_date) == ("van", dt.date(2023, 5, 7))
    assert (row.n_fit, row.n_test) == (7, 3)
    assert row.slope == pytest.approx(10, rel=0.05)
    assert row.test_rmse < 5 < row.mean_rmse


def test_no_training_rows_no_models(spark, scratch):
    folder = tables(spark, scratch, stop_log=[(1, "a", T0, " ")], route_summary=[summary_row("1", "x", "1")])
    assert first_uploads.validated_cost_models(spark, folder).count() == 0
    assert costs.cost_model_for_vehicle_diagnostics(spark, folder).count() == 0


def test_diagnostics_report_the_fit(spark, scratch, caplog):
    folder = tables(
        spark, scratch,
        stop_log=[
            (i, "a", T0, stop(route=i, date="2023-05-04", vehicle="van", weight=i)) for i in (1, 2, 4)
        ],
        route_summary=[summary_row(str(i), "2023-05-04", str(i * i)) for i in (1, 2, 4)],
    )
    with caplog.at_level(logging.INFO, "parcelflow"):
        rows = costs.cost_model_for_vehicle_diagnostics(spark, folder).collect()
    assert len(rows) == 3 and sum(r.residual for r in rows) == pytest.approx(0, abs=1e-9)
    assert "rmse" in caplog.text and "iteration 1 of 1" in caplog.text


def test_summary_columns_get_the_types_of_their_values(spark, scratch):
    folder = tables(
        spark, scratch,
        route_summary=[("1", "2023-05-04", "1.5", "", "x", "7", None), ("2", "", "NaN", "", "1", None, "")],
    )
    typed = summary.route_summary_typed(spark, folder)
    assert [t for _, t in typed.dtypes] == ["bigint", "date", "double", "string", "string", "bigint", "string"]
    first = typed.orderBy("route").first()
    assert tuple(first) == (1, dt.date(2023, 5, 4), 1.5, "", "x", 7, None)


def test_totals_keep_missing_values_apart_from_subtotals(spark, scratch):
    first = stop(route=1, date="2023-05-04", zone="Z1", weekday=4, parcels=4, weight=2)
    folder = tables(
        spark, scratch,
        stop_log=[
            (1, "north/a.txt", T0, first), (2, "south/b.txt", T0, first),
            (3, "north/a.txt", T0, stop(route=1, date="2023-05-04", weekday=4, parcels=3)),
            (4, "a.txt", T0, stop(date="2023-06-01", zone="Z1", customers=2)),
        ],
    )
    rows = [tuple(r) for r in first_uploads.operations_totals(spark, folder).collect()]
    by_level = {level: {r[1:] for r in rows if r[0] == level} for level in {r[0] for r in rows}}
    assert len(by_level) == 16
    assert by_level[""] == {(None, None, None, None, 3, 1, 7, 2, 2.0)}
    assert by_level["depot"] == {
        ("north", None, None, None, 2, 1, 7, None, 2.0), (None, None, None, None, 1, 0, None, 2, None),
    }
    assert by_level["zone_id,month"] == {
        (None, "Z1", None, dt.date(2023, 5, 1), 1, 1, 4, None, 2.0),
        (None, None, None, dt.date(2023, 5, 1), 1, 1, 3, None, None),
        (None, "Z1", None, dt.date(2023, 6, 1), 1, 0, None, 2, None),
    }
    for level in by_level.values():
        assert sum(r[4] for r in level) == 3


def test_totals_count_a_route_day_once_in_each_group(spark, scratch):
    def at(zone, weekday, parcels=1, day="2023-05-04"):
        return stop(route=1, date=day, zone=zone, weekday=weekday, parcels=parcels)

    most = 2**63 - 1
    folder = tables(
        spark, scratch,
        stop_log=[
            (1, "north/a.txt", T0, at("Z1", 4) + at("Z2", 4) + at("Z1", 5)),
            (2, "south/a.txt", T0, at("Z1", 4, most)), (3, "south/a.txt", T0, at("Z1", 4, 2)),
            (4, "south/a.txt", T0, at("Z1", 4, -5) + at("Z1", 4, day="2023-06-01")),
        ],
    )
    totals = first_uploads.operations_totals(spark, folder)
    got = {tuple(r)[:5]: (r.n_stops, r.n_route_days, r.parcels) for r in totals.collect()}
    may = dt.date(2023, 5, 1)
    assert got["", None, None, None, None] == (7, 2, None)
    assert got["month", None, None, None, may] == (6, 1, most)
    assert got["depot,zone_id", "north", "Z1", None, None] == (2, 1, 2)
    assert got["zone_id,weekday", None, "Z1", 4, None] == (5, 2, most - 1)
    # levels are formed from totals: stops' route-days aren't repeated for each of them
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "Expand" in x and "route#" in x]


def test_customers_bear_costs_by_weight(spark, scratch):
    day, other = "2023-05-04", "2023-05-05"
    load = stop(route=1, date=day, weight=1, company="A", kind="shop")
    folder = tables(
        spark, scratch,
        stop_log=[
            (1, "a", T0, load), (2, "b", T0, load),
            (3, "a", T0, stop(route=1, date=day, weight=3, company="B") + stop(route=1, date=day, weight=0)),
            (4, "a", T0, stop(route=2, date=day, weight=5, company="A", kind="shop")),
            (5, "a", T0, stop(route=1, date=other, weight=2, company="", kind="")),
        ],
        route_summary=[
            summary_row("1", day, "100"), summary_row("2", day, "7"), summary_row("2", day, "8"),
        ],
    )
    got = {tuple(r)[1:] for r in first_uploads.monthly_customer_costs(spark, folder).collect()}
    assert got == {
        ("A", "shop", 2, 6.0, 5.0, 25.0), ("B", None, 1, 3.0, 0.0, 75.0), (None, None, 1, 2.0, 2.0, None),
    }


def test_service_stretches_and_gaps(spark, scratch):
    days = ["2023-02-27", "2023-02-28", "2023-03-01", "2023-03-05", "2023-03-07"]
    folder = tables(
        spark, scratch,
        stop_log=[(i, "a", T0, stop(route="007", date=d) * 2) for i, d in enumerate(days)]
        + [(8, "a", T0, stop(route=7, date=days[0])), (9, "a", T0, stop(route=8, date=days[0]) + stop(route=8))],
    )
    got = sorted(tuple(r) for r in stops.route_service_gaps(spark, folder).collect())
    date = dt.date.fromisoformat
    assert got == [
        (7, date(days[0]), date(days[2]), 3, None), (7, date(days[3]), date(days[3]), 1, 3),
        (7, date(days[4]), date(days[4]), 1, 1), (8, date(days[0]), date(days[0]), 1, None),
    ]


def test_forecast_is_the_mean_of_the_same_weekday(spark, scratch):
    last = T0.date()

    def back(days):
        return str(last - dt.timedelta(days))

    folder = tables(
        spark, scratch,
        stop_log=[
            (1, "a", T0, stop(date=back(0), zone="Z1", parcels=8)),
            (2, "a", T0, stop(date=back(7), zone="Z1", parcels=16) + stop(date=back(7), zone="Z1")),
            (3, "a", T0, stop(date=back(56), zone="Z1", parcels=80)),
            (4, "a", T0, stop(date=back(62), zone="Z2")), (5, "a", T0, stop(date=back(63), zone="Z3", parcels=1)),
            (6, "a", T0, stop(date=back(-400), zone="Z4", parcels=1)),
        ],
    )
    rows = first_uploads.zone_load_forecast(spark, folder).collect()
    assert {r.zone_id for r in rows} == {"Z1", "Z2"} and len(rows) == 14
    busy = [tuple(r) for r in rows if r.forecast or r.previous_load or r.previous_forecast]
    assert busy == [("Z1", last + dt.timedelta(7), 3.0, 8, 12.0)]
    earlier = first_uploads.zone_load_forecast(spark, folder, last - dt.timedelta(1)).collect()
    assert [r.forecast for r in earlier if r.zone_id == "Z1" and r.day == last] == [12.0]


def test_steps_of_a_fit_end_with_its_quality(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    steps = sorted(costs.cost_model_for_vehicle_steps(spark, folder).collect(), key=lambda r: r.iteration)
    model = costs.cost_model_for_vehicle(spark, folder).first()
    assert [r.iteration for r in steps] == list(range(steps[0].total_iterations + 1))
    assert [r.objective for r in steps] == sorted((r.objective for r in steps), reverse=True)
    assert all((r.rmse, r.r2) == pytest.approx((model.rmse, model.r2)) for r in steps)
    assert costs.cost_model_for_vehicle_steps(spark, folder, "no such type").collect() == []
