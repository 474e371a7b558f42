"""Cost models over several features, and the choice of a vehicle by them."""

from __future__ import annotations

import datetime as dt

import numpy as np
from test_small_tables import T0, stop, summary_row, tables

from parcelflow.operators.costs import fit_drivers
from parcelflow.plans import costs, first_uploads

SCHEMA = "a double, b double, c double, same double, total_cost double"


def test_known_effects_are_found_and_the_objective_is_least(spark):
    rng = np.random.default_rng(1)
    x = rng.normal([5, 100, 0], [1, 20, 3], (500, 3))
    y = 7 + 4 * x[:, 0] + 0.5 * x[:, 1] + rng.normal(0, 1, 500)  # c has no effect
    rows = [(*map(float, r), 3.0, float(t)) for r, t in zip(x, y, strict=True)]
    features = ["a", "b", "c", "same"]
    found = {r.feature: r for r in fit_drivers(spark.createDataFrame(rows, SCHEMA), features).collect()}
    assert abs(found["a"].coefficient - 4) < 0.4 and abs(found["b"].coefficient - 0.5) < 0.05
    assert abs(found["c"].effect) < 0.2 and found["same"].effect == found["same"].coefficient == 0
    assert {(r.n, round(r.intercept, 6)) for r in found.values()} == {(500, round(found["a"].intercept, 6))}

    z, sy = (x - x.mean(0)) / x.std(0), y.std()

    def objective(b):
        return np.mean(((y - y.mean()) / sy - z @ b) ** 2) / 2 + (0.24 * abs(b).sum() + 0.03 * (b**2).sum()) / sy

    b = np.array([found[f].effect for f in "abc"]) / sy
    least = min(objective(b + step) for step in rng.normal(0, 0.01, (3000, 3)))
    assert objective(b) <= 1.001 * least


def test_constant_cost_and_no_rows(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 9.0), (2.0, 1.0, 3.0, 4.0, 9.0)], SCHEMA)
    found = fit_drivers(rows, ["a", "b"]).collect()
    assert [tuple(r) for r in found] == [("a", 0.0, 0.0, 9.0, 2), ("b", 0.0, 0.0, 9.0, 2)]
    assert fit_drivers(rows.where("false"), ["a", "b"]).count() == 0


def test_drivers_use_every_complete_summary_row(spark, scratch):
    load = {"route": 1, "date": "2023-05-04", "parcels": 2, "weight": 1}
    folder = tables(
        spark, scratch, stop_log=[(1, "a", T0, stop(**load) + stop(**load))],
        route_summary=[("1", "2023-05-04", "10", None, "5", "60", None)] * 2
        + [("1", "2023-05-04", "10", None, None, "60", None), ("2", "2023-05-04", "10", None, "5", "60", None)],
    )
    found = costs.route_cost_drivers(spark, folder).collect()
    assert len(found) == 5 and {(r.n, r.intercept, r.effect) for r in found} == {(2, 10.0, 0.0)}


def test_cheapest_vehicle_with_ties_and_loads_that_none_can_carry(spark, scratch):
    log, summary = [], []

    def day(number, vehicle, weight, cost):
        date = f"2023-05-{number:02}"
        log.append((number, "a", T0, stop(route=1, date=date, vehicle=vehicle, weight=weight)))
        if cost:
            summary.append(summary_row("1", date, str(cost)))

    for i, weight in enumerate((10, 20)):  # the same costs for vans and cars: a tie
        day(1 + i, "van", weight, 50)
        day(3 + i, " CAR", weight, 50)
        day(5 + i, "truck", weight * 2, 40)
    day(7, "van", 15, None)
    day(8, "truck", 15, None)
    day(9, "van", 99, None)
    day(10, "bike", 30, None)
    found = {r.stop_date: tuple(r)[2:] for r in first_uploads.cheapest_vehicle_by_route_day(
        spark, tables(spark, scratch, stop_log=log, route_summary=summary)).collect()}
    assert len(found) == 10
    assert found[dt.date(2023, 5, 7)] == ("van", 15.0, 50.0, "car", 50.0)
    assert found[dt.date(2023, 5, 8)] == ("truck", 15.0, 40.0, "car", 50.0)
    assert found[dt.date(2023, 5, 9)] == ("van", 99.0, 50.0, None, None)
    assert found[dt.date(2023, 5, 10)] == ("bike", 30.0, None, "truck", 40.0)
    assert found[dt.date(2023, 5, 2)] == ("van", 20.0, 50.0, "truck", 40.0)
