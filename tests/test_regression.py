"""The grouped closed-form elastic-net fit against known values and MLlib."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from parcelflow.operators import costs

# (x, y, slope, intercept, rmse, r2) measured with MLlib at maxIter=10,
# regParam=0.3, elasticNetParam=0.8; None marks an undefined R².
CASES = [
    ([1, 2, 3, 4], [3, 5, 7, 9], 1.738684, 1.653291, 0.292161, 0.982928),
    ([10, 20, 30, 40], [50, 42, 29, 21], -0.973336, 59.833405, 1.157095, 0.989395),
    ([1, 2, 3, 4], [1.0, 1.1, 1.2, 1.3], 0.0, 1.15, 0.111803, 0.0),
    ([2, 2, 2], [1, 5, 6], 0.0, 4.0, 2.160247, 0.0),
    ([1, 2, 3], [5, 5, 5], 0.0, 5.0, 0.0, None),
    ([2], [5], 0.0, 5.0, 0.0, None),
]


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [
        (f"g{i}", float(x), float(y))
        for i, (xs, ys, *_rest) in enumerate(CASES)
        for x, y in zip(xs, ys, strict=True)
    ]
    df = spark.createDataFrame(rows, "g string, weight double, total_cost double")
    return {r.g: r for r in costs.fit_by_group(df, "g").collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_closed_form_matches_known_fits(fitted, i):
    _x, _y, slope, intercept, rmse, r2 = CASES[i]
    r = fitted[f"g{i}"]
    assert r.slope == pytest.approx(slope, abs=1e-6)
    assert r.intercept == pytest.approx(intercept, abs=1e-6)
    assert r.rmse == pytest.approx(rmse, abs=1e-6)
    if r2 is None:
        assert r.r2 is None
    else:
        assert r.r2 == pytest.approx(r2, abs=1e-6)


def test_closed_form_matches_mllib_on_noisy_data(spark):
    import random

    rnd = random.Random(7)
    rows = [(float(x), 3.0 + 0.5 * x + rnd.gauss(0, 4)) for x in range(200)]
    df = spark.createDataFrame(rows, "weight double, total_cost double")
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(
        VectorAssembler(inputCols=["weight"], outputCol="features").transform(
            df.withColumnRenamed("total_cost", "label")
        )
    )
    from pyspark.sql import functions as F

    ours = costs.fit_by_group(df.withColumn("g", F.lit(1)), "g").first()
    assert ours.slope == pytest.approx(model.coefficients[0], rel=1e-6)
    assert ours.intercept == pytest.approx(model.intercept, rel=1e-6)
    assert ours.rmse == pytest.approx(model.summary.rootMeanSquaredError, rel=1e-6)
    assert ours.r2 == pytest.approx(model.summary.r2, rel=1e-6)


def test_empty_group_gives_no_model(spark):
    df = spark.createDataFrame([], "g string, weight double, total_cost double")
    assert costs.fit_by_group(df, "g").count() == 0


def test_residuals_have_zero_mean_and_rmse(spark):
    rows = [("van", float(x), 2.0 * x + 1 + (-1) ** x) for x in range(1, 50)]
    df = spark.createDataFrame(rows, "vehicle_type string, weight double, total_cost double")
    df = df.selectExpr("vehicle_type", "1L as route", "date'2023-05-04' as stop_date", "weight", "total_cost")
    models = costs.fit_by_group(df, "vehicle_type")
    res = [r.residual for r in costs.residuals(df, models).collect()]
    rmse = models.first().rmse
    assert abs(sum(res) / len(res)) < 1e-9
    assert math.sqrt(sum(v * v for v in res) / len(res)) == pytest.approx(rmse, rel=1e-9)


def test_history_ends_at_the_solvers_objective(spark):
    rows = [("van", float(x), 2.0 * x + 1 + 5 * (-1) ** x) for x in range(1, 30)]
    rows += [("flat", float(x), 5.0) for x in range(3)] + [("still", 2.0, float(y)) for y in range(3)]
    df = spark.createDataFrame(rows, "vehicle_type string, weight double, total_cost double")
    got = {}
    for r in costs.fit_history(df, "vehicle_type").orderBy("iteration").collect():
        got.setdefault(r.vehicle_type, []).append(r.objective)
        assert r.iteration == len(got[r.vehicle_type]) - 1 <= r.total_iterations
    assert got["flat"] == [0.0] and got["still"] == [0.5]
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(
        VectorAssembler(inputCols=["weight"], outputCol="features").transform(
            df.where("vehicle_type = 'van'").withColumnRenamed("total_cost", "label")
        )
    )
    history = model.summary.objectiveHistory
    assert got["van"] == pytest.approx([history[0], history[-1]], rel=1e-6)
