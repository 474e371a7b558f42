"""Route-day cost models: training pairs, elastic-net fits and their uses.

The cost job regresses a route-day's total cost on the weight carried, one
model per vehicle type, with an elastic-net penalty (regularisation 0.3, L1
share 0.8, intercept, standardised feature). With a single feature that
model has a closed form in population moments:

    slope     = sign(c) * max(|c|/sx - reg*l1, 0) / (sx * (1 + reg*(1-l1)/sy))
    intercept = my - slope * mx
    mse       = max(sy^2 - 2*slope*c + slope^2*sx^2, 0)
    rmse      = sqrt(mse),   r2 = 1 - mse / sy^2

where mx, my are the means, sx, sy the population standard deviations and c
the population covariance. All of these are partial aggregates, so every type
is fitted in one grouped aggregation over the training rows, however many
rows or types there are. If sx or sy is 0 the slope is 0 and the intercept
my; r2 is null when sy is 0. MLlib's iterative solver gives the same numbers.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.routes import ROUTE_DAY
from parcelflow.session import bounded_broadcast, saved_rows

REG_PARAM = 0.3
L1_RATIO = 0.8
# Largest model table that is broadcast to the training rows; beyond it the
# join falls back to a shuffle.
MAX_BROADCAST_MODELS = 100_000


def training_set(weights_by_type: DataFrame, costs: DataFrame) -> DataFrame:
    """Inner join of per-type route-day weights with summary costs.

    Every matching summary row yields its own row, and each vehicle type of a
    route-day is paired with the route-day's full cost.
    """
    right = costs.where(F.col("total_cost").isNotNull()).select(*ROUTE_DAY, "total_cost")
    return weights_by_type.select("vehicle_type", *ROUTE_DAY, "weight").join(
        right, list(ROUTE_DAY), "inner"
    ).select("vehicle_type", *ROUTE_DAY, "weight", "total_cost")


def join_outer(weights_by_type: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Full outer join of per-type weights with every typed summary row.

    Summary rows with a null route or date can never match. They bypass the
    join and are appended as unmatched rows, so they do not all hash into
    one join partition.
    """
    left = weights_by_type.select("vehicle_type", *ROUTE_DAY, "weight")
    right = summary_rows.select(*ROUTE_DAY, "total_cost")
    keyed = F.col("route").isNotNull() & F.col("stop_date").isNotNull()
    joined = left.join(right.where(keyed), list(ROUTE_DAY), "full_outer")
    loose = right.where(~keyed).select(
        F.lit(None).cast("string").alias("vehicle_type"),
        *ROUTE_DAY,
        F.lit(None).cast("double").alias("weight"),
        "total_cost",
    )
    return joined.select("vehicle_type", *ROUTE_DAY, "weight", "total_cost").unionByName(loose)


def moments(x: Column, y: Column) -> list[Column]:
    """Aggregates that the closed-form fit needs."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
        F.covar_pop(x, y).alias("c"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
    ]


def fit_columns(reg: float = REG_PARAM, l1_ratio: float = L1_RATIO) -> list[Column]:
    """slope, intercept, rmse, r2 from the moments columns."""
    sx, sy, c, mx, my = (F.col(k) for k in ("sx", "sy", "c", "mx", "my"))
    degenerate = (sx == 0) | (sy == 0)
    shrunk = F.greatest(F.abs(c) / sx - F.lit(reg * l1_ratio), F.lit(0.0))
    raw_slope = F.signum(c) * shrunk / (sx * (1 + F.lit(reg * (1 - l1_ratio)) / sy))
    slope = F.when(degenerate, F.lit(0.0)).otherwise(raw_slope)
    intercept = my - slope * mx
    mse = F.greatest(sy * sy - 2 * slope * c + slope * slope * sx * sx, F.lit(0.0))
    r2 = F.when(sy != 0, 1 - mse / (sy * sy))
    return [
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    ]


def fit_by_group(
    rows: DataFrame,
    by: str,
    x: str = "weight",
    y: str = "total_cost",
    reg: float = REG_PARAM,
    l1_ratio: float = L1_RATIO,
) -> DataFrame:
    """One elastic-net model per value of ``by``: n, slope, intercept, rmse, r2,
    plus the observed x range (x_min, x_max)."""
    stats = rows.groupBy(by).agg(*moments(F.col(x), F.col(y)))
    return stats.select(by, "n", *fit_columns(reg, l1_ratio), "x_min", "x_max")


def model_summary(models: DataFrame, by: str = "vehicle_type") -> DataFrame:
    return models.select(by, "n", "slope", "intercept", "rmse", "r2")


def fit_line(models: DataFrame) -> DataFrame:
    """Ends of each fitted line over its observed weight range."""
    return models.select(
        "vehicle_type",
        "x_min",
        (F.col("intercept") + F.col("slope") * F.col("x_min")).alias("y_at_min"),
        "x_max",
        (F.col("intercept") + F.col("slope") * F.col("x_max")).alias("y_at_max"),
    )


def with_models(
    rows: DataFrame, models: DataFrame, columns: tuple[str, ...] = ("slope", "intercept", "rmse")
) -> DataFrame:
    """Attach each row's vehicle-type model, broadcast when the model table
    is small enough (it has one row per type)."""
    small = bounded_broadcast(models.select("vehicle_type", *columns), MAX_BROADCAST_MODELS)
    return rows.join(small, "vehicle_type", "inner")


def residuals(training: DataFrame, models: DataFrame) -> DataFrame:
    """Prediction and residual of every training row under its type's model."""
    joined = with_models(training, models)
    prediction = F.col("intercept") + F.col("slope") * F.col("weight")
    return joined.select(
        "vehicle_type",
        *ROUTE_DAY,
        "weight",
        "total_cost",
        prediction.alias("prediction"),
        (F.col("total_cost") - prediction).alias("residual"),
        "rmse",
    )


def outliers(training: DataFrame, models: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Training rows whose absolute residual exceeds threshold * rmse."""
    r = residuals(training, models)
    return r.where(
        (F.col("rmse") > 0) & (F.abs("residual") > F.lit(threshold) * F.col("rmse"))
    ).select("vehicle_type", *ROUTE_DAY, "weight", "total_cost", "residual")


def predicted_costs(
    weights_by_type: DataFrame, costs: DataFrame, models: DataFrame
) -> DataFrame:
    """Model estimates for route-days that have no usable summary cost."""
    priced = costs.where(F.col("total_cost").isNotNull()).select(*ROUTE_DAY)
    unpriced = weights_by_type.join(priced, list(ROUTE_DAY), "left_anti")
    joined = with_models(unpriced.select("vehicle_type", *ROUTE_DAY, "weight"), models)
    return joined.select(
        "vehicle_type",
        *ROUTE_DAY,
        "weight",
        (F.col("intercept") + F.col("slope") * F.col("weight")).alias("predicted_cost"),
    )


def fit_history(
    rows: DataFrame,
    by: str,
    x: str = "weight",
    y: str = "total_cost",
    reg: float = REG_PARAM,
    l1_ratio: float = L1_RATIO,
) -> DataFrame:
    """Objective of each model before and after every solver step.

    Coordinate descent starts at slope 0 and, having one feature, reaches the
    minimum in one step; a model whose slope stays 0 takes none. The objective
    is half the mean squared error plus the penalty, with x and y standardised.
    Columns: ``by``, total_iterations, iteration (from 0), objective.
    """
    slope = fit_columns(reg, l1_ratio)[0]
    models = rows.groupBy(by).agg(*moments(F.col(x), F.col(y))).select("*", slope)
    sx, sy = F.col("sx"), F.col("sy")
    b = F.col("slope") * sx / sy
    error = 1 - 2 * b * F.col("c") / (sx * sy) + b * b
    penalty = (reg * l1_ratio * F.abs(b) + reg * (1 - l1_ratio) / 2 * b * b) / sy
    start = F.when(sy == 0, F.lit(0.0)).otherwise(F.lit(0.5))
    steps = F.when(F.col("slope") != 0, F.array(start, error / 2 + penalty)).otherwise(
        F.array(start)
    )
    return models.select(by, steps.alias("steps")).select(
        by,
        (F.size("steps") - 1).alias("total_iterations"),
        F.posexplode("steps").alias("iteration", "objective"),
    )


def fit_drivers(rows: DataFrame, features: list[str], y: str = "total_cost") -> DataFrame:
    """One elastic-net model of ``y`` on all ``features``, one row per feature.

    Columns: feature, effect (the coefficient times the feature's deviation),
    coefficient, intercept and n, the latter two alike in all rows. A feature
    that never varies has no effect, and none has if ``y`` never varies. Without
    rows there is no output. Spark adds up the moments; the driver sees only them.
    """
    spark = rows.sparkSession
    rows = saved_rows(rows.select(*(F.col(c).cast("double").alias(c) for c in (*features, y))))
    measures = [f(c).alias(f"{name}_{c}") for c in (*features, y)
                for name, f in (("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max))]
    stats = rows.agg(F.count(F.lit(1)).alias("n"), *measures).first()
    varying = [c for c in features if stats.n and stats[f"low_{c}"] < stats[f"high_{c}"]]
    coefficients = dict.fromkeys(features, 0.0)
    if varying and stats[f"low_{y}"] < stats[f"high_{y}"]:
        model = LinearRegression(
            featuresCol="features", labelCol=y, regParam=REG_PARAM, elasticNetParam=L1_RATIO, solver="normal"
        ).fit(VectorAssembler(inputCols=varying, outputCol="features").transform(rows))
        coefficients |= dict(zip(varying, map(float, model.coefficients), strict=True))
    intercept = stats.n and stats[f"mean_{y}"] - sum(b * stats[f"mean_{c}"] for c, b in coefficients.items())
    return spark.createDataFrame(
        [(c, b * stats[f"sd_{c}"], b, intercept, stats.n) for c, b in coefficients.items() if stats.n],
        "feature string, effect double, coefficient double, intercept double, n long",
    )
