"""Cost jobs: join route-day weights to summary costs and fit cost models.

Each job reads the stop log and the route summary from ``folder`` and runs
as one lazy plan, except where a small model table is materialised to be
broadcast (see ``parcelflow.session.bounded_broadcast``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import costs, routes
from parcelflow.operators import stoplog as sl
from parcelflow.operators.summary import route_summary_ingest, summary_costs
from parcelflow.plans.sql_views import STOPS_CTE, SUMMARY_CTE, fit_sql
from parcelflow.session import checkpoint_root
from parcelflow.sources import tables

log = logging.getLogger(__name__)


def _weights_by_type(spark: SparkSession, folder: str) -> DataFrame:
    complete = sl.complete_stops(tables.stop_log(spark, folder))
    return routes.route_day_weights_by_type(complete)


def _costs(spark: SparkSession, folder: str) -> DataFrame:
    return summary_costs(tables.route_summary(spark, folder))


def route_cost_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """(vehicle_type, route, stop_date, weight, total_cost) of complete matches."""
    return costs.training_set(_weights_by_type(spark, folder), _costs(spark, folder))


def route_cost_join_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Weights per type full-outer-joined with every typed summary row."""
    summary = route_summary_ingest(tables.route_summary(spark, folder))
    return costs.join_outer(_weights_by_type(spark, folder), summary)


def _models(spark: SparkSession, folder: str) -> DataFrame:
    return costs.fit_by_group(route_cost_training_set(spark, folder), "vehicle_type")


def cost_models_by_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """One elastic-net cost model per vehicle type."""
    return costs.model_summary(_models(spark, folder))


def _first_type_training(spark: SparkSession, folder: str) -> DataFrame:
    complete = sl.complete_stops(tables.stop_log(spark, folder), keep=("received_at",))
    labelled = routes.route_day_weight_first_type(complete)
    return costs.training_set(labelled, _costs(spark, folder))


def cost_models_by_first_type(spark: SparkSession, folder: str) -> DataFrame:
    """One model per first-stop type, each route-day under exactly one type."""
    models = costs.fit_by_group(_first_type_training(spark, folder), "vehicle_type")
    return costs.model_summary(models)


def cost_model_for_vehicle(
    spark: SparkSession, folder: str, vehicle_type: str = "van"
) -> DataFrame:
    """The model of one type over the route-days whose first stop is that type."""
    rows = _first_type_training(spark, folder).where(
        F.col("vehicle_type") == F.lit(vehicle_type)
    )
    return costs.model_summary(costs.fit_by_group(rows, "vehicle_type"))


def cost_model_for_vehicle_diagnostics(
    spark: SparkSession, folder: str, vehicle_type: str = "van"
) -> DataFrame:
    """Prediction and residual of each row that one type's model is fitted to.

    The rows and the model are those of ``cost_model_for_vehicle``. The log
    reports the model, its RMSE and R2, and the objective after each iteration.
    """
    rows = _saved(
        _first_type_training(spark, folder).where(F.col("vehicle_type") == F.lit(vehicle_type))
    )
    models = costs.fit_by_group(rows, "vehicle_type")
    for model in costs.model_summary(models).collect():
        log.info("cost model: %s", model.asDict())
    for step in costs.fit_history(rows, "vehicle_type").orderBy("iteration").collect():
        log.info("iteration %d of %d: objective %g", step.iteration, step.total_iterations, step.objective)
    return costs.residuals(rows, models).drop("vehicle_type", "rmse")


def cost_model_for_vehicle_steps(
    spark: SparkSession, folder: str, vehicle_type: str = "van"
) -> DataFrame:
    """How the fit of ``cost_model_for_vehicle`` went: its objective step by step.

    Each row also has the number of steps and the finished model's RMSE and R2.
    """
    rows = _saved(
        _first_type_training(spark, folder).where(F.col("vehicle_type") == F.lit(vehicle_type))
    )
    model = costs.model_summary(costs.fit_by_group(rows, "vehicle_type"))
    return costs.fit_history(rows, "vehicle_type").join(
        model.select("vehicle_type", "rmse", "r2"), "vehicle_type"
    )


def route_cost_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How weight, parcels, stops, distance and time drive a route-day's cost.

    One elastic-net model over all five. ``effect`` is the change in cost for one
    standard deviation of the feature, ``coefficient`` that for one unit.
    """
    stops = sl.typed_stops(
        tables.stop_log(spark, folder),
        ("route", "stop_date", "zone_id", "parcels", "customers", "vehicle_type", "weight"),
        where=F.col("route").isNotNull() & F.col("stop_date").isNotNull(),
    )
    days = routes.route_day_stop_profile(stops).select(*routes.ROUTE_DAY, "weight", "parcels", "n_stops")
    summary = route_summary_ingest(tables.route_summary(spark, folder)).drop("total_weight")
    rows = summary.join(days, list(routes.ROUTE_DAY)).na.drop("any")
    return costs.fit_drivers(rows, ["weight", "parcels", "n_stops", "total_distance", "total_time"])


def cost_fit_line(spark: SparkSession, folder: str) -> DataFrame:
    """Ends of every type's fitted line over its observed weight range."""
    return costs.fit_line(_models(spark, folder))


def _saved(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the checkpoint folder and read it back.

    Jobs that need the same route-day table twice (once to fit the models,
    once to apply them) save it, so the stop log is parsed once per job.
    The table has one row per route-day and type, far fewer than stops.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cost_model_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction and residual of each training row."""
    training = _saved(route_cost_training_set(spark, folder))
    models = costs.fit_by_group(training, "vehicle_type")
    return costs.residuals(training, models).drop("rmse")


def cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows more than three model RMSEs from their type's line."""
    training = _saved(route_cost_training_set(spark, folder))
    return costs.outliers(training, costs.fit_by_group(training, "vehicle_type"))


def predicted_route_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Model cost for route-days without a usable summary cost."""
    weights = _saved(_weights_by_type(spark, folder))
    priced = _costs(spark, folder)
    models = costs.fit_by_group(costs.training_set(weights, priced), "vehicle_type")
    return costs.predicted_costs(weights, priced, models)


def cost_fit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Iterations of each vehicle type's fit and the objective after each."""
    return costs.fit_history(route_cost_training_set(spark, folder), "vehicle_type")


def unmatched_route_days(spark: SparkSession, folder: str) -> DataFrame:
    """Route-days with stops but no usable cost, and summary days without stops."""
    complete = sl.complete_stops(tables.stop_log(spark, folder), ("route", "stop_date"))
    stop_days = complete.select(*routes.ROUTE_DAY).distinct().withColumn("has_stops", F.lit(True))
    summary_days = _costs(spark, folder).groupBy(*routes.ROUTE_DAY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("total_cost").alias("n_costs")
    )
    j = stop_days.join(summary_days, list(routes.ROUTE_DAY), "full_outer")
    side = (
        F.when(F.col("n_rows").isNull(), F.lit("no_summary"))
        .when(F.col("has_stops").isNull(), F.lit("no_stops"))
        .when(F.col("n_costs") == 0, F.lit("no_cost"))
    )
    return j.select(
        side.alias("side"),
        *routes.ROUTE_DAY,
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_summary_rows"),
    ).where(F.col("side").isNotNull())


# Reference SQL (DuckDB) for the jobs above; see parcelflow.plans.sql_views.

_TRAINING = """training AS (
  SELECT w.vehicle_type, w.route, w.stop_date, w.weight, c.total_cost
  FROM weights_by_type w JOIN costs c ON w.route = c.route AND w.stop_date = c.stop_date
  WHERE c.total_cost IS NOT NULL
)"""

_FIRST_TYPE_TRAINING = """first_type AS (
  SELECT route, stop_date,
         arg_min(vehicle_type, (received_at, line_id, stop_pos)) AS vehicle_type,
         sum(weight) AS weight
  FROM complete GROUP BY route, stop_date
),
first_training AS (
  SELECT f.vehicle_type, f.route, f.stop_date, f.weight, c.total_cost
  FROM first_type f JOIN costs c ON f.route = c.route AND f.stop_date = c.stop_date
  WHERE c.total_cost IS NOT NULL
)"""

_PREFIX = f"WITH {STOPS_CTE}, {SUMMARY_CTE}, {_TRAINING}"

ROUTE_COST_TRAINING_SET_SQL = f"""{_PREFIX}
SELECT vehicle_type, route, stop_date, weight, total_cost FROM training"""

ROUTE_COST_JOIN_OUTER_SQL = f"""WITH {STOPS_CTE}, {SUMMARY_CTE}
SELECT w.vehicle_type, coalesce(w.route, s.route) AS route,
       coalesce(w.stop_date, s.stop_date) AS stop_date, w.weight, s.total_cost
FROM weights_by_type w FULL OUTER JOIN summary_typed s
  ON w.route = s.route AND w.stop_date = s.stop_date"""

COST_MODELS_BY_VEHICLE_SQL = f"""{_PREFIX}
SELECT vehicle_type, n, slope, intercept, rmse, r2 FROM ({fit_sql('training')})"""

COST_MODELS_BY_FIRST_TYPE_SQL = f"""{_PREFIX}, {_FIRST_TYPE_TRAINING}
SELECT vehicle_type, n, slope, intercept, rmse, r2 FROM ({fit_sql('first_training')})"""

COST_MODEL_FOR_VEHICLE_SQL = f"""{_PREFIX}, {_FIRST_TYPE_TRAINING}
SELECT vehicle_type, n, slope, intercept, rmse, r2
FROM ({fit_sql('first_training')}) WHERE vehicle_type = 'van'"""

COST_MODEL_FOR_VEHICLE_DIAGNOSTICS_SQL = f"""{_PREFIX}, {_FIRST_TYPE_TRAINING}
SELECT t.route, t.stop_date, t.weight, t.total_cost,
       m.intercept + m.slope * t.weight AS prediction,
       t.total_cost - m.intercept - m.slope * t.weight AS residual
FROM first_training t JOIN ({fit_sql('first_training')}) m ON t.vehicle_type = m.vehicle_type
WHERE t.vehicle_type = 'van'"""

COST_FIT_LINE_SQL = f"""{_PREFIX}
SELECT vehicle_type, x_min, intercept + slope * x_min AS y_at_min,
       x_max, intercept + slope * x_max AS y_at_max
FROM ({fit_sql('training')})"""

_RESIDUALS = f"""residuals AS (
  SELECT t.vehicle_type, t.route, t.stop_date, t.weight, t.total_cost,
         m.intercept + m.slope * t.weight AS prediction,
         t.total_cost - (m.intercept + m.slope * t.weight) AS residual, m.rmse
  FROM training t JOIN ({fit_sql('training')}) m ON t.vehicle_type = m.vehicle_type
)"""

COST_MODEL_RESIDUALS_SQL = f"""{_PREFIX}, {_RESIDUALS}
SELECT vehicle_type, route, stop_date, weight, total_cost, prediction, residual
FROM residuals"""

COST_OUTLIERS_SQL = f"""{_PREFIX}, {_RESIDUALS}
SELECT vehicle_type, route, stop_date, weight, total_cost, residual
FROM residuals WHERE rmse > 0 AND abs(residual) > 3 * rmse"""

PREDICTED_ROUTE_COST_SQL = f"""{_PREFIX}
SELECT w.vehicle_type, w.route, w.stop_date, w.weight,
       m.intercept + m.slope * w.weight AS predicted_cost
FROM weights_by_type w JOIN ({fit_sql('training')}) m ON w.vehicle_type = m.vehicle_type
WHERE NOT EXISTS (
  SELECT 1 FROM costs c
  WHERE c.route = w.route AND c.stop_date = w.stop_date AND c.total_cost IS NOT NULL
)"""

UNMATCHED_ROUTE_DAYS_SQL = f"""WITH {STOPS_CTE}, {SUMMARY_CTE},
stop_days AS (SELECT DISTINCT route, stop_date FROM complete),
summary_days AS (
  SELECT route, stop_date, count(*) AS n_rows, count(total_cost) AS n_costs
  FROM costs GROUP BY route, stop_date
)
SELECT 'no_summary' AS side, d.route, d.stop_date, CAST(0 AS BIGINT) AS n_summary_rows
FROM stop_days d ANTI JOIN summary_days s ON d.route = s.route AND d.stop_date = s.stop_date
UNION ALL
SELECT 'no_cost', s.route, s.stop_date, CAST(s.n_rows AS BIGINT)
FROM summary_days s SEMI JOIN stop_days d ON d.route = s.route AND d.stop_date = s.stop_date
WHERE s.n_costs = 0
UNION ALL
SELECT 'no_stops', s.route, s.stop_date, CAST(s.n_rows AS BIGINT)
FROM summary_days s ANTI JOIN stop_days d ON d.route = s.route AND d.stop_date = s.stop_date"""


def cost_per_kg_by_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Priced route-days, weight, cost and cost per kilogram per vehicle type.

    cost_per_kg is total cost over total weight of the type's training rows
    (null when that weight is 0), so heavy route-days weigh in proportion.
    """
    training = route_cost_training_set(spark, folder)
    return training.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("n_route_days"),
        F.sum("weight").alias("weight"),
        F.sum("total_cost").alias("total_cost"),
    ).select(
        "vehicle_type",
        "n_route_days",
        "weight",
        "total_cost",
        F.when(F.col("weight") != 0, F.col("total_cost") / F.col("weight")).alias("cost_per_kg"),
    )


COST_PER_KG_BY_VEHICLE_SQL = f"""{_PREFIX}
SELECT vehicle_type, CAST(count(*) AS BIGINT) AS n_route_days, sum(weight) AS weight,
       sum(total_cost) AS total_cost,
       CASE WHEN sum(weight) <> 0 THEN sum(total_cost) / sum(weight) END AS cost_per_kg
FROM training GROUP BY vehicle_type"""


def route_day_cost_per_parcel(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per parcel of every priced route-day.

    Parcels are summed per route-day over all stops (copies of a line once),
    then paired with each summary row that has a cost, like the training
    rows: a route-day listed twice gives two rows. cost_per_parcel is null
    when the route-day has no parcels.
    """
    stops = sl.typed_stops(
        tables.stop_log(spark, folder),
        ("route", "stop_date", "parcels"),
        where=F.col("route").isNotNull() & F.col("stop_date").isNotNull(),
    )
    parcels = stops.groupBy(*routes.ROUTE_DAY).agg(F.try_sum("parcels").alias("parcels"))
    priced = _costs(spark, folder).where(F.col("total_cost").isNotNull())
    joined = parcels.join(priced, list(routes.ROUTE_DAY), "inner")
    return joined.select(
        *routes.ROUTE_DAY,
        "parcels",
        "total_cost",
        F.when(F.col("parcels") != 0, F.col("total_cost") / F.col("parcels")).alias(
            "cost_per_parcel"
        ),
    )


ROUTE_DAY_COST_PER_PARCEL_SQL = f"""WITH {STOPS_CTE}, {SUMMARY_CTE},
day_parcels AS (
  SELECT route, stop_date, CAST(sum(parcels) AS BIGINT) AS parcels FROM stops
  WHERE route IS NOT NULL AND stop_date IS NOT NULL GROUP BY route, stop_date
)
SELECT p.route, p.stop_date, p.parcels, c.total_cost,
       CASE WHEN p.parcels <> 0 THEN c.total_cost / p.parcels END AS cost_per_parcel
FROM day_parcels p JOIN costs c ON p.route = c.route AND p.stop_date = c.stop_date
WHERE c.total_cost IS NOT NULL"""
