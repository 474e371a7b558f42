"""Reports over stops from which repeated uploads are left out.

A depot sometimes uploads a line again under another line id. The jobs here count
such a line once, so loads and costs aren't inflated, or show how much of a
route-day's weight comes from repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.text import strip_ws
from parcelflow.operators import costs, routes
from parcelflow.operators import stoplog as sl
from parcelflow.operators.summary import (
    route_summary_ingest,
    summary_by_route_day,
    summary_costs,
)
from parcelflow.plans.sql_views import (
    STOPS_CTE,
    SUMMARY_CTE,
    WS,
    attribute_sql,
    fit_sql,
    strip_sql,
)
from parcelflow.plans.stops import depot_of, duplicate_uploads
from parcelflow.session import bounded_broadcast, checkpoint_root, saved_rows
from parcelflow.sources import tables

#: Tenths of the training rows, earliest first, that validated models are fitted to.
FIT_TENTHS = 7
#: Weeks whose loads a forecast is the mean of.
FORECAST_WEEKS = 8


def _first_uploads(spark: SparkSession, folder: str, stops: DataFrame) -> DataFrame:
    """``stops`` without those of repeated uploads."""
    repeats = duplicate_uploads(spark, folder).select("line_id")
    return stops.join(repeats, "line_id", "left_anti")


def monthly_operations_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's route-days, zones, stops, loads, cost and cost per parcel.

    A route-day has a cost when its summary rows agree on one. cost_per_parcel
    divides by the parcels of those route-days only.
    """
    stops = sl.typed_stops(
        tables.stop_log(spark, folder),
        ("route", "stop_date", "zone_id", "parcels", "customers", "vehicle_type", "weight"),
        where=F.col("route").isNotNull() & F.col("stop_date").isNotNull(),
    )
    days = routes.route_day_stop_profile(_first_uploads(spark, folder, stops))
    priced = summary_by_route_day(tables.route_summary(spark, folder)).where("min_cost = max_cost")
    cost = F.col("min_cost")
    return (
        days.join(priced, list(routes.ROUTE_DAY), "left")
        .groupBy(F.trunc("stop_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_route_days"),
            F.count_if(F.col("n_zones") > 1).alias("n_multi_zone"),
            F.sum("n_stops").alias("n_stops"),
            F.try_sum("parcels").alias("parcels"),
            F.try_sum("customers").alias("customers"),
            F.sum("weight").alias("weight"),
            F.count(cost).alias("n_priced"),
            F.sum(cost).alias("total_cost"),
            F.try_sum(F.when(cost.isNotNull(), F.col("parcels"))).alias("priced_parcels"),
        )
        .withColumn(
            "cost_per_parcel",
            F.when(F.col("priced_parcels") != 0, F.col("total_cost") / F.col("priced_parcels")),
        )
        .drop("priced_parcels")
    )


def operations_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries by depot, zone, weekday and month, with every subtotal.

    ``level`` names the columns that a row is a total of, ``''`` for the grand
    total; the others are null. A null in a named column stands for stops without
    that value, so each level covers all stops.
    """
    stops = sl.typed_stops(
        tables.stop_log(spark, folder),
        ("route", "stop_date", "zone_id", "weekday", "parcels", "customers", "weight"),
        keep=("source_file",),
    )
    by = ("depot", "zone_id", "weekday", "month")
    # decimals, as a part's total may be too large for a bigint where the whole isn't
    whole = [F.sum(F.col(c).cast("decimal(19,0)")).alias(c) for c in ("parcels", "customers")]
    loads = saved_rows(
        _first_uploads(spark, folder, stops)
        .withColumns({"depot": depot_of("source_file"), "month": F.trunc("stop_date", "month")})
        .groupBy(*by, *routes.ROUTE_DAY)
        .agg(F.count(F.lit(1)).alias("n_stops"), *whole, F.sum("weight").alias("weight"))
    )
    measures = ("n_stops", "parcels", "customers", "weight")
    sums = loads.cube(*by).agg(
        F.grouping_id().alias("left_out"), *[F.sum(c).alias(c) for c in measures]
    )
    named = [F.when(F.col("left_out").bitwiseAND(8 >> i) == 0, F.lit(c)) for i, c in enumerate(by)]
    return (
        sums.unionByName(_route_days_by_level(loads), allowMissingColumns=True)
        .groupBy("left_out", *by)
        .agg(
            F.coalesce(F.sum("n_route_days"), F.lit(0)).alias("n_route_days"),
            *[F.sum(c).alias(c) for c in measures],
        )
        .select(
            F.concat_ws(",", *named).alias("level"), *by, "n_stops", "n_route_days",
            *[F.col(c).try_cast("bigint").alias(c) for c in ("parcels", "customers")], "weight",
        )
    )


def _route_days_by_level(loads: DataFrame) -> DataFrame:
    """Number of route-days in each group of a cube by depot, zone, weekday and month.

    ``left_out`` is the level as ``grouping_id`` gives it. A route-day first lists
    its own groups of each level, once each, so that only counts are left to add
    up. It lies in one month, so the months' counts add up as well.
    """
    places = {"depot": 8, "zone_id": 4, "weekday": 2}

    def groups(left_out: int) -> Column:
        kept = [F.when(F.lit(not left_out & bit), F.col(c)).alias(c) for c, bit in places.items()]
        return F.collect_set(F.struct(F.lit(left_out).cast("bigint").alias("left_out"), *kept))

    months = F.array(
        F.struct(F.lit(0).alias("bit"), "month"),
        F.struct(F.lit(1).alias("bit"), F.lit(None).cast("date").alias("month")),
    )
    return (
        loads.where("route is not null and stop_date is not null")
        .repartition(*routes.ROUTE_DAY)
        .groupBy(*routes.ROUTE_DAY, "month")
        .agg(F.concat(*map(groups, range(0, 16, 2))).alias("groups"))
        .select("month", F.inline("groups"))
        .groupBy("left_out", *places, "month")
        .agg(F.count(F.lit(1)).alias("n_route_days"))
        .select("left_out", *places, "n_route_days", F.inline(months))
        .withColumn("left_out", F.col("left_out") + F.col("bit"))
        .drop("bit")
    )


def monthly_customer_costs(spark: SparkSession, folder: str) -> DataFrame:
    """What each company and kind of customer bears of the costs of a month.

    A route-day's cost is divided among its stops by weight; stops without a
    weight above 0 bear nothing and aren't counted. A route-day has a cost when
    its summary rows agree on one; ``unpriced_weight`` went on the others.
    """
    customer = ("company", "kind")
    stops = sl.typed_stops(
        tables.stop_log(spark, folder),
        (*routes.ROUTE_DAY, "weight", *customer),
        where=F.col("route").isNotNull() & F.col("stop_date").isNotNull() & (F.col("weight") > 0),
    )
    loads = saved_rows(
        _first_uploads(spark, folder, stops)
        .groupBy(*routes.ROUTE_DAY, *customer)
        .agg(F.count(F.lit(1)).alias("n_stops"), F.sum("weight").alias("weight"))
    )
    priced = (
        summary_by_route_day(tables.route_summary(spark, folder))
        .where("min_cost = max_cost")
        .select(*routes.ROUTE_DAY, F.col("min_cost").alias("day_cost"))
    )
    days = loads.groupBy(*routes.ROUTE_DAY).agg(F.sum("weight").alias("day_weight"))
    share = F.col("weight") / F.col("day_weight")
    unpriced = F.when(F.col("day_cost").isNull(), F.col("weight"))
    return (
        loads.join(days.join(priced, list(routes.ROUTE_DAY)), list(routes.ROUTE_DAY), "left")
        .groupBy(F.trunc("stop_date", "month").alias("month"), *customer)
        .agg(
            F.sum("n_stops").alias("n_stops"),
            F.sum("weight").alias("weight"),
            F.coalesce(F.sum(unpriced), F.lit(0.0)).alias("unpriced_weight"),
            F.sum(F.col("day_cost") * share).alias("cost"),
        )
    )


def zone_load_forecast(
    spark: SparkSession, folder: str, last_day: dt.date | None = None
) -> DataFrame:
    """Each zone's expected parcels on the seven days after ``last_day``.

    The forecast is the mean load of the same weekday in the eight weeks before;
    days without stops count as 0. ``previous_load`` is the load a week before
    the day and ``previous_forecast`` what this rule gave for it. Zones without a
    stop in the nine weeks up to ``last_day`` are left out. By default that is
    the latest stop date that isn't after the last upload, so that mistyped
    dates in the future don't count.
    """
    lines = tables.stop_log(spark, folder)
    stops = sl.typed_stops(
        lines, ("stop_date", "zone_id", "parcels"),
        where=F.col("stop_date").isNotNull() & F.col("zone_id").isNotNull(),
    )
    parcels = F.when(F.count("parcels") == 0, F.lit(0)).otherwise(F.try_sum("parcels"))
    loads = _first_uploads(spark, folder, stops).groupBy("zone_id", "stop_date").agg(parcels.alias("load"))
    if last_day is None:
        loads = saved_rows(loads)
        last_upload = F.lit(lines.agg(F.to_date(F.max("received_at"))).first()[0]).cast("date")
        last_day = loads.where(F.col("stop_date") <= last_upload).agg(F.max("stop_date")).first()[0]
    last = F.lit(last_day).cast("date")
    first = F.date_sub(last, 7 * (FORECAST_WEEKS + 1) - 1)
    age = F.date_diff("day", "stop_date")

    def load_of(from_week: int, to_week: int):
        """The day's own weekday, so many weeks before it."""
        return F.when((age % 7 == 0) & (age / 7).between(from_week, to_week), F.col("load"))

    def mean(loads):
        return F.coalesce(F.sum(loads.cast("double")), F.lit(0.0)) / FORECAST_WEEKS

    return (
        loads.where(F.col("stop_date").between(first, last))
        .withColumn("day", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, 7))))
        .groupBy("zone_id", "day")
        .agg(
            mean(load_of(1, FORECAST_WEEKS)).alias("forecast"),
            F.coalesce(F.max(load_of(1, 1)), F.lit(0)).cast("bigint").alias("previous_load"),
            mean(load_of(2, FORECAST_WEEKS + 1)).alias("previous_forecast"),
        )
    )


def weight_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each route-day's weight in the stop log against the summary's.

    ``repeated_weight`` (from repeated uploads) and ``n_no_weight`` (stops
    without a weight) may explain a difference. summary_weight is null when the
    summary's rows disagree. Route-days missing on either side are left out.
    """
    stops = sl.typed_stops(
        tables.stop_log(spark, folder),
        ("route", "stop_date", "weight"),
        where=F.col("route").isNotNull() & F.col("stop_date").isNotNull(),
    )
    repeats = duplicate_uploads(spark, folder).select("line_id", F.lit(True).alias("repeated"))
    logged = stops.join(repeats, "line_id", "left").groupBy(*routes.ROUTE_DAY).agg(
        F.sum("weight").alias("log_weight"),
        F.count_if(F.col("weight").isNull()).alias("n_no_weight"),
        F.coalesce(F.sum(F.when(F.col("repeated"), F.col("weight"))), F.lit(0.0)).alias(
            "repeated_weight"
        ),
    )
    low, high = F.min("total_weight"), F.max("total_weight")
    noted = (
        route_summary_ingest(tables.route_summary(spark, folder))
        .where("route is not null and stop_date is not null and total_weight is not null")
        .groupBy(*routes.ROUTE_DAY)
        .agg(F.when(low == high, low).alias("summary_weight"))
    )
    return logged.join(noted, list(routes.ROUTE_DAY)).withColumn(
        "difference", F.round(F.col("log_weight") - F.col("summary_weight"), 3)
    )


def _merged_types(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete stops of first uploads, with one spelling for each vehicle type."""
    stops = sl.complete_stops(tables.stop_log(spark, folder), keep=keep)
    return (
        _first_uploads(spark, folder, stops)
        .withColumn("vehicle_type", F.lower(strip_ws("vehicle_type")))
        .where("vehicle_type <> ''")
    )


def validated_cost_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cost models fitted to earlier route-days, with their error on later ones.

    The last day that is fitted is the first by which FIT_TENTHS of all training
    rows have passed. ``mean_rmse`` is the error of predicting the mean cost of
    the fitted rows instead; a model is of use where ``test_rmse`` is below it.
    """
    checkpoint_root(spark)
    weights = routes.route_day_weights_by_type(_merged_types(spark, folder))
    priced = summary_costs(tables.route_summary(spark, folder))
    rows = costs.training_set(weights, priced).checkpoint()
    # one number per calendar day, and one date for the driver
    per_day = rows.groupBy("stop_date").agg(F.count(F.lit(1)).alias("n"))
    days = F.array_sort(F.collect_list(F.struct("stop_date", "n")))
    so_far = "aggregate(slice(days, 1, i + 1), 0L, (total, d) -> total + d.n)"
    reached = f"filter(days, (d, i) -> 10 * {so_far} >= {FIT_TENTHS} * total)"
    last = per_day.agg(days.alias("days"), F.sum("n").alias("total")).selectExpr(
        f"get({reached}, 0).stop_date as last_fit_date"
    )
    last_fit_date = F.lit(last.first().last_fit_date).cast("date")
    early = F.col("stop_date") <= last_fit_date
    x, y = F.col("weight"), F.col("total_cost")
    models = (
        rows.where(early)
        .groupBy("vehicle_type")
        .agg(*costs.moments(x, y))
        .select("vehicle_type", F.col("n").alias("n_fit"), "my", *costs.fit_columns())
    )
    tested = costs.with_models(
        rows.where(~early), models, ("slope", "intercept", "my")
    )
    error = y - (F.col("intercept") + F.col("slope") * x)
    errors = tested.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(error * error)).alias("test_rmse"),
        F.sqrt(F.avg((y - F.col("my")) * (y - F.col("my")))).alias("mean_rmse"),
    )
    return models.join(errors, "vehicle_type", "left").select(
        "vehicle_type", last_fit_date.alias("last_fit_date"), "n_fit",
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        "slope", "intercept", "test_rmse", "mean_rmse",
    )


def cheapest_vehicle_by_route_day(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle type that would carry each route-day's weight at the lowest cost.

    ``own_cost`` is the modelled cost for the type of the route-day's first stop,
    ``best_cost`` the lowest among the types that have carried such a weight on a
    priced route-day. Equal costs go to the first type by name. Both are null
    where no model applies.
    """
    order = F.struct("received_at", "line_id", "stop_pos")
    by_type = saved_rows(
        _merged_types(spark, folder, keep=("received_at",))
        .groupBy("vehicle_type", *routes.ROUTE_DAY)
        .agg(F.sum("weight").alias("weight"), F.min(order).alias("first_stop"))
    )
    training = costs.training_set(by_type, summary_costs(tables.route_summary(spark, folder)))
    models = costs.fit_by_group(training, "vehicle_type").select(
        F.struct("vehicle_type", "slope", "intercept", F.round("x_min", 3).alias("least"),
                 F.round("x_max", 3).alias("most")).alias("model")
    )
    models = bounded_broadcast(models, costs.MAX_BROADCAST_MODELS)
    days = by_type.groupBy(*routes.ROUTE_DAY).agg(
        F.min_by("vehicle_type", "first_stop").alias("vehicle_type"), F.sum("weight").alias("weight")
    )
    cost = F.col("model.intercept") + F.col("model.slope") * F.col("weight")
    own = F.col("model.vehicle_type") == F.col("vehicle_type")
    fits = F.round("weight", 3).between(F.col("model.least"), F.col("model.most"))
    best = F.min(F.when(fits, F.struct(cost.alias("cost"), F.col("model.vehicle_type").alias("type"))))
    return (
        days.join(models, own | fits, "left")
        .groupBy(*routes.ROUTE_DAY, "vehicle_type", "weight")
        .agg(F.max(F.when(own, cost)).alias("own_cost"), best.alias("best"))
        .select(
            *routes.ROUTE_DAY, "vehicle_type", "weight", "own_cost",
            F.col("best.type").alias("best_type"), F.col("best.cost").alias("best_cost"),
        )
    )


# Reference SQL (DuckDB) for the jobs above; see parcelflow.plans.sql_views.

_REPEATS = f"""repeats AS (
  SELECT line_id FROM (
    SELECT line_id, first_value(line_id) OVER (PARTITION BY value ORDER BY received_at, line_id)
             AS first_line_id
    FROM sl_lines WHERE NOT regexp_full_match(value, '{WS}*')
  ) WHERE line_id <> first_line_id
)"""

MONTHLY_OPERATIONS_REPORT_SQL = f"""WITH {STOPS_CTE}, {SUMMARY_CTE}, {_REPEATS},
days AS (
  SELECT route, stop_date, count(*) AS n_stops, sum(parcels) AS parcels,
         sum(customers) AS customers, sum(weight) AS weight,
         count(DISTINCT zone_id) FILTER (WHERE NOT regexp_full_match(zone_id, '{WS}*')) AS n_zones
  FROM stops ANTI JOIN repeats USING (line_id)
  WHERE route IS NOT NULL AND stop_date IS NOT NULL GROUP BY route, stop_date
),
priced AS (
  SELECT route, stop_date, min(total_cost) AS cost FROM costs
  GROUP BY route, stop_date HAVING min(total_cost) = max(total_cost)
)
SELECT CAST(date_trunc('month', stop_date) AS DATE) AS month,
       count(*) AS n_route_days, count(*) FILTER (WHERE n_zones > 1) AS n_multi_zone,
       CAST(sum(n_stops) AS BIGINT) AS n_stops, CAST(sum(parcels) AS BIGINT) AS parcels,
       CAST(sum(customers) AS BIGINT) AS customers, sum(weight) AS weight,
       count(cost) AS n_priced, sum(cost) AS total_cost,
       sum(cost) / nullif(sum(parcels) FILTER (WHERE cost IS NOT NULL), 0) AS cost_per_parcel
FROM days LEFT JOIN priced USING (route, stop_date) GROUP BY 1"""

OPERATIONS_TOTALS_SQL = f"""WITH {STOPS_CTE}, {_REPEATS},
placed AS (
  SELECT *, CASE WHEN contains(source_file, '/')
                 THEN regexp_replace(source_file, '/[^/]*$', '') END AS depot,
         CAST(date_trunc('month', stop_date) AS DATE) AS month
  FROM stops ANTI JOIN repeats USING (line_id)
)
SELECT concat_ws(',', CASE WHEN grouping(depot) = 0 THEN 'depot' END,
                 CASE WHEN grouping(zone_id) = 0 THEN 'zone_id' END,
                 CASE WHEN grouping(weekday) = 0 THEN 'weekday' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END) AS level,
       depot, zone_id, weekday, month, count(*) AS n_stops,
       count(DISTINCT (route, stop_date)) FILTER (WHERE route IS NOT NULL AND stop_date IS NOT NULL)
         AS n_route_days,
       CAST(sum(parcels) AS BIGINT) AS parcels, CAST(sum(customers) AS BIGINT) AS customers,
       sum(weight) AS weight
FROM placed GROUP BY CUBE (depot, zone_id, weekday, month)"""

MONTHLY_CUSTOMER_COSTS_SQL = f"""WITH {STOPS_CTE}, {SUMMARY_CTE}, {_REPEATS},
customers AS (
  SELECT DISTINCT line_id, stop_pos, NULLIF({attribute_sql('Firma')}, '') AS company,
         NULLIF({attribute_sql('tipas')}, '') AS kind
  FROM sl_stops
),
priced AS (
  SELECT route, stop_date, min(total_cost) AS day_cost FROM costs
  GROUP BY route, stop_date HAVING min(total_cost) = max(total_cost)
),
loads AS (
  SELECT *, sum(weight) OVER (PARTITION BY route, stop_date) AS day_weight
  FROM stops JOIN customers USING (line_id, stop_pos) ANTI JOIN repeats USING (line_id)
  WHERE route IS NOT NULL AND stop_date IS NOT NULL AND weight > 0
)
SELECT CAST(date_trunc('month', stop_date) AS DATE) AS month, company, kind,
       count(*) AS n_stops, sum(weight) AS weight,
       coalesce(sum(weight) FILTER (WHERE day_cost IS NULL), 0) AS unpriced_weight,
       sum(day_cost * weight / day_weight) AS cost
FROM loads LEFT JOIN priced USING (route, stop_date) GROUP BY 1, 2, 3"""

ZONE_LOAD_FORECAST_SQL = f"""WITH {STOPS_CTE}, {_REPEATS},
loads AS (
  SELECT zone_id, stop_date, coalesce(sum(parcels), 0) AS load
  FROM stops ANTI JOIN repeats USING (line_id)
  WHERE zone_id IS NOT NULL AND stop_date IS NOT NULL GROUP BY zone_id, stop_date
),
last AS (
  SELECT max(stop_date) AS last_day FROM loads
  WHERE stop_date <= (SELECT CAST(max(received_at) AS DATE) FROM stop_log)
),
wanted AS (
  SELECT zone_id, last_day + CAST(i AS INTEGER) AS day
  FROM (SELECT DISTINCT zone_id, last_day FROM loads, last
        WHERE stop_date BETWEEN last_day - 62 AND last_day), range(1, 8) r(i)
),
weeks AS (
  SELECT w.zone_id, w.day, k, coalesce(l.load, 0) AS load
  FROM wanted w CROSS JOIN range(1, 10) r(k)
  LEFT JOIN loads l ON l.zone_id = w.zone_id AND l.stop_date = w.day - CAST(7 * k AS INTEGER)
)
SELECT zone_id, day, avg(load) FILTER (WHERE k <= 8) AS forecast,
       CAST(sum(load) FILTER (WHERE k = 1) AS BIGINT) AS previous_load,
       avg(load) FILTER (WHERE k >= 2) AS previous_forecast
FROM weeks GROUP BY zone_id, day"""

WEIGHT_RECONCILIATION_SQL = f"""WITH {STOPS_CTE}, {SUMMARY_CTE}, {_REPEATS},
logged AS (
  SELECT route, stop_date, sum(weight) AS log_weight,
         count(*) FILTER (WHERE weight IS NULL) AS n_no_weight,
         coalesce(sum(weight) FILTER (WHERE line_id IN (SELECT line_id FROM repeats)), 0)
           AS repeated_weight
  FROM stops WHERE route IS NOT NULL AND stop_date IS NOT NULL GROUP BY route, stop_date
),
noted AS (
  SELECT route, stop_date,
         CASE WHEN count(DISTINCT total_weight) = 1 THEN min(total_weight) END AS summary_weight
  FROM summary_typed WHERE total_weight IS NOT NULL GROUP BY route, stop_date
)
SELECT route, stop_date, log_weight, n_no_weight, repeated_weight, summary_weight,
       round(log_weight - summary_weight, 3) AS difference
FROM logged JOIN noted USING (route, stop_date)"""

VALIDATED_COST_MODELS_SQL = f"""WITH {STOPS_CTE}, {SUMMARY_CTE}, {_REPEATS},
merged AS (
  SELECT lower({strip_sql('vehicle_type')}) AS vehicle_type, route, stop_date, sum(weight) AS weight
  FROM complete ANTI JOIN repeats USING (line_id) GROUP BY 1, 2, 3
),
training AS (
  SELECT vehicle_type, route, stop_date, weight, total_cost
  FROM merged JOIN costs USING (route, stop_date)
  WHERE vehicle_type <> '' AND total_cost IS NOT NULL
),
last_day AS (
  SELECT min(stop_date) AS last_fit_date FROM (
    SELECT stop_date, count(*) OVER (ORDER BY stop_date) AS so_far, count(*) OVER () AS total
    FROM training
  ) WHERE 10 * so_far >= 7 * total
),
fitted AS (SELECT * FROM training, last_day WHERE stop_date <= last_fit_date),
tested AS (SELECT * FROM training, last_day WHERE stop_date > last_fit_date),
means AS (SELECT vehicle_type, avg(total_cost) AS mean_cost FROM fitted GROUP BY vehicle_type)
SELECT m.vehicle_type, (SELECT last_fit_date FROM last_day) AS last_fit_date,
       any_value(m.n) AS n_fit, count(t.total_cost) AS n_test,
       any_value(m.slope) AS slope, any_value(m.intercept) AS intercept,
       sqrt(avg((t.total_cost - m.intercept - m.slope * t.weight) ** 2)) AS test_rmse,
       sqrt(avg((t.total_cost - mean_cost) ** 2)) AS mean_rmse
FROM ({fit_sql('fitted')}) m JOIN means USING (vehicle_type)
LEFT JOIN tested t ON t.vehicle_type = m.vehicle_type
GROUP BY m.vehicle_type"""

CHEAPEST_VEHICLE_BY_ROUTE_DAY_SQL = f"""WITH {STOPS_CTE}, {SUMMARY_CTE}, {_REPEATS},
cleaned AS (
  SELECT * REPLACE (lower({strip_sql('vehicle_type')}) AS vehicle_type)
  FROM complete ANTI JOIN repeats USING (line_id) WHERE {strip_sql('vehicle_type')} <> ''
),
training AS (
  SELECT vehicle_type, weight, total_cost
  FROM (SELECT vehicle_type, route, stop_date, sum(weight) AS weight FROM cleaned GROUP BY ALL)
  JOIN costs USING (route, stop_date) WHERE total_cost IS NOT NULL
),
models AS ({fit_sql('training')}),
days AS (
  SELECT route, stop_date, arg_min(vehicle_type, (received_at, line_id, stop_pos)) AS vehicle_type,
         sum(weight) AS weight
  FROM cleaned GROUP BY route, stop_date
),
offers AS (
  SELECT d.route, d.stop_date, m.vehicle_type AS best_type, m.intercept + m.slope * d.weight AS best_cost
  FROM days d JOIN models m ON round(d.weight, 3) BETWEEN round(m.x_min, 3) AND round(m.x_max, 3)
  QUALIFY row_number() OVER (PARTITION BY d.route, d.stop_date
                             ORDER BY m.intercept + m.slope * d.weight, m.vehicle_type) = 1
)
SELECT d.route, d.stop_date, d.vehicle_type, d.weight, m.intercept + m.slope * d.weight AS own_cost,
       best_type, best_cost
FROM days d LEFT JOIN models m USING (vehicle_type) LEFT JOIN offers o
  ON o.route = d.route AND o.stop_date = d.stop_date"""
