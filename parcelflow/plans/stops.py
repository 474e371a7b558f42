"""Jobs over the raw stop log: ingest, quarantine, quality and route profiles.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.text import is_blank, strip_ws
from parcelflow.functions.values import parse_date
from parcelflow.operators import routes
from parcelflow.operators import stoplog as sl
from parcelflow.operators.summary import summary_by_route_day
from parcelflow.plans.sql_views import STOPS_CTE, SUMMARY_CTE, WS, strip_sql
from parcelflow.session import checkpoint_root
from parcelflow.sources import tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stop_log(spark, folder)


def _present(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _zone_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stops with route, stop_date and a zone not white space only."""
    where = _present("route", "stop_date", "zone_id") & ~is_blank("zone_id")
    return sl.typed_stops(_lines(spark, folder), ("route", "stop_date", "zone_id"), where=where)


def stop_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per stop of every accepted line; copies of a line once."""
    return sl.typed_stops(_lines(spark, folder))


def stop_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: lines that are blank or malformed after stripping."""
    return sl.rejected_lines(_lines(spark, folder))


def stop_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines by reason, and stops split into complete/incomplete."""
    lines = sl.with_line_stats(_lines(spark, folder))
    per_line = sl.distinct_lines(lines, ("reason", "n_stops", "n_incomplete"))
    totals = per_line.agg(
        F.count_if(F.col("reason") == sl.REASON_BLANK).alias("blank"),
        F.count_if(F.col("reason") == sl.REASON_MALFORMED).alias("malformed"),
        F.sum("n_incomplete").cast("bigint").alias("incomplete"),
        F.sum(F.col("n_stops") - F.col("n_incomplete")).cast("bigint").alias("complete"),
    )
    stacked = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("reason"), F.col(r).alias("n"))
                    for r in ("blank", "malformed", "incomplete", "complete")
                ]
            )
        )
    )
    return stacked.where(F.col("n") > 0)


def stop_log_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, rejects, stops and incomplete stops per uploaded file."""
    lines = sl.with_line_stats(_lines(spark, folder))
    per_line = sl.distinct_lines(
        lines, ("source_file", "received_at", "reason", "n_stops", "n_incomplete")
    )
    return per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.sum("n_stops").cast("bigint").alias("n_stops"),
        F.sum("n_incomplete").cast("bigint").alias("n_incomplete"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def stop_attributes_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every stop with all of its raw attributes as a name-to-text map."""
    stops = sl.with_attrs(sl.explode_stops(_lines(spark, folder)))
    return stops.select("line_id", "stop_pos", "attrs").dropDuplicates(
        ["line_id", "stop_pos"]
    )


def stop_attribute_names(spark: SparkSession, folder: str) -> DataFrame:
    """How many stops carry each attribute name, and how many leave it empty.

    A stop stays one row until copies are gone: its text in the log with a '+'
    for each value. Most stops have the same names, so they are counted by this
    text first, and only the few different ones are taken apart.
    """
    stops = sl.explode_stops(_lines(spark, folder)).where(F.size("tokens") > 0)
    text = F.array_join("tokens", "}{")
    # a value lasts from the first '=' to the next '}{'
    names = F.regexp_replace(text, r"=(?:[^}]++|\}(?!\{))++", "=+")
    named = stops.select("line_id", "stop_pos", names.alias("names"))
    counts = named.distinct().groupBy("names").agg(F.count(F.lit(1)).alias("n"))
    alike = sl.with_attrs(counts.select("n", F.split("names", r"\}\{", -1).alias("tokens")))
    return (
        alike.select("n", F.explode("attrs").alias("name", "value"))
        .groupBy("name")
        .agg(
            F.sum("n").alias("n_stops"),
            F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("n_empty"),
        )
    )


def stop_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Route-day id from the raw route and date texts of every stop."""
    stops = sl.explode_stops(_lines(spark, folder))
    route = sl.raw_attribute(F.col("tokens"), "marsrutas")
    day = sl.raw_attribute(F.col("tokens"), "sustojimo data")
    keyed = stops.where(route.isNotNull() & day.isNotNull()).select(
        "line_id",
        "stop_pos",
        F.concat(route, F.lit("_"), day).alias("id"),
        day.alias("stop_date"),
        F.length(day).alias("date_length"),
    )
    return keyed.distinct()


def duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose exact text was uploaded before under another line id.

    Each line is reduced to a SHA-256 digest and the length of its text
    before anything is shuffled, so copy removal and grouping move about 50
    bytes per line instead of the text. These are saved once, as both the
    groups and the lines that go back to them need them. The first line of each
    group is found with a partial aggregate; where one text is on very many
    lines, adaptive execution splits its part of the join.
    """
    checkpoint_root(spark)
    keyed = (
        _lines(spark, folder)
        .where(~is_blank("value"))
        .select(
            "line_id",
            "received_at",
            F.sha2("value", 256).alias("digest"),
            F.length("value").alias("length"),
        )
        .distinct()
        .checkpoint()
    )
    groups = (
        keyed.groupBy("digest", "length")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by("line_id", F.struct("received_at", "line_id")).alias("first_line_id"),
        )
        .where(F.col("n") > 1)
        # saved, so that the join has plain inputs, whose large parts can be split
        .checkpoint()
    )
    return (
        keyed.join(groups, ["digest", "length"])
        .where(F.col("line_id") != F.col("first_line_id"))
        .select("line_id", "first_line_id", "received_at")
    )


def depot_of(source_file: str) -> Column:
    """The folder in which a depot puts its files; null for a name without one."""
    path = F.col(source_file)
    name = F.substring_index(path, "/", -1)
    folder = path.substr(F.lit(1), F.length(path) - F.length(name) - 1)
    return F.when(path.contains("/"), folder)


def depot_daily_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, stops and rejected lines per depot and upload day.

    Both come from the file's name, ``<depot>/<yyyy-MM-dd>.txt``. A name without
    a folder has no depot, and one without a valid date no upload day; such
    lines are counted under null.
    """
    lines = sl.with_line_stats(_lines(spark, folder))
    per_line = sl.distinct_lines(lines, ("source_file", "reason", "n_stops"))
    name = F.substring_index("source_file", "/", -1)
    return per_line.groupBy(
        depot_of("source_file").alias("depot"),
        parse_date(F.regexp_replace(name, r"\.txt\z", "")).alias("upload_day"),
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n_stops").cast("bigint").alias("n_stops"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
    )


def zone_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of zones that the same route-days serve, and how often they do.

    ``share`` is the part of the route-days serving either zone that serve both.
    """
    checkpoint_root(spark)
    days = route_day_zones(spark, folder).select("route", "zones").checkpoint()
    later = "transform(slice(zones, i + 2, size(zones)), b -> struct(a as zone_a, b as zone_b))"
    together = (
        days.select("route", F.expr(f"inline(flatten(transform(zones, (a, i) -> {later})))"))
        .groupBy("zone_a", "zone_b", "route")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("zone_a", "zone_b")
        .agg(F.sum("n").alias("n_route_days"), F.count(F.lit(1)).alias("n_routes"))
    )
    served = days.select(F.explode("zones").alias("zone")).groupBy("zone").count()
    either = F.col("n_a") + F.col("n_b") - F.col("n_route_days")
    return (
        together.join(served.toDF("zone_a", "n_a"), "zone_a")
        .join(served.toDF("zone_b", "n_b"), "zone_b")
        .select(
            "zone_a", "zone_b", "n_route_days", "n_routes",
            (F.col("n_route_days") / either).alias("share"),
        )
    )


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Stops and lines by days between stop date and arrival."""
    stops = sl.typed_stops(
        _lines(spark, folder), ("stop_date",), keep=("received_at",), where=_present("stop_date")
    )
    return routes.arrival_delay_profile(stops)


def route_day_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct zones served per route-day."""
    stops = _zone_stops(spark, folder)
    return routes.route_day_zones(stops)


def multi_zone_route_days(spark: SparkSession, folder: str) -> DataFrame:
    """Route-days whose stops lie in more than one zone."""
    stops = _zone_stops(spark, folder)
    return routes.multi_zone_route_days(stops)


def zone_pairs_map(spark: SparkSession, folder: str) -> DataFrame:
    """'route_date<TAB>zone' map output, one row per usable stop."""
    stops = _zone_stops(spark, folder)
    return routes.zone_pairs(stops)


def weekday_zone_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels and customers per weekday and zone."""
    cols = ("weekday", "zone_id", "parcels", "customers")
    stops = sl.typed_stops(_lines(spark, folder), cols, where=_present(*cols))
    return routes.weekday_zone_totals(stops)


def weekday_zone_totals_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The first ``k`` weekday-zone totals in key-text order."""
    keyed = routes.weekday_zone_key(weekday_zone_totals(spark, folder))
    top = keyed.orderBy("key").limit(k)
    # ``top`` holds at most k rows, so this window runs over k rows only
    return top.select(
        F.row_number().over(Window.orderBy("key")).alias("position"),
        "key",
        "parcels",
        "customers",
    )


def route_day_weights_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and stops per vehicle type and route-day over complete stops."""
    return routes.route_day_weights_by_type(sl.complete_stops(_lines(spark, folder)))


def route_day_weight_first_type(spark: SparkSession, folder: str) -> DataFrame:
    """All weight of a route-day, labelled with its first stop's type."""
    complete = sl.complete_stops(_lines(spark, folder), keep=("received_at",))
    return routes.route_day_weight_first_type(complete)


def mixed_vehicle_route_days(spark: SparkSession, folder: str) -> DataFrame:
    """Route-days served by more than one vehicle type."""
    return routes.mixed_vehicle_route_days(sl.complete_stops(_lines(spark, folder)))


def vehicle_types(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle types of complete stops with stop and route-day counts."""
    return routes.vehicle_types(sl.complete_stops(_lines(spark, folder)))


def weight_range_by_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest route-day weight per vehicle type."""
    return routes.weight_range_by_vehicle(route_day_weights_by_type(spark, folder))


def route_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-period profile of every route."""
    stops = sl.typed_stops(
        _lines(spark, folder), ("route", "stop_date", "parcels", "weight"), where=_present("route")
    )
    return routes.route_activity(stops)


def route_service_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each route's stretches of days with service, and the gap before each.

    A stretch is a run of consecutive calendar days on which the route has
    stops. ``gap_before`` counts the days without service since the stretch
    before and is null for a route's first.
    """
    stops = sl.with_typed(sl.explode_stops(_lines(spark, folder)), routes.ROUTE_DAY)
    days = stops.where(_present(*routes.ROUTE_DAY)).select(*routes.ROUTE_DAY).distinct()
    # consecutive days less their number in the route's order give one date
    number = F.row_number().over(Window.partitionBy("route").orderBy("stop_date"))
    stretches = (
        days.withColumn("start", F.date_sub("stop_date", number))
        .groupBy("route", "start")
        .agg(
            F.min("stop_date").alias("first_day"),
            F.max("stop_date").alias("last_day"),
            F.count(F.lit(1)).alias("n_days"),
        )
        .drop("start")
    )
    before = F.lag("last_day").over(Window.partitionBy("route").orderBy("first_day"))
    gap = F.date_diff("first_day", before) - 1
    return stretches.withColumn("gap_before", gap.cast("bigint"))


def zone_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stops, distinct routes, parcels and customers per zone."""
    stops = sl.typed_stops(
        _lines(spark, folder),
        ("route", "stop_date", "zone_id", "parcels", "customers"),
        where=_present("stop_date", "zone_id"),
    )
    return routes.zone_daily_load(stops)


def route_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every route-day's stops, loads, zones, types and summary cost."""
    stops = sl.typed_stops(
        _lines(spark, folder),
        ("route", "stop_date", "zone_id", "parcels", "customers", "vehicle_type", "weight"),
        where=_present("route", "stop_date"),
    )
    profile = routes.route_day_stop_profile(stops)
    costs = summary_by_route_day(tables.route_summary(spark, folder))
    joined = profile.join(costs, list(routes.ROUTE_DAY), "left")
    return joined.select(
        *routes.ROUTE_DAY,
        "n_stops",
        "parcels",
        "customers",
        "weight",
        "n_zones",
        "n_vehicle_types",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_summary_rows"),
        F.when(F.col("min_cost") == F.col("max_cost"), F.col("min_cost")).alias("total_cost"),
    )


def distinct_routes_per_zone_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct routes per zone, exact stop count."""
    stops = sl.typed_stops(
        _lines(spark, folder), ("route", "zone_id"), where=_present("route", "zone_id")
    )
    return (
        stops.where(F.col("route").isNotNull() & F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(
            F.approx_count_distinct("route", 0.01).alias("n_routes_est"),
            F.count(F.lit(1)).alias("n_stops"),
        )
    )


def weight_quantiles_by_vehicle_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of stop weight per type.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; with
    accuracy 10000 the returned weights are within n/10000 ranks of exact.
    """
    complete = sl.complete_stops(_lines(spark, folder))
    q = F.percentile_approx("weight", [0.5, 0.9, 0.99], 10000)
    return (
        complete.groupBy("vehicle_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "vehicle_type",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


# Reference SQL (DuckDB) for the jobs above; see parcelflow.plans.sql_views.

STOP_LOG_INGEST_SQL = f"""WITH {STOPS_CTE}
SELECT line_id, stop_pos, route, stop_date, zone_id, weekday, parcels, customers,
       vehicle_type, weight
FROM stops"""

STOP_LOG_REJECTS_SQL = f"""WITH {STOPS_CTE}
SELECT line_id, source_file, reason, value FROM sl_checked WHERE reason IS NOT NULL"""

STOP_REJECT_COUNTS_SQL = f"""WITH {STOPS_CTE},
tally AS (
  SELECT reason, CAST(count(*) AS BIGINT) AS n FROM sl_checked
  WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL
  SELECT CASE WHEN route IS NULL OR stop_date IS NULL OR vehicle_type IS NULL
              OR weight IS NULL THEN 'incomplete' ELSE 'complete' END AS reason,
         CAST(count(*) AS BIGINT) AS n
  FROM stops GROUP BY 1
)
SELECT reason, n FROM tally WHERE n > 0"""

STOP_LOG_QUALITY_BY_FILE_SQL = f"""WITH {STOPS_CTE},
per_line AS (
  SELECT l.line_id, l.source_file, l.received_at, l.reason,
         CAST(count(s.stop_pos) AS BIGINT) AS n_stops,
         CAST(count(s.stop_pos) FILTER (WHERE s.route IS NULL OR s.stop_date IS NULL
               OR s.vehicle_type IS NULL OR s.weight IS NULL) AS BIGINT) AS n_incomplete
  FROM sl_checked l LEFT JOIN stops s ON s.line_id = l.line_id
  GROUP BY l.line_id, l.source_file, l.received_at, l.reason
)
SELECT source_file, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_rejected,
       CAST(sum(n_stops) AS BIGINT) AS n_stops,
       CAST(sum(n_incomplete) AS BIGINT) AS n_incomplete,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM per_line GROUP BY source_file"""

STOP_ATTRIBUTE_NAMES_SQL = f"""WITH {STOPS_CTE},
entries AS (
  SELECT DISTINCT line_id, stop_pos, name,
         last(v ORDER BY i) OVER (PARTITION BY line_id, stop_pos, name) = '' AS empty
  FROM (
    SELECT line_id, stop_pos, split_part(t, '=', 1) AS name,
           substring(t, position('=' IN t) + 1) AS v, i
    FROM (SELECT line_id, stop_pos, unnest(kept) AS t,
                 generate_subscripts(kept, 1) AS i FROM sl_stops)
  )
)
SELECT name, CAST(count(*) AS BIGINT) AS n_stops,
       CAST(count(*) FILTER (WHERE empty) AS BIGINT) AS n_empty
FROM entries GROUP BY name"""

STOP_DATE_KEYS_SQL = f"""WITH {STOPS_CTE}
SELECT line_id, stop_pos, t_route || '_' || t_date AS id, t_date AS stop_date,
       CAST(length(t_date) AS INTEGER) AS date_length
FROM sl_texts WHERE t_route IS NOT NULL AND t_date IS NOT NULL"""

DUPLICATE_UPLOADS_SQL = f"""WITH {STOPS_CTE},
kept AS (
  SELECT line_id, received_at, value FROM sl_lines
  WHERE NOT regexp_full_match(value, '{WS}*')
),
ranked AS (
  SELECT line_id, received_at,
         first_value(line_id) OVER (PARTITION BY value ORDER BY received_at, line_id)
           AS first_line_id,
         count(*) OVER (PARTITION BY value) AS n
  FROM kept
)
SELECT line_id, first_line_id, received_at FROM ranked
WHERE n > 1 AND line_id <> first_line_id"""

ARRIVAL_DELAY_PROFILE_SQL = f"""WITH {STOPS_CTE}
SELECT CAST(datediff('day', stop_date, CAST(received_at AS DATE)) AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS n_stops,
       CAST(count(DISTINCT line_id) AS BIGINT) AS n_lines
FROM stops WHERE stop_date IS NOT NULL GROUP BY 1"""

_ZONE_STOPS = f"""zone_stops AS (
  SELECT * FROM stops WHERE route IS NOT NULL AND stop_date IS NOT NULL
    AND zone_id IS NOT NULL AND NOT regexp_full_match(zone_id, '{WS}*')
)"""

ROUTE_DAY_ZONES_SQL = f"""WITH {STOPS_CTE}, {_ZONE_STOPS}
SELECT route, stop_date, list_sort(list(DISTINCT zone_id)) AS zones,
       CAST(count(DISTINCT zone_id) AS BIGINT) AS n_zones,
       CAST(count(*) AS BIGINT) AS n_stops
FROM zone_stops GROUP BY route, stop_date"""

DEPOT_DAILY_UPLOADS_SQL = f"""WITH {STOPS_CTE},
per_line AS (
  SELECT l.line_id, l.source_file, l.reason, count(s.stop_pos) AS n_stops,
         split_part(l.source_file, '/', -1) AS name
  FROM sl_checked l LEFT JOIN stops s ON s.line_id = l.line_id
  GROUP BY l.line_id, l.source_file, l.reason
),
named AS (
  SELECT *, CASE WHEN suffix(name, '.txt') THEN left(name, -4) ELSE name END AS day
  FROM per_line
)
SELECT CASE WHEN contains(source_file, '/')
            THEN left(source_file, length(source_file) - length(name) - 1) END AS depot,
       CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(day AS DATE) END AS upload_day,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(n_stops) AS BIGINT) AS n_stops,
       CAST(count(reason) AS BIGINT) AS n_rejected
FROM named GROUP BY 1, 2"""

ZONE_OVERLAP_SQL = f"""WITH {STOPS_CTE}, {_ZONE_STOPS},
served AS (SELECT DISTINCT route, stop_date, zone_id FROM zone_stops),
totals AS (SELECT zone_id, count(*) AS n FROM served GROUP BY zone_id),
together AS (
  SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, count(*) AS n_route_days,
         count(DISTINCT a.route) AS n_routes
  FROM served a JOIN served b
    ON a.route = b.route AND a.stop_date = b.stop_date AND a.zone_id < b.zone_id
  GROUP BY a.zone_id, b.zone_id
)
SELECT zone_a, zone_b, CAST(n_route_days AS BIGINT) AS n_route_days,
       CAST(n_routes AS BIGINT) AS n_routes,
       n_route_days / (x.n + y.n - n_route_days) AS share
FROM together JOIN totals x ON x.zone_id = zone_a JOIN totals y ON y.zone_id = zone_b"""

MULTI_ZONE_ROUTE_DAYS_SQL = f"""WITH {STOPS_CTE}, {_ZONE_STOPS}
SELECT route, stop_date, CAST(count(DISTINCT zone_id) AS BIGINT) AS n_zones,
       list_sort(list(DISTINCT zone_id)) AS zones
FROM zone_stops GROUP BY route, stop_date HAVING count(DISTINCT zone_id) > 1"""

ZONE_PAIRS_MAP_SQL = f"""WITH {STOPS_CTE}, {_ZONE_STOPS}
SELECT line_id, stop_pos,
       CAST(route AS VARCHAR) || '_' || strftime(stop_date, '%Y-%m-%d') || chr(9) || zone_id
         AS value
FROM zone_stops"""

WEEKDAY_ZONE_TOTALS_SQL = f"""WITH {STOPS_CTE}
SELECT weekday, zone_id, CAST(sum(parcels) AS BIGINT) AS parcels,
       CAST(sum(customers) AS BIGINT) AS customers
FROM stops
WHERE weekday IS NOT NULL AND zone_id IS NOT NULL AND parcels IS NOT NULL
  AND customers IS NOT NULL
GROUP BY weekday, zone_id"""

WEEKDAY_ZONE_TOTALS_TOP_SQL = f"""WITH {STOPS_CTE},
totals AS ({WEEKDAY_ZONE_TOTALS_SQL.split('WITH ' + STOPS_CTE, 1)[1]})
SELECT CAST(row_number() OVER (ORDER BY key) AS INTEGER) AS position, key, parcels, customers
FROM (SELECT CAST(weekday AS VARCHAR) || '_' || zone_id AS key, parcels, customers FROM totals)
ORDER BY key LIMIT 10"""

ROUTE_DAY_WEIGHTS_BY_TYPE_SQL = f"""WITH {STOPS_CTE}
SELECT vehicle_type, route, stop_date, weight, n_stops FROM weights_by_type"""

ROUTE_DAY_WEIGHT_FIRST_TYPE_SQL = f"""WITH {STOPS_CTE}
SELECT route, stop_date,
       arg_min(vehicle_type, (received_at, line_id, stop_pos)) AS vehicle_type,
       sum(weight) AS weight, CAST(count(DISTINCT vehicle_type) AS BIGINT) AS n_types
FROM complete GROUP BY route, stop_date"""

MIXED_VEHICLE_ROUTE_DAYS_SQL = f"""WITH {STOPS_CTE}
SELECT route, stop_date, CAST(count(DISTINCT vehicle_type) AS BIGINT) AS n_types,
       list_sort(list(DISTINCT vehicle_type)) AS vehicle_types, sum(weight) AS weight
FROM complete GROUP BY route, stop_date HAVING count(DISTINCT vehicle_type) > 1"""

VEHICLE_TYPES_SQL = f"""WITH {STOPS_CTE}
SELECT vehicle_type, CAST(count(*) AS BIGINT) AS n_stops,
       CAST(count(DISTINCT (route, stop_date)) AS BIGINT) AS n_route_days
FROM complete GROUP BY vehicle_type"""

WEIGHT_RANGE_BY_VEHICLE_SQL = f"""WITH {STOPS_CTE}
SELECT vehicle_type, min(weight) AS min_weight, max(weight) AS max_weight,
       CAST(count(*) AS BIGINT) AS n_route_days
FROM weights_by_type GROUP BY vehicle_type"""

ROUTE_ACTIVITY_SQL = f"""WITH {STOPS_CTE}
SELECT route, CAST(count(DISTINCT stop_date) AS BIGINT) AS n_days,
       CAST(count(*) AS BIGINT) AS n_stops, CAST(sum(parcels) AS BIGINT) AS parcels,
       sum(weight) AS weight, min(stop_date) AS first_date, max(stop_date) AS last_date
FROM stops WHERE route IS NOT NULL GROUP BY route"""

ROUTE_SERVICE_GAPS_SQL = f"""WITH {STOPS_CTE},
days AS (
  SELECT DISTINCT route, stop_date FROM stops WHERE route IS NOT NULL AND stop_date IS NOT NULL
),
ends AS (
  SELECT f.route, f.stop_date AS first_day,
         (SELECT min(l.stop_date) FROM days l ANTI JOIN days n
            ON n.route = l.route AND n.stop_date = l.stop_date + 1
          WHERE l.route = f.route AND l.stop_date >= f.stop_date) AS last_day,
         (SELECT max(p.stop_date) FROM days p
          WHERE p.route = f.route AND p.stop_date < f.stop_date) AS day_before
  FROM days f ANTI JOIN days p ON p.route = f.route AND p.stop_date = f.stop_date - 1
)
SELECT route, first_day, last_day, CAST(last_day - first_day + 1 AS BIGINT) AS n_days,
       CAST(first_day - day_before - 1 AS BIGINT) AS gap_before
FROM ends"""

ZONE_DAILY_LOAD_SQL = f"""WITH {STOPS_CTE}
SELECT stop_date, zone_id, CAST(count(*) AS BIGINT) AS n_stops,
       CAST(count(DISTINCT route) AS BIGINT) AS n_routes,
       CAST(coalesce(sum(parcels), 0) AS BIGINT) AS parcels,
       CAST(coalesce(sum(customers), 0) AS BIGINT) AS customers
FROM stops WHERE stop_date IS NOT NULL AND zone_id IS NOT NULL
GROUP BY stop_date, zone_id"""

ROUTE_DAY_PROFILE_SQL = f"""WITH {STOPS_CTE}, {SUMMARY_CTE},
profile AS (
  SELECT route, stop_date, CAST(count(*) AS BIGINT) AS n_stops,
         CAST(sum(parcels) AS BIGINT) AS parcels, CAST(sum(customers) AS BIGINT) AS customers,
         sum(weight) AS weight,
         CAST(count(DISTINCT zone_id) FILTER (WHERE NOT regexp_full_match(zone_id, '{WS}*'))
              AS BIGINT) AS n_zones,
         CAST(count(DISTINCT vehicle_type) AS BIGINT) AS n_vehicle_types
  FROM stops WHERE route IS NOT NULL AND stop_date IS NOT NULL GROUP BY route, stop_date
),
per_day AS (
  SELECT route, stop_date, count(*) AS n_rows, min(total_cost) AS lo, max(total_cost) AS hi
  FROM costs GROUP BY route, stop_date
)
SELECT p.route, p.stop_date, n_stops, parcels, customers, weight, n_zones, n_vehicle_types,
       CAST(coalesce(d.n_rows, 0) AS BIGINT) AS n_summary_rows,
       CASE WHEN d.lo = d.hi THEN d.lo END AS total_cost
FROM profile p LEFT JOIN per_day d ON p.route = d.route AND p.stop_date = d.stop_date"""


def _spellings(spark: SparkSession, folder: str, column: str, canonical) -> DataFrame:
    stops = sl.typed_stops(_lines(spark, folder), (column,), where=_present(column))
    return stops.groupBy(column).agg(F.count(F.lit(1)).alias("n_stops")).select(
        canonical(F.col(column)).alias("canonical"), column, "n_stops"
    )


def vehicle_type_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw vehicle-type text with its trimmed, lower-cased form and stop
    count, to decide which spellings to merge before fitting cost models."""
    return _spellings(spark, folder, "vehicle_type", lambda c: F.lower(strip_ws(c)))


def zone_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw zone text with its trimmed, upper-cased form and stop count."""
    return _spellings(spark, folder, "zone_id", lambda c: F.upper(strip_ws(c)))


VEHICLE_TYPE_SPELLINGS_SQL = f"""WITH {STOPS_CTE}
SELECT lower({strip_sql('vehicle_type')}) AS canonical,
       vehicle_type, CAST(count(*) AS BIGINT) AS n_stops
FROM stops WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type"""

ZONE_SPELLINGS_SQL = f"""WITH {STOPS_CTE}
SELECT upper({strip_sql('zone_id')}) AS canonical,
       zone_id, CAST(count(*) AS BIGINT) AS n_stops
FROM stops WHERE zone_id IS NOT NULL GROUP BY zone_id"""
