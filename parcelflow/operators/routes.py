"""Aggregations over typed stops: route-days, zones, weekdays, vehicles.

Every aggregate here is decomposable, so Spark combines it map-side before the
shuffle. Distinct counts are written as two explicit levels (first group by
the finer key, then by the report key) instead of `count_distinct`, which
avoids the Expand rewrite that copies each row once per distinct aggregate.
Zone and vehicle-type sets are `collect_set` per route-day: their size is
bounded by the number of zones or types a route-day can hold, never by data
volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.text import composite_id, is_blank

ROUTE_DAY = ("route", "stop_date")


def usable_zone_stops(stops: DataFrame) -> DataFrame:
    """Stops with route, stop_date and a zone that is not white space only."""
    return stops.where(
        F.col("route").isNotNull()
        & F.col("stop_date").isNotNull()
        & F.col("zone_id").isNotNull()
        & ~is_blank("zone_id")
    )


def route_day_zones(stops: DataFrame) -> DataFrame:
    """Per route-day: the sorted set of zones, its size and the stop count."""
    return (
        usable_zone_stops(stops)
        .groupBy(*ROUTE_DAY)
        .agg(
            F.sort_array(F.collect_set("zone_id")).alias("zones"),
            F.count(F.lit(1)).alias("n_stops"),
        )
        .select(
            *ROUTE_DAY,
            "zones",
            F.size("zones").cast("bigint").alias("n_zones"),
            "n_stops",
        )
    )


def multi_zone_route_days(stops: DataFrame) -> DataFrame:
    """Route-days whose stops lie in more than one distinct zone."""
    return (
        route_day_zones(stops)
        .where(F.col("n_zones") > 1)
        .select(*ROUTE_DAY, "n_zones", "zones")
    )


def route_day_key(route: str = "route", stop_date: str = "stop_date"):
    """'route_yyyy-MM-dd' text key, route without leading zeros."""
    return composite_id(F.col(route), F.date_format(stop_date, "yyyy-MM-dd"))


def zone_pairs(stops: DataFrame) -> DataFrame:
    """The map output 'route_date<TAB>zone', one row per usable stop."""
    return usable_zone_stops(stops).select(
        "line_id",
        "stop_pos",
        F.concat(route_day_key(), F.lit("\t"), F.col("zone_id")).alias("value"),
    )


def weekday_zone_totals(stops: DataFrame) -> DataFrame:
    """Parcels and customers per (weekday, zone) over stops with all four."""
    return (
        stops.where(
            F.col("weekday").isNotNull()
            & F.col("zone_id").isNotNull()
            & F.col("parcels").isNotNull()
            & F.col("customers").isNotNull()
        )
        .groupBy("weekday", "zone_id")
        .agg(F.try_sum("parcels").alias("parcels"), F.try_sum("customers").alias("customers"))
    )


def weekday_zone_key(df: DataFrame) -> DataFrame:
    """Add the text key '{weekday}_{zone_id}' used by sorted reports."""
    return df.withColumn("key", composite_id("weekday", "zone_id"))


def route_day_weights_by_type(complete: DataFrame) -> DataFrame:
    """Weight and stop count per (vehicle_type, route, stop_date)."""
    return complete.groupBy("vehicle_type", *ROUTE_DAY).agg(
        F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n_stops")
    )


def route_day_weight_first_type(complete: DataFrame) -> DataFrame:
    """All weight of a route-day, labelled with the type of its first stop.

    The first stop is the smallest (received_at, line_id, stop_pos); `min_by`
    keeps that choice a partial aggregate, so the hot route's days combine
    map-side like any other group.
    """
    order = F.struct("received_at", "line_id", "stop_pos")
    return complete.groupBy(*ROUTE_DAY).agg(
        F.min_by("vehicle_type", order).alias("vehicle_type"),
        F.sum("weight").alias("weight"),
        F.size(F.collect_set("vehicle_type")).cast("bigint").alias("n_types"),
    ).select(*ROUTE_DAY, "vehicle_type", "weight", "n_types")


def mixed_vehicle_route_days(complete: DataFrame) -> DataFrame:
    """Route-days whose complete stops have more than one vehicle type."""
    return (
        complete.groupBy(*ROUTE_DAY)
        .agg(
            F.sort_array(F.collect_set("vehicle_type")).alias("vehicle_types"),
            F.sum("weight").alias("weight"),
        )
        .select(
            *ROUTE_DAY,
            F.size("vehicle_types").cast("bigint").alias("n_types"),
            "vehicle_types",
            "weight",
        )
        .where(F.col("n_types") > 1)
    )


def vehicle_types(complete: DataFrame) -> DataFrame:
    """Complete stops and distinct route-days per vehicle type."""
    per_day = complete.groupBy("vehicle_type", *ROUTE_DAY).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_day.groupBy("vehicle_type").agg(
        F.sum("n").cast("bigint").alias("n_stops"),
        F.count(F.lit(1)).alias("n_route_days"),
    )


def weight_range_by_vehicle(weights_by_type: DataFrame) -> DataFrame:
    """Smallest and largest route-day weight per vehicle type."""
    return weights_by_type.groupBy("vehicle_type").agg(
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
        F.count(F.lit(1)).alias("n_route_days"),
    )


def route_activity(stops: DataFrame) -> DataFrame:
    """Days served, stops, parcels, weight and first/last day per route."""
    per_day = (
        stops.where(F.col("route").isNotNull())
        .groupBy("route", "stop_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.try_sum("parcels").alias("parcels"),
            F.sum("weight").alias("weight"),
        )
    )
    return per_day.groupBy("route").agg(
        F.count("stop_date").alias("n_days"),
        F.sum("n").cast("bigint").alias("n_stops"),
        F.try_sum("parcels").alias("parcels"),
        F.sum("weight").alias("weight"),
        F.min("stop_date").alias("first_date"),
        F.max("stop_date").alias("last_date"),
    )


def zone_daily_load(stops: DataFrame) -> DataFrame:
    """Stops, distinct routes, parcels and customers per (stop_date, zone)."""
    per_route = (
        stops.where(F.col("stop_date").isNotNull() & F.col("zone_id").isNotNull())
        .groupBy("stop_date", "zone_id", "route")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.try_sum("parcels").alias("parcels"),
            F.try_sum("customers").alias("customers"),
        )
    )
    return per_route.groupBy("stop_date", "zone_id").agg(
        F.sum("n").cast("bigint").alias("n_stops"),
        F.count("route").alias("n_routes"),
        F.when(F.count("parcels") == 0, 0).otherwise(F.try_sum("parcels")).cast("bigint").alias("parcels"),
        F.when(F.count("customers") == 0, 0).otherwise(F.try_sum("customers")).cast("bigint").alias("customers"),
    )


def days_late(received_at: str = "received_at", stop_date: str = "stop_date"):
    """Calendar days from the stop date to the arrival date.

    ``received_at`` is a UTC wall-clock timestamp without time zone, so its
    date needs no session time zone.
    """
    return F.datediff(F.to_date(F.col(received_at)), F.col(stop_date))


def arrival_delay_profile(stops: DataFrame) -> DataFrame:
    """Stops and distinct lines per number of days between stop and arrival."""
    per_line = (
        stops.where(F.col("stop_date").isNotNull())
        .select("line_id", days_late().alias("days_late"))
        .groupBy("days_late", "line_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_line.groupBy("days_late").agg(
        F.sum("n").cast("bigint").alias("n_stops"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def route_day_stop_profile(stops: DataFrame) -> DataFrame:
    """Per route-day: stops, sums, distinct zones and vehicle types."""
    zone = F.when(~is_blank("zone_id"), F.col("zone_id"))
    return (
        stops.where(F.col("route").isNotNull() & F.col("stop_date").isNotNull())
        .groupBy(*ROUTE_DAY)
        .agg(
            F.count(F.lit(1)).alias("n_stops"),
            F.try_sum("parcels").alias("parcels"),
            F.try_sum("customers").alias("customers"),
            F.sum("weight").alias("weight"),
            F.size(F.collect_set(zone)).cast("bigint").alias("n_zones"),
            F.size(F.collect_set("vehicle_type")).cast("bigint").alias("n_vehicle_types"),
        )
    )
