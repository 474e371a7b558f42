"""Jobs over the route-day cost summary alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.functions.text import col_of
from parcelflow.operators import summary as sm
from parcelflow.plans.sql_views import SUMMARY_CTE
from parcelflow.sources import tables


def route_summary_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed summary rows; unreadable values become null, nothing is dropped."""
    return sm.route_summary_ingest(tables.route_summary(spark, folder))


def route_summary_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose route, date or cost text is present but unreadable."""
    return sm.route_summary_rejects(tables.route_summary(spark, folder))


def summary_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Route-days listed more than once, and whether their costs disagree."""
    return sm.summary_duplicate_keys(tables.route_summary(spark, folder)).select(
        "route", "stop_date", "n_rows", "n_costs", "min_cost", "max_cost"
    )


def route_summary_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The type each summary column's text values support."""
    return sm.inferred_schema(tables.route_summary(spark, folder))


def route_summary_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The summary with every column in the type that its values support.

    Empty text is null in columns that aren't text.
    """
    rows = tables.route_summary(spark, folder)
    # one row per column
    kinds = sm.inferred_schema(rows).orderBy("position").collect()
    return rows.select(*(col_of(k.column_name).try_cast(k.type).alias(k.column_name) for k in kinds))


def export_keyed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows with route and date replaced by one route-day id."""
    return sm.export_keyed(tables.route_summary(spark, folder))


# Reference SQL (DuckDB) for the jobs above; see parcelflow.plans.sql_views.

ROUTE_SUMMARY_INGEST_SQL = f"""WITH {SUMMARY_CTE}
SELECT route, stop_date, total_cost, total_weight, total_distance, total_time
FROM summary_typed"""

ROUTE_SUMMARY_REJECTS_SQL = f"""WITH {SUMMARY_CTE}
SELECT raw_route AS route, raw_date AS stop_date, raw_cost AS total_cost,
       list_filter(['route', 'stop_date', 'total_cost'], lambda c, i:
         CASE i WHEN 1 THEN raw_route IS NOT NULL AND route IS NULL
                WHEN 2 THEN raw_date IS NOT NULL AND stop_date IS NULL
                ELSE raw_cost IS NOT NULL AND total_cost IS NULL END) AS bad_fields
FROM summary_typed
WHERE (raw_route IS NOT NULL AND route IS NULL) OR (raw_date IS NOT NULL AND stop_date IS NULL)
   OR (raw_cost IS NOT NULL AND total_cost IS NULL)"""

SUMMARY_DUPLICATE_KEYS_SQL = f"""WITH {SUMMARY_CTE}
SELECT route, stop_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT total_cost) AS BIGINT) AS n_costs,
       min(total_cost) AS min_cost, max(total_cost) AS max_cost
FROM costs GROUP BY route, stop_date HAVING count(*) > 1"""

EXPORT_KEYED_SUMMARY_SQL = """
SELECT total_cost, total_weight, route || '_' || stop_date AS id FROM route_summary"""


def _inferred(column: str, position: int) -> str:
    v = column
    present = f"{v} IS NOT NULL AND {v} <> ''"
    is_int = f"regexp_full_match({v}, '[+-]?[0-9]+')"
    is_dbl = (
        f"regexp_full_match({v}, '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)"
        "(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')"
    )
    is_date = (
        f"(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND TRY_CAST({v} AS DATE) IS NOT NULL)"
    )
    return f"""
SELECT '{column}' AS column_name, {position} AS position,
       CASE WHEN count(*) FILTER (WHERE {present}) = 0 THEN 'string'
            WHEN bool_and({is_int}) FILTER (WHERE {present}) THEN 'bigint'
            WHEN bool_and({is_dbl}) FILTER (WHERE {present}) THEN 'double'
            WHEN bool_and({is_date}) FILTER (WHERE {present}) THEN 'date'
            ELSE 'string' END AS type
FROM route_summary"""


ROUTE_SUMMARY_INFERRED_SCHEMA_SQL = "\nUNION ALL".join(
    _inferred(c, i)
    for i, c in enumerate(
        ["route", "stop_date", "total_cost", "total_weight", "total_distance", "total_time", "m"],
        start=1,
    )
)
