"""Typing, checks and profiles of the route-day cost summary.

The summary arrives as text (a spreadsheet export read without inference).
Columns are bound by name, so a change in column order cannot shift values
into the wrong field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.text import col_of, composite_id, strip_ws
from parcelflow.functions.values import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    finite,
)

# Typed column -> parser kind. Values are stripped of white space first.
SUMMARY_TYPES = {
    "route": "integer",
    "stop_date": "date",
    "total_cost": "decimal",
    "total_weight": "decimal",
    "total_distance": "decimal",
    "total_time": "integer",
}


def _parse(c: Column, kind: str) -> Column:
    s = strip_ws(c)
    if kind == "integer":
        return F.when(s.rlike(f"\\A{INTEGER_PATTERN}\\z"), s.try_cast("bigint"))
    if kind == "decimal":
        return F.when(s.rlike(f"\\A{DECIMAL_PATTERN}\\z"), finite(s.try_cast("double")))
    return F.when(s.rlike(f"\\A{DATE_PATTERN}\\z"), s.try_cast("date"))


def typed_value(column: str) -> Column:
    """The typed form of one summary column (null when unreadable)."""
    return _parse(F.col(column), SUMMARY_TYPES[column])


def route_summary_ingest(summary: DataFrame) -> DataFrame:
    """route, stop_date, total_cost, total_weight, total_distance, total_time."""
    return summary.select(*[typed_value(c).alias(c) for c in SUMMARY_TYPES])


def summary_costs(summary: DataFrame) -> DataFrame:
    """(route, stop_date, total_cost) of rows with a usable key."""
    return summary.select(
        typed_value("route").alias("route"),
        typed_value("stop_date").alias("stop_date"),
        typed_value("total_cost").alias("total_cost"),
    ).where(F.col("route").isNotNull() & F.col("stop_date").isNotNull())


def route_summary_rejects(summary: DataFrame) -> DataFrame:
    """Rows whose route, date or cost text is present but unreadable."""
    checked = ("route", "stop_date", "total_cost")
    bad = [
        F.when(F.col(c).isNotNull() & typed_value(c).isNull(), F.lit(c))
        for c in checked
    ]
    return (
        summary.select(*checked, F.array_compact(F.array(*bad)).alias("bad_fields"))
        .where(F.size("bad_fields") > 0)
    )


def summary_by_route_day(summary: DataFrame) -> DataFrame:
    """Per route-day: summary rows, distinct costs, smallest and largest cost."""
    return summary_costs(summary).groupBy("route", "stop_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("total_cost")).cast("bigint").alias("n_costs"),
        F.min("total_cost").alias("min_cost"),
        F.max("total_cost").alias("max_cost"),
    )


def summary_duplicate_keys(summary: DataFrame) -> DataFrame:
    """Route-days listed more than once, with how far their costs disagree."""
    return summary_by_route_day(summary).where(F.col("n_rows") > 1)


def export_keyed(summary: DataFrame) -> DataFrame:
    """Costs as stored plus one route-day id built from the raw texts."""
    return summary.select(
        "total_cost", "total_weight", composite_id("route", "stop_date").alias("id")
    )


# Text forms that decide the inferred type of a column.
_BIGINT_TEXT = f"\\A{INTEGER_PATTERN}\\z"
_DOUBLE_TEXT = (
    "\\A(?:[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    "|NaN|Infinity|-Infinity)\\z"
)


def inferred_schema(df: DataFrame) -> DataFrame:
    """Infer bigint, double, date or string for every text column.

    One aggregate pass over the table computes, per column, how many values
    are present and how many fit each type; the verdicts become one row per
    column. The partial aggregates are a few counters per task.
    """
    aggs = []
    for c in df.columns:
        v = col_of(c)
        present = v.isNotNull() & (v != "")
        is_date = v.rlike(f"\\A{DATE_PATTERN}\\z") & v.try_cast("date").isNotNull()
        aggs += [
            F.count_if(present).alias(f"{c}__n"),
            F.count_if(present & v.rlike(_BIGINT_TEXT)).alias(f"{c}__bigint"),
            F.count_if(present & v.rlike(_DOUBLE_TEXT)).alias(f"{c}__double"),
            F.count_if(present & is_date).alias(f"{c}__date"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for pos, c in enumerate(df.columns, start=1):
        n = F.col(f"{c}__n")
        kind = (
            F.when(n == 0, F.lit("string"))
            .when(F.col(f"{c}__bigint") == n, F.lit("bigint"))
            .when(F.col(f"{c}__double") == n, F.lit("double"))
            .when(F.col(f"{c}__date") == n, F.lit("date"))
            .otherwise(F.lit("string"))
        )
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(pos).alias("position"),
                kind.alias("type"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))
