"""Numbers too large for their type become null and never end a job."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelflow.functions.values import parse_decimal
from parcelflow.operators import routes, summary, words

HUGE = "9" * 400  # made up: no double is as large


def test_decimals_beyond_the_range_of_doubles_are_null(spark):
    rows = spark.createDataFrame([(HUGE,), ("-" + HUGE,), (" 7 ",), ("7.50",), ("7 5",)], "x string")
    assert [r[0] for r in rows.select(parse_decimal("x")).collect()] == [None, None, 7.0, 7.5, None]
    columns = ["route", "stop_date", "total_cost", "total_weight", "total_distance", "total_time", "m"]
    line = spark.createDataFrame([("1", "2023-05-04", HUGE, " 3.5 ", None, None, None)], ", ".join(f"{c} string" for c in columns))
    typed = line.select(*[summary.typed_value(c).alias(c) for c in columns[:4]]).first()
    assert (typed.total_cost, typed.total_weight) == (None, 3.5)


def test_a_sum_that_overflows_is_null_for_its_key_alone(spark):
    largest = 2**63 - 1
    stops = spark.createDataFrame(
        [(1, "Z1", largest, 1), (1, "Z1", 1, 1), (2, "Z1", 5, 1)],
        "weekday int, zone_id string, parcels long, customers long",
    )
    found = {(r.weekday, r.parcels, r.customers) for r in routes.weekday_zone_totals(stops).collect()}
    assert found == {(1, None, 2), (2, 5, 1)}
    pairs = spark.createDataFrame([(f"a\t{largest}",), ("a\t1",), ("b\t2",)], "value string")
    counts = words.word_count_from_pairs(pairs.withColumn("line_id", F.monotonically_increasing_id()))
    assert {(r.word, r.n) for r in counts.collect()} == {("a", None), ("b", 2)}
