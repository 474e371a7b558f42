"""Approximate jobs stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import words
from parcelflow.operators.sketches import frequent_items
from parcelflow.plans import stops, words as word_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_frequent_words_bounds(spark, folder):
    exact = {r.word: r.n for r in word_jobs.word_count(spark, folder).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in word_jobs.frequent_words_approx(spark, folder).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0009 * total
        assert exact[w] - 0.0001 * total <= est <= exact[w]


def test_frequent_items_with_few_counters(spark):
    # a skewed made-up stream over many partitions and few counters
    tokens = [("w%d" % (i % 50),) for i in range(5000)] + [("hot",)] * 3000
    df = spark.createDataFrame(tokens, "word string").repartition(7)
    got = {r.word: r.n_est for r in frequent_items(df, support=0.3, error=0.05).collect()}
    assert set(got) == {"hot"}
    assert 3000 - 0.05 * 8000 <= got["hot"] <= 3000


def test_distinct_words_within_five_percent(spark, folder):
    exact = word_jobs.word_count(spark, folder).count()
    row = word_jobs.distinct_words_approx(spark, folder).first()
    assert abs(row.n_words - exact) <= 0.05 * exact
    tokens = words.tokens(spark.read.parquet(f"{folder}/note_lines.parquet")).count()
    assert row.n_tokens == tokens


def test_distinct_routes_within_five_percent(spark, folder):
    approx = {r.zone_id: r for r in stops.distinct_routes_per_zone_approx(spark, folder).collect()}
    from parcelflow.operators import stoplog as sl
    from parcelflow.sources import tables

    typed = sl.typed_stops(tables.stop_log(spark, folder), ("route", "zone_id")).where(
        F.col("route").isNotNull() & F.col("zone_id").isNotNull()
    )
    exact = typed.groupBy("zone_id").agg(
        F.countDistinct("route").alias("n"), F.count("*").alias("s")
    ).collect()
    for r in exact:
        assert abs(approx[r.zone_id].n_routes_est - r.n) <= 0.05 * r.n
        assert approx[r.zone_id].n_stops == r.s


def test_weight_quantile_ranks(spark, folder):
    from parcelflow.operators import stoplog as sl
    from parcelflow.sources import tables

    complete = sl.complete_stops(tables.stop_log(spark, folder))
    weights: dict[str, list[float]] = {}
    for r in complete.select("vehicle_type", "weight").collect():
        weights.setdefault(r.vehicle_type, []).append(r.weight)
    for r in stops.weight_quantiles_by_vehicle_approx(spark, folder).collect():
        ws = sorted(weights[r.vehicle_type])
        n = len(ws)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, w in enumerate(ws) if w == v]
            assert ranks, "estimate must be an observed weight"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
