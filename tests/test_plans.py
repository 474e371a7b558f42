"""Plan shape: no Python in batch jobs, pruned scans, one scan per input."""

from __future__ import annotations

import os
import re

import pytest

from parcelflow.plans import costs, stops, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        stops.weekday_zone_totals,
        stops.route_day_zones,
        stops.route_day_profile,
        stops.stop_reject_counts,
        costs.cost_models_by_vehicle,
        costs.route_cost_join_outer,
        words.word_count,
    ],
)
def test_batch_jobs_stay_in_the_jvm(spark, folder, job):
    text = plan(job(spark, folder))
    assert not any(node in text for node in PYTHON_NODES), text


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan(stops.weekday_zone_totals(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas == ["struct<line_id:bigint,value:string>"], schemas


def test_cost_models_scan_each_input_once(spark, folder):
    text = plan(costs.cost_models_by_vehicle(spark, folder))
    scans = re.findall(r"FileScan parquet [^\[]*\[", text)
    assert len(scans) == 2, scans


def test_weekday_totals_parse_once(spark, folder):
    text = plan(stops.weekday_zone_totals(spark, folder))
    assert text.count("Generate ") == 1


def test_spread_only_under_split_scans(spark, scratch):
    from parcelflow.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    one = os.path.join(scratch, "one")
    spark.range(1000).withColumnRenamed("id", "line_id").coalesce(1).write.parquet(one)
    many = os.path.join(scratch, "many")
    spark.range(1000).withColumnRenamed("id", "line_id").repartition(cores).write.parquet(many)
    small = spread(spark.read.parquet(one))
    assert "RoundRobinPartitioning" in plan(small)
    large = spread(spark.read.parquet(many))
    assert "Exchange" not in plan(large)


def test_attribute_names_keep_a_stop_in_one_row_until_copies_are_gone(spark, folder):
    text = stops.stop_attribute_names(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    before_copies_are_gone = text[text.rindex("Aggregate ["):]
    assert before_copies_are_gone.count("Generate ") == 1, text
