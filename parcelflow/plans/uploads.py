"""The main reports straight from uploaded text files and the exported summary.

The log is parsed once: its typed stops and rejected lines are written as a
table, and every report reads that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import costs, routes
from parcelflow.operators import stoplog as sl
from parcelflow.operators.summary import summary_costs
from parcelflow.sources import sinks
from parcelflow.sources.text import scan_route_summary_csv, scan_text

#: Each report and the column whose sum is its control total.
CONTROL_COLUMNS = {
    "stop_log_ingest": "parcels",
    "stop_log_rejects": None,
    "weekday_zone_totals": "parcels",
    "multi_zone_route_days": "n_zones",
    "route_cost_training_set": "total_cost",
    "cost_models_by_vehicle": "n",
}


def store_stop_log(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse the log once into a table at ``path``; its stops and rejected lines.

    Every row of ``lines`` counts, so copies of a line must be gone.
    """
    records = sl.ingest_records(lines, drop_copies=False)
    sinks.write_partitioned(records, path, "kind")
    # The schema is given, since a log without lines leaves no file to tell it.
    stored = lines.sparkSession.read.schema(records.schema).parquet(path)
    return (
        stored.where("kind = 'stop'").select("line_id", "stop_pos", *sl.STOP_COLUMNS),
        stored.where("kind = 'reject'").select("line_id", "source_file", "reason", "value"),
    )


def report_run(spark: SparkSession, log_path: str, summary_path: str, out: str) -> DataFrame:
    """Write the reports under ``out`` and return their sizes and control totals.

    ``log_path`` holds stop-log text files and ``summary_path`` the summary as
    CSV files with a header. The typed stops are under ``out/stop_log`` and each
    report in a folder of its name. Returned columns: ``output``, ``n_rows``,
    ``control_total`` (null for a report without one).
    """
    stops, rejects = store_stop_log(scan_text(spark, log_path), f"{out}/stop_log")
    priced = summary_costs(scan_route_summary_csv(spark, summary_path))
    weights = routes.route_day_weights_by_type(stops.where(sl.complete_condition()))

    def written(name: str, report: DataFrame) -> DataFrame:
        report.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(report.schema).parquet(f"{out}/{name}")

    training = written("route_cost_training_set", costs.training_set(weights, priced))
    models = costs.model_summary(costs.fit_by_group(training, "vehicle_type"))
    reports = {
        "stop_log_ingest": stops,
        "stop_log_rejects": written("stop_log_rejects", rejects),
        "weekday_zone_totals": written("weekday_zone_totals", routes.weekday_zone_totals(stops)),
        "multi_zone_route_days": written("multi_zone_route_days", routes.multi_zone_route_days(stops)),
        "route_cost_training_set": training,
        "cost_models_by_vehicle": written("cost_models_by_vehicle", models),
    }

    def totals(name: str, column: str | None) -> DataFrame:
        total = F.coalesce(F.sum(F.col(column).cast("double")), F.lit(0.0)) if column else F.lit(None).cast("double")
        return reports[name].agg(F.count(F.lit(1)).alias("n_rows"), total.alias("control_total")).select(
            F.lit(name).alias("output"), "n_rows", "control_total"
        )

    return reduce(DataFrame.union, [totals(*item) for item in CONTROL_COLUMNS.items()])
