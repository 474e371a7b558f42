"""Jobs that start from uploaded text files; all uploads are made up."""

from __future__ import annotations

import os

from test_small_tables import stop, summary_row

from parcelflow.plans import uploads
from parcelflow.sources.text import SUMMARY_COLUMNS, numbered_lines

DAY = "2023-05-04"


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.writelines(f"{line}\n" for line in lines)


def test_reports_from_files_agree_with_each_other(spark, scratch):
    load = {"route": 1, "date": DAY, "weekday": 4, "customers": 1, "vehicle": "van", "weight": 2.5}
    line = stop(zone="Z1", parcels=3, **load) + stop(zone="Z2", parcels=4, **load)
    write(f"{scratch}/log/a.txt", [line, "", "no stops"])
    write(f"{scratch}/log/b.txt", [line, stop(route=2, date=DAY, parcels=5)])
    rows = [summary_row("1", DAY, "10"), summary_row("01", DAY, " 12.5 "), summary_row("9", DAY, None)]
    write(f"{scratch}/summary/a.csv", [",".join(SUMMARY_COLUMNS), *(",".join(c or "" for c in r) for r in rows)])
    run = uploads.report_run(spark, f"{scratch}/log", f"{scratch}/summary", f"{scratch}/out")
    assert {tuple(r) for r in run.collect()} == {
        ("stop_log_ingest", 5, 19.0), ("stop_log_rejects", 2, None), ("weekday_zone_totals", 2, 14.0),
        ("multi_zone_route_days", 1, 2.0), ("route_cost_training_set", 2, 22.5), ("cost_models_by_vehicle", 1, 2.0),
    }
    rejects = spark.read.parquet(f"{scratch}/out/stop_log_rejects").collect()
    assert {(r.reason, r.value) for r in rejects} == {("blank", ""), ("malformed", "no stops")}


def test_an_empty_log_gives_all_reports(spark, scratch):
    write(f"{scratch}/log/a.txt", [])
    write(f"{scratch}/summary/a.csv", [",".join(SUMMARY_COLUMNS)])
    run = uploads.report_run(spark, f"{scratch}/log", f"{scratch}/summary", f"{scratch}/out").collect()
    assert len(run) == 6 and all(r.n_rows == 0 and not r.control_total for r in run)


def test_line_ids_stay_when_files_are_added_and_split(spark, scratch):
    texts = {name: [f"{name} {i}  " for i in range(400)] + ["", name, name] for name in "bcd"}
    for name, lines in texts.items():
        write(f"{scratch}/log/{name}.txt", lines)

    def load():
        rows = numbered_lines(spark, f"{scratch}/log", f"{scratch}/registry").collect()
        return {(os.path.basename(r.source_file), r.line_no): (r.value, r.line_id) for r in rows}

    before = load()
    assert {k: v[0] for k, v in before.items()} == {
        (f"{name}.txt", i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)
    }
    write(f"{scratch}/log/a.txt", ["first", "second"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        after = load()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(after) == len(before) + 2 and before.items() <= after.items()
    assert len({line_id for _, line_id in after.values()}) == len(after)
    assert after["a.txt", 1][1] < after["a.txt", 2][1]
