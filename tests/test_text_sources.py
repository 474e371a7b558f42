"""Text and CSV uploads read into the same shapes as the Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

from parcelflow.operators import stoplog as sl
from parcelflow.operators import summary as sm
from parcelflow.sources import text

# invented upload content
LOG_LINES = [
    "{{marsrutas=007}{sustojimo data=2023-05-04}{geografine zona=Z1}}{{marsrutas=8}}",
    "  {{marsrutas=9}{svoris=1.5}}\t",
    "not a stop line",
    "{{marsrutas=007}{sustojimo data=2023-05-04}{geografine zona=Z1}}{{marsrutas=8}}",
]


def _write(path: str, lines: list[str]) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_stop_log_text_files(spark, scratch):
    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    _write(os.path.join(folder, "depot07-2023-05-04.txt"), LOG_LINES)
    os.utime(os.path.join(folder, "depot07-2023-05-04.txt"), (1683190800, 1683190800))
    lines = text.scan_text(spark, folder)
    rows = lines.collect()
    assert len(rows) == 4
    assert {r.received_at for r in rows} == {dt.datetime(2023, 5, 4, 9, 0)}
    assert len({r.line_id for r in rows}) == 4
    stops = {(r.line_id, r.stop_pos): r.route for r in sl.typed_stops(lines).collect()}
    assert sorted(stops.values()) == [7, 7, 8, 8, 9]
    assert [r.reason for r in sl.rejected_lines(lines).collect()] == ["malformed"]


def test_pairs_and_csv(spark, scratch):
    pairs = os.path.join(scratch, "pairs.txt")
    _write(pairs, ['"a,b"\t2', "c 1", "d\t1\t2 "])
    got = {(r.key, r.value) for r in text.scan_pairs(spark, pairs).collect()}
    assert got == {('"a,b"', "2"), ("c 1", None), ("d", "1\t2")}

    csv = os.path.join(scratch, "summary.csv")
    _write(csv, ["BendraKaina,marsrutas,sustojimo data,M", "12.5,0102,2023-05-04,x", "NA,7,,y"])
    summary = text.scan_route_summary_csv(spark, csv)
    assert summary.columns == list(text.SUMMARY_COLUMNS)
    typed = {tuple(r) for r in sm.route_summary_ingest(summary).collect()}
    assert typed == {
        (102, dt.date(2023, 5, 4), 12.5, None, None, None),
        (7, None, None, None, None, None),
    }
