"""Parsing of stop-log lines: edge cases of the brace format."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import stoplog as sl
from parcelflow.plans import stops

LINES = [
    (1, "{{a=1}{b=2}}{{a=3}}"),
    (2, "  {{a=1}}\t"),
    (3, "{{a=1}{a=2}}"),
    (4, "{{a=1}{a=}}"),
    (5, "{{a=1}{junk}{b=2}}"),
    (6, "{{a=x=y}}"),
    (7, ""),
    (8, "a=1"),
    (9, "{{a=1}}{{b=2"),
    (10, "{{}}"),
    (11, " 　\x1c "),
    (12, "{{a=1}}\r"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, "depot/x.txt", dt.datetime(2023, 5, 4, 10), v) for i, v in LINES]
    return spark.createDataFrame(
        rows, "line_id long, source_file string, received_at timestamp_ntz, value string"
    )


def _maps(lines):
    rows = sl.with_attrs(sl.explode_stops(lines)).collect()
    return {(r.line_id, r.stop_pos): dict(r.attrs) for r in rows}


def test_stops_and_attributes(lines):
    maps = _maps(lines)
    assert maps[(1, 0)] == {"a": "1", "b": "2"}
    assert maps[(1, 1)] == {"a": "3"}
    assert maps[(2, 0)] == {"a": "1"}
    assert maps[(3, 0)] == {"a": "2"}
    assert maps[(4, 0)] == {"a": ""}
    assert maps[(5, 0)] == {"a": "1"}
    assert maps[(6, 0)] == {"a": "x=y"}
    assert maps[(10, 0)] == {}
    assert maps[(12, 0)] == {"a": "1"}
    assert {k[0] for k in maps} == {1, 2, 3, 4, 5, 6, 10, 12}


def test_rejects(lines):
    got = {r.line_id: r.reason for r in sl.rejected_lines(lines).collect()}
    assert got == {7: "blank", 8: "malformed", 9: "malformed", 11: "blank"}


def test_typed_values(spark):
    raw = (
        "{{marsrutas=007}{sustojimo data=2023-05-04}{geografine zona=Z1 }"
        "{sustojimo savaites diena=4}{siuntu skaicius= 4}{sustojimo klientu skaicius=-1}"
        "{Masinos tipas= van}{svoris=-3.200}}"
        "{{marsrutas=1_0}{sustojimo data=2023-02-30}{geografine zona=}"
        "{siuntu skaicius=3a}{sustojimo klientu skaicius=du}{svoris=12,5}}"
        "{{siuntu skaicius=2.0}{svoris=nan}{sustojimo data=2023/05/04}}"
        "{{svoris=inf}{marsrutas=99999999999999999999}}"
    )
    df = spark.createDataFrame([(1, "f", dt.datetime(2023, 5, 4), raw)], sl_schema())
    rows = {r.stop_pos: r for r in sl.typed_stops(df).collect()}
    a = rows[0]
    assert (a.route, a.stop_date, a.zone_id, a.weekday) == (7, dt.date(2023, 5, 4), "Z1 ", 4)
    assert (a.parcels, a.customers, a.vehicle_type, a.weight) == (4, -1, " van", -3.2)
    b = rows[1]
    assert (b.route, b.stop_date, b.zone_id, b.parcels, b.customers, b.weight) == (
        None, None, None, None, None, None,
    )
    c = rows[2]
    assert (c.parcels, c.weight, c.stop_date) == (None, None, None)
    assert rows[3].weight is None and rows[3].route is None


def test_copies_of_a_line_count_once(spark):
    row = (5, "f", dt.datetime(2023, 5, 4), "{{marsrutas=1}}{{marsrutas=2}}")
    df = spark.createDataFrame([row, row, row], sl_schema())
    assert sl.typed_stops(df).count() == 2


def test_ingest_records_one_pass(lines):
    kinds = {(r.kind, r.line_id) for r in sl.ingest_records(lines).collect()}
    assert ("reject", 7) in kinds and ("stop", 1) in kinds
    assert sum(1 for k, _ in kinds if k == "reject") == 4


def sl_schema() -> str:
    return "line_id long, source_file string, received_at timestamp_ntz, value string"


def test_whitespace_class_matches_python(spark):
    chars = [chr(c) for c in range(0x3100) if chr(c).isspace()]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    from parcelflow.functions.text import is_blank

    assert df.where(~is_blank(F.col("c"))).count() == 0
    assert len(chars) == 29


def test_attribute_names_of_odd_stops(spark, scratch):
    # made-up lines: a repeated name, braces and '=' in values, no name at all
    odd = "{{a=1}{b=}{a=}}{{a=x=y}{b=p}q}{c=\n}}"
    texts = [(1, odd), (1, odd), (2, "{{x}{a=1}}"), (3, "{{=v}{{d=}}"), (4, None), (5, "{")]
    spark.createDataFrame(texts, "line_id long, value string").write.parquet(f"{scratch}/stop_log.parquet")
    found = {tuple(r) for r in stops.stop_attribute_names(spark, scratch).collect()}
    assert found == {("a", 2, 1), ("b", 2, 1), ("c", 1, 0), ("", 1, 0), ("{d", 1, 1)}
