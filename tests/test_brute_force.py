"""Jobs without reference SQL, checked against plain-Python versions."""

from __future__ import annotations

import os

import duckdb
import pytest

from parcelflow.plans import costs, stops


def python_attribute_maps(value: str) -> list[dict[str, str]] | None:
    """The stop-log rules written as plain Python, one line at a time."""
    s = value.strip()
    if not s or not (s.startswith("{{") and s.endswith("}}")):
        return None
    maps = []
    for piece in s[2:-2].split("}}{{"):
        attrs: dict[str, str] = {}
        for token in piece.split("}{"):
            if "=" not in token:
                break
            name, text = token.split("=", 1)
            attrs[name] = text
        maps.append(attrs)
    return maps


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_attribute_maps_match_python(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{scale} tables not present")
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT line_id, value FROM read_parquet('{folder}/stop_log.parquet')"
    ).fetchall()
    expected = {}
    for line_id, value in rows:
        for pos, attrs in enumerate(python_attribute_maps(value) or []):
            expected[(line_id, pos)] = attrs
    got = {
        (r.line_id, r.stop_pos): dict(r.attrs)
        for r in stops.stop_attributes_map(spark, folder).collect()
    }
    assert got == expected


def test_fit_history_traces(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    trace = costs.cost_fit_history(spark, folder).collect()
    models = {r.vehicle_type for r in costs.cost_models_by_vehicle(spark, folder).collect()}
    by_type: dict[str, list] = {}
    for r in trace:
        by_type.setdefault(r.vehicle_type, []).append(r)
    assert set(by_type) == models
    for rows in by_type.values():
        rows.sort(key=lambda r: r.iteration)
        assert [r.iteration for r in rows] == list(range(len(rows)))
        assert rows[0].total_iterations <= 11
        objectives = [r.objective for r in rows]
        assert objectives[-1] <= objectives[0] + 1e-12
