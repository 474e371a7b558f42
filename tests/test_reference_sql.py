"""Every exact job returns the same rows as its reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import diff
from parcelflow.plans import costs, first_uploads, stops, summary, words


def _jobs():
    out = {}
    for module in (stops, costs, summary, words, first_uploads):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(module, job):
                    out[job] = (getattr(module, job), getattr(module, name))
    return out


JOBS = _jobs()


def test_every_exact_job_has_sql():
    assert len(JOBS) >= 44


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, scale, job):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{scale} tables not present")
    fn, sql = JOBS[job]
    problem = diff(fn(spark, folder), folder, sql)
    assert problem is None, problem
