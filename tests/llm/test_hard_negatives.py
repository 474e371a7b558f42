"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelflow.llm import hard_negatives as op

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def all_pairs(rows, is_anchor, least=80, most=100):
    rows = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
        if None not in (label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, label, v in rows:
        if not is_anchor(anchor):
            continue
        scored = [(-sum(x * y for x, y in zip(v, w, strict=True)), i, other)
                  for i, other, w in rows if i != anchor and len(w) == len(v)]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and least * -p <= 100 * -s[0] <= most * -p][:5]
            found += [(anchor, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


def made_up_vectors(n=400, width=10, scale=1.0):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        rows.append((i, rng.randrange(4), [scale * (x + rng.gauss(0, 0.2)) for x in centre]))
    rows += [(n + i, i % 3, rows[0][2]) for i in range(12)]  # equal vectors
    odd = [None, [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [0.0] * width, [1.0]]
    rows += [(n + 50 + i, 1, v) for i, v in enumerate(odd)]
    return [*rows, (n + 100, None, [1.0] * width), (n + 101, 7, [1.0] * width)]


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_same_as_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(op, "BLOCK_VALUES", 300)
    rows = made_up_vectors(scale=scale)
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = op.mine(vectors, F.col("vec_id") % 5 == 0).collect()
    expected = all_pairs(rows, lambda i: i % 5 == 0)
    assert sorted(map(tuple, found)) == expected and len(expected) > 500


def test_bounds_hold_and_spare_work():
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(8, 16)), 4, axis=1)  # 64 components that change slowly
    table = pa.chunked_array([pa.array(list(centres[rng.integers(0, 8, 500)] + rng.normal(0, 0.05, (500, 64))))])
    search = op.Search(op.Vectors(table), op.Vectors(table))
    everything = np.arange(500)
    for i in range(20):
        scores = search.scores(i, everything)
        for level in range(len(op.SEGMENTS)):
            assert (search.bounds(i, everything, level) + search.slack >= scores).all()
        least = np.sort(scores)[-5]
        assert set(np.flatnonzero(scores >= least)) <= set(search.reaching(i, everything, least))
        assert len(search.reaching(i, everything, least)) < 250


def test_empty_table_and_no_anchor(spark):
    vectors = spark.createDataFrame([(1, 1, [1.0], ""), (2, 1, [1.0], ""), (2, 1, [1.0], "")], SCHEMA)
    assert op.mine(vectors.where("false"), F.lit(True)).count() == 0
    assert op.mine(vectors, F.lit(False)).count() == 0
    assert op.mine(vectors, F.lit(True)).count() == 0  # a single label has no negatives
