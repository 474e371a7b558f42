"""Connected components against a search by hand."""

from __future__ import annotations

import random

from parcelflow.llm import components as op
from parcelflow.llm.saving import saved


def by_hand(edges):
    label = {node: node for edge in edges for node in edge}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return {(node, low) for node, low in label.items() if node != low}


def test_chains_trees_loops_and_repeated_edges(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(40)] + [(200 - i, rng.randint(101, 200 - i)) for i in range(60)]
    edges += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)] + [(7, 7), (3, 2), (500, 500)]
    rng.shuffle(edges)
    found = op.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == by_hand(edges)
    assert len(found) == len({r.node for r in found})


def test_edges_that_point_at_the_smallest_node_take_no_round(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(op, "saved", lambda df: tables.append(1) or saved(df))
    edges = [(1, 5), (9, 1), (2, 3), (1, 5)]
    found = op.components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(5, 1), (9, 1), (3, 2)}
    assert len(tables) == 2
