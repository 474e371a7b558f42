"""Budgets through a tree of sources, and the documents that fill them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelflow.llm import mixing as op


def shares(capacities, weights, budget):
    tree = op.build_tree(list(capacities), weights)
    tree.fill(capacities)
    return op.share_out(tree, budget)


def test_a_shortage_stays_with_siblings_before_it_leaves_their_parent():
    capacities = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    assert shares(capacities, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert shares(capacities, {("b",): 3.0}, 100) == pytest.approx(
        {("a", "x"): 10, ("a", "y"): 15, ("b", "z"): 75}
    )
    # all of a is short: b takes over
    capacities[("a", "y")] = 20
    assert shares(capacities, {}, 100) == {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 70}
    assert sum(shares(capacities, {}, 1000).values()) == 130
    assert ("b", "z") not in shares(capacities, {("b",): 0.0}, 100)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "en" if i % 4 else None, "big" if i % 3 else f"s{i % 5}", i % 50, "e") for i in range(6000)]
    return spark.createDataFrame(rows, "doc_id long, lang string, source string, n long, epoch string")


def mixed(docs, **options):
    return op.mix(docs, [F.col("lang"), F.col("source")], F.col("n"), {("en",): 3.0}, **options)


def test_leaves_take_whole_documents_up_to_their_budget(docs):
    rows = docs.collect()
    size, found = Counter(), Counter()
    for r in rows:
        size[r.lang or "", r.source] += r.n
    taken = mixed(docs, budget_share=0.3).collect()
    assert len({r.doc_id for r in taken}) == len(taken)
    for r in taken:
        found[r.lang or "", r.source] += r.n
        assert r.epoch == 0
    tree = op.build_tree(list(size), {("en",): 3.0})
    tree.fill(size)
    for leaf, budget in op.share_out(tree, 0.3 * sum(size.values())).items():
        assert budget - 50 < found[leaf] <= budget
    assert sorted(taken) == sorted(mixed(docs, budget_share=0.3).collect())
    assert sorted(taken) != sorted(mixed(docs, budget_share=0.3, seed=1).collect())


def test_small_sources_are_repeated_in_whole_epochs_first(docs):
    taken = Counter((r.doc_id, r.epoch) for r in mixed(docs, budget_share=1.5, max_epochs=2).collect())
    assert set(taken.values()) == {1}
    assert {doc_id for doc_id, epoch in taken if epoch == 1} <= {d for d, e in taken if e == 0}
    total = sum(r.n for r in docs.collect())
    used = sum(d % 50 for d, _ in taken)
    assert 1.5 * total - 50 * 20 < used <= 1.5 * total


def test_without_a_budget_every_document_is_used_and_short_leaves_repeat(spark, docs):
    rows = [(i, "en" if i % 4 else "es", "s", 10, "") for i in range(1000)]
    few = spark.createDataFrame(rows, docs.schema)
    taken = mixed(few, max_epochs=4).collect()
    assert {r.doc_id for r in taken} == set(range(1000))
    assert Counter(r.lang for r in taken) == {"en": 750, "es": 250}
    taken = op.mix(few, [F.col("lang")], F.col("n"), {}, max_epochs=2).collect()
    assert Counter(r.lang for r in taken) == {"en": 750, "es": 500}
    assert len({r.doc_id for r in mixed(docs, max_epochs=3).collect()}) == 6000


def test_a_huge_document_does_not_end_its_source(spark, docs):
    rows = [(i, "en", "a" if i % 2 else "b", 10, "") for i in range(2000)]
    huge = spark.createDataFrame([*rows, (-1, "en", "a", 30_000, "")], docs.schema)
    for seed in range(3):  # wherever the huge document comes in the order
        taken = mixed(huge, budget_share=0.2, seed=seed).collect()
        assert Counter(r.source for r in taken) == {"a": 500, "b": 500}


def test_what_a_source_cannot_use_goes_to_its_siblings(spark, docs):
    rows = [(i, "en", "b", 10, "") for i in range(2000)]
    huge = spark.createDataFrame([*rows, (-1, "en", "a", 30_000, "")], docs.schema)
    taken = mixed(huge, budget_share=0.2).collect()
    assert Counter(r.source for r in taken) == {"b": 1000}


def test_empty_tables_and_missing_values(spark, docs):
    assert mixed(docs.where("false")).count() == 0
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "en", "s", 5, "e"), (1, "en", "s", 5, "e")],
                                docs.schema)
    assert mixed(odd, budget_share=1.0).count() == 3
