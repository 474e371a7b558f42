"""The near-copy join against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc

import numpy as np
import pytest

from parcelflow.llm import near_copies as op
from parcelflow.llm.components import components
from parcelflow.llm.saving import saved


def brute_force(docs, width, percent):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets[doc_id] = runs or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {(i, len(sets[i]), label[i]) for i in sets}


def made_up_corpus(seed=5):
    """Families of copies with random edits, on a shared passage, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n\t ", "One", "one", "one two", "One\ttwo ", "É é", "é é", "x " * 3000]
    for size in (8, 30, 70, 140, 500):
        for _ in range(3):
            base = rng.choices(vocabulary, k=size) + passage * rng.randint(0, 1)
            for _ in range(12):
                words = list(base)
                for _ in range(rng.randint(0, max(1, len(words) // 40))):
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
                texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_same_components_as_all_pairs(spark, width, percent):
    docs = made_up_corpus()
    found = op.near_copies(
        spark.createDataFrame(docs, "doc_id long, text string"), width, percent
    ).collect()
    assert {tuple(r) for r in found} == brute_force(docs, width, percent)
    assert len(found) == len(docs)


def test_long_lists_are_compared_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr(op, "TILE", 5)
    docs = made_up_corpus(6)
    found = op.near_copies(spark.createDataFrame(docs, "doc_id long, text string"), 3, 90)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, 3, 90)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key_however_frequent_their_shingles(percent):
    rng = np.random.default_rng(1)
    for table in (np.zeros(op.COUNTERS, np.uint8), np.full(op.COUNTERS, 99, np.uint8),
                  rng.integers(0, 80, op.COUNTERS).astype(np.uint8)):
        for size in (1, 4, 11, 37, 41, 43, 90, 390, 410, 900):
            for _ in range(20):
                common = rng.integers(0, 2**63, size, dtype=np.uint64)
                missing = int(size * (100 - percent) / 100)
                x = np.unique(common[rng.integers(0, missing + 1) :])
                y = np.unique(common)
                if 100 * len(x) >= percent * len(y):
                    keys = [op.prefix_keys(s, table, percent) for s in (x, y)]
                    assert len(np.intersect1d(*keys))


def test_many_near_copies_with_one_key_take_little_memory():
    """4,096 sets that are all close have 8 million close pairs; a forest of 4,095 is enough."""
    rng = np.random.default_rng(3)
    common = rng.integers(0, 2**63, 100, dtype=np.uint64)
    sets = [np.append(common, rng.integers(0, 2**63, 3, dtype=np.uint64)) for _ in range(4096)]
    sizes, bits = np.array([len(x) for x in sets]), [op.parity_bits(x, 80) for x in sets]
    tracemalloc.start()
    pairs = list(op._Group(sizes, bits, 80).forest())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(pairs) == 4095 and peak < 20e6


def test_text_ids(spark):
    docs = spark.createDataFrame([("b", "x y z"), ("a", "X y z"), ("c", None)], "doc_id string, text string")
    assert sorted(map(tuple, op.near_copies(docs).collect())) == [("a", 1, "a"), ("b", 1, "a"), ("c", 0, "c")]


def test_repeated_rows_missing_ids_and_extra_columns(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (None, "a b c d", "y"), (7, "A b c d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted(op.near_copies(docs).collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 1, 1), (1, 1, 1), (7, 1, 1), (None, 1, None)]
    kept = op.keep_first(docs)
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [
        (0, "y"), (1, "x"), (1, "x"),
    ]
    assert op.near_copies(docs.where("false")).count() == 0


def test_components_are_searched_again_only_for_new_links(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(op, "components", lambda links: searched.append(1) or components(links))
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d e"), (3, "x y z")], "doc_id long, text string")
    found = {tuple(r) for r in op.near_copies(docs, 1, 80).collect()}
    assert found == {(1, 4, 1), (2, 5, 1), (3, 3, 3)}
    assert len(searched) == 1


def test_nearly_similar_documents_do_not_make_a_row_for_each_pair(spark, monkeypatch):
    """Of 240 texts, any two share 79 % of their words, and only 40 pairs link."""
    common = " ".join(f"w{i}" for i in range(100))
    docs = [(i, " ".join([common, *(f"own{i}x{k}" for k in range(13))])) for i in range(200)]
    docs += [(200 + i, f"{text} more{i}") for i, text in docs[:40]]
    rows = []

    def counted(df):
        df = saved(df)
        rows.append(df.count())
        return df

    monkeypatch.setattr(op, "saved", counted)
    found = op.near_copies(spark.createDataFrame(docs, "doc_id long, text string"), 1, 80)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, 1, 80)
    assert max(rows) <= 10 * len(docs)


def test_closest_pairs_take_one_search_for_components(spark, monkeypatch):
    """Only links that no list's closest pairs hold may take a second one."""
    searched = []
    monkeypatch.setattr(op, "components", lambda links: searched.append(1) or components(links))
    docs = made_up_corpus()
    found = op.near_copies(spark.createDataFrame(docs, "doc_id long, text string"), 3, 90)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, 3, 90)
    assert len(searched) <= 2
