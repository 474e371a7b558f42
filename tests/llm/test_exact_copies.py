"""Copy groups against grouping by the texts themselves."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from parcelflow.llm import exact_copies as op


def test_groups_are_those_of_equal_texts(spark):
    rng = random.Random(2)
    long = ["".join(rng.choices("abc déf\n", k=n)) for n in (900, 5_000, 60_000, 300_000)]
    texts = [None, "", "", "x", "x ", "X", "é", "é", *long, *long]
    texts += [t[:-1] for t in long] + ["z" + t for t in long] + ["0" * 200_000, "0" * 200_001]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, recipe string")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    found = op.copy_groups(docs).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(texts)
    assert {r.doc_id for r in op.drop_copies(docs).collect()} == {max(ids) for ids in groups.values()}


def test_chunks_follow_the_content():
    rng = np.random.default_rng(0)
    text = rng.integers(32, 127, 300_000).astype(np.uint8)
    shifted = np.concatenate([text[:10], text[7:]])
    cuts = op.chunk_ends(text, np.array([0, len(text)]))[0]
    moved = op.chunk_ends(shifted, np.array([0, len(shifted)]))[0]
    assert cuts[-1] == len(text) and len(cuts) > 30
    assert np.diff(cuts)[:-1].min() >= op.MIN_CHUNK and np.diff(cuts).max() <= op.MAX_CHUNK
    assert len(np.intersect1d(cuts, moved - 3)) > len(cuts) - 5
    # the place of a text among others doesn't matter
    both = op.chunk_ends(np.concatenate([text[:5000], text]), np.array([0, 5000, 305_000]))[1]
    assert (both - 5000 == cuts).all()


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (3, "a"), (2, "a")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in op.copy_groups(docs).collect())
    assert found == [(0, 3, 5, True), (0, 3, 5, True), (2, 3, 5, False), (3, 3, 5, True), (3, 3, 5, True)]
    assert op.copy_groups(docs.where("false")).count() == 0


def test_digests_that_stand_for_two_chunks_stop_the_job(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    monkeypatch.setattr(op, "ambiguous_chunks", lambda docs: docs)
    with pytest.raises(ValueError):
        op.copy_groups(docs)
