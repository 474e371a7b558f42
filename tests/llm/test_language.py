"""Language identification: accuracy on texts that the model hasn't seen."""

from __future__ import annotations

import random
import tracemalloc
from types import SimpleNamespace

import numpy as np

from parcelflow.llm import language as op

SYLLABLES = {"aa": "ka ro mi tu sel".split(), "bb": "sch ein ung ber öh".split(), "cc": "ção lha nte que ou".split()}


def texts(seed, n, words=40):
    """Made-up languages, each with syllables of its own."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        text = " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))
        rows.append((i, text, lang))
    return rows


def test_unseen_texts_are_recognised(spark):
    schema = "doc_id long, text string, lang string"
    model = op.train(spark.createDataFrame(texts(1, 300), schema))
    unseen = texts(2, 200)
    truth = {i: lang for i, _, lang in unseen}
    found = op.predict(spark.createDataFrame(unseen, schema), model).collect()
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 196
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.accepted for r in found) >= 190


def test_texts_without_letters_are_unknown(spark):
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "123 _ ½² !?"), (4, "½k"), (None, "karomi " * 30_000)], "doc_id long, text string"
    )
    model = op.train(spark.createDataFrame(texts(3, 100), "doc_id long, text string, lang string"))
    found = {r.doc_id: r for r in op.predict(docs, model).collect()}
    assert all((found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0.0, False) for i in (1, 2, 3))
    assert found[4].lang_pred in SYLLABLES and found[None].lang_pred == "aa"
    assert op.predict(docs.where("false"), model).count() == 0


def test_only_accepted_rows_stay(spark):
    schema = "doc_id long, text string, lang string"
    model = op.train(spark.createDataFrame(texts(5, 200), schema))
    docs = spark.createDataFrame([(None, "123", "x"), (1, "karomi " * 30, None), (1, None, "y")], schema)
    assert [tuple(r) for r in op.keep_accepted(docs, model).collect()] == [(1, "karomi " * 30, None)]
    assert op.keep_accepted(docs, None).count() == 0


def test_without_labels_nothing_is_recognised(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert op.train(docs) is None
    assert op.predict(docs, None).first().lang_pred == "und"


def test_the_sample_is_bounded(spark):
    docs = spark.createDataFrame(texts(4, 400), "doc_id long, text string, lang string")
    assert 20 <= len(op.training_rows(docs, 60)) <= 60


def test_training_keeps_one_copy_of_its_examples(monkeypatch):
    # made-up counts, 12 MB of them
    places, counts = np.arange(5000, dtype="<u2").tobytes(), np.ones(5000, dtype="<i4")
    rows = [SimpleNamespace(lang="ab"[i % 2], places=places, counts=(counts + i).tobytes()) for i in range(400)]
    monkeypatch.setattr(op, "training_rows", lambda labelled, max_documents: rows)
    tracemalloc.start()
    try:
        assert op.train(None, passes=1).languages == ("a", "b")
        assert tracemalloc.get_traced_memory()[1] < 12e6
    finally:
        tracemalloc.stop()
