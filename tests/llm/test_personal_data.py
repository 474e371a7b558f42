"""Personal data: fixed patterns, and what the trained tagger adds.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from parcelflow.llm import personal_data as op
from parcelflow.llm.jobs import personal_data_digests

TEXT = "é Jo: jo.x@mail.example.com, 10.0.0.255 or 10.0.0.256; 4111-1111 1111 1111, +1 (212) 555-0143."


def test_patterns_find_exact_spans():
    found = [(TEXT[a:b], kind) for a, b, kind in op.pattern_spans(TEXT)]
    assert found == [
        ("jo.x@mail.example.com", "email"), ("10.0.0.255", "ip"),
        ("4111-1111 1111 1111", "card"), ("+1 (212) 555-0143", "phone"),
    ]
    assert op.pattern_spans("4111111111111112 +12345678 a@b 1.2.3") == []


@pytest.mark.parametrize(("text", "span", "kind"), [
    ("please write to mary at post dot example dot org now", "mary at post dot example dot org", "email"),
    ("or call (312) 555-0199 today", "(312) 555-0199", "phone"),
    ("the card 4111.1111.1111.1111 was used", "4111.1111.1111.1111", "card"),
])
def test_tagger_finds_unusual_spellings(text, span, kind):
    (found,) = op.tagged_spans([text], op.train())
    assert [(text[a:b], k) for a, b, k in found] == [(span, kind)]


def test_tagger_leaves_other_numbers_alone():
    texts = ["In 1999 there were 1200 people at home.", "Version 4.0.2 of 2021-04-17, page 12.", "", "12 " * 9000]
    assert op.tagged_spans(texts, op.train()) == [[], [], [], []]


def test_decoding_finds_the_best_path():
    import itertools

    import numpy as np

    rng = np.random.default_rng(0)
    tagger = op.ShapeTagger(rng.normal(size=(20, 9)), rng.normal(size=(9, 9)))
    runs = [rng.integers(0, 20, (n, 3)) for n in (1, 3, 4, 3)]
    for run, states in zip(runs, tagger.decode(runs), strict=True):
        scores = tagger.emit[run].sum(axis=1)

        def total(path, scores=scores):
            return sum(s[q] + tagger.step[p, q] for s, p, q in zip(scores, (0, *path), path, strict=False))

        assert tuple(states) == max(itertools.product(range(9), repeat=len(run)), key=total)


def test_digests_of_a_table(spark, scratch):
    rows = [(1, TEXT), (2, None), (None, "a@b.c"), (4, "call (312) 555-0199 today")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in personal_data_digests(spark, scratch).collect()}
    listed = ",".join(f"{kind}:{a}:{b}" for a, b, kind in op.pattern_spans(TEXT))
    assert found[1].spans == listed
    assert found[1].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert tuple(found[1])[1:5] == (1, 1, 1, 1)
    assert found[2].spans == "" and found[None].n_email == 1
    assert found[4].n_phone == 0 and found[4].spans == "phone:5:19"


def test_addresses_are_those_of_the_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    }
    rng = random.Random(8)
    for _ in range(3000):  # made-up strings of the characters that matter
        text = "".join(rng.choices(["a", "1", "9", "200", ".", ".", "@", "_", "-", " "], k=24))
        expected = {
            (m.start(), m.end(), kind) for kind, p in plain.items() for m in re.finditer(p, text)
            if kind == "email" or all(int(x) <= 255 for x in m[0].split("."))
        }
        assert {s for s in op.pattern_spans(text) if s[2] in plain} == expected, text


def test_long_runs_take_little_time_and_end_nothing():
    for text in ("1" * 500_000 + ".1.1.1", "a" * 500_000 + " @", "1." * 250_000):
        start = time.perf_counter()
        op.pattern_spans(text)
        assert time.perf_counter() - start < 5
