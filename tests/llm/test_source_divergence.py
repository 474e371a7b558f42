"""Distances of sources against a direct computation over all terms."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from parcelflow.llm import source_divergence as op


def direct(docs, top_terms):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    found = set()
    for lang, of_lang in in_docs.items():
        kept = [t for t, n in of_lang.items() if n >= op.MIN_DOCUMENTS]
        sources = [s for x, s in counts if x == lang]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in ("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms]):
                found |= {(lang, s, part, i.decode(), -v, n) for n, (v, i) in enumerate(ranked, 1)}
    return found


def made_up_documents():
    rng = random.Random(4)
    words = [*(f"{a}{b}" for a, b in itertools.product("abcdefgh", "xyzäß")), "The", "THE", "日本", "\xa0"]
    docs = []
    for lang, sources in ("en", ["s1", "s2", "s3", "é", None]), ("de", ["s1", "s2"]), (None, ["s1"]):
        for i in range(60 * len(sources)):
            pool = words[i % 7 :: 3] if i % 3 else words
            docs.append((
                "".join(rng.choice(pool) + rng.choice([" ", "\n", "1", "-"]) for _ in range(rng.randint(0, 60))),
                lang, sources[min(i % 9, len(sources) - 1)],
            ))
    return [*docs, (None, "en", "empty"), ("", "xx", "a"), ("...", "xx", "b"), ("rare", "yy", "a")]


@pytest.mark.parametrize("entries", [op.BLOCK_ENTRIES, 7])
def test_same_as_direct_sums(spark, monkeypatch, entries):
    monkeypatch.setattr(op, "BLOCK_ENTRIES", entries)
    docs = made_up_documents()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, term int")
    found = [tuple(r) for r in op.audit(frame.repartition(3), top_terms=4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == direct(docs, 4)
    assert {r[0] for r in found} == {"en", "de", "xx"}  # the others have a single source or no common term


def test_empty_table(spark):
    assert op.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
