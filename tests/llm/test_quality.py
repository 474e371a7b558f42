"""Quality measures against a direct count in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from parcelflow.llm import quality as op


def direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated), n < 50 or 100 * len(repeated) > 50 * n)


def test_measures_match_a_direct_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a a", "a a a a", "é \x0b   x\r\nb", "|a|\n|a|\n\n \n|a|", "q\n" * 40_000]
    for size in (3, 10, 80, 300):
        for _ in range(15):
            texts.append("".join(rng.choice(["the", "of", "x", "#y", "ß"]) + rng.choice(" \n\t ") for _ in range(size)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    found = op.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    ).collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:] == direct(texts[r.doc_id]), texts[r.doc_id]


def test_prose_stays_and_junk_goes(spark):
    rng = random.Random(3)
    nouns = [f"noun{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    prose = " ".join(f"the {rng.choice(nouns)} of {rng.choice(nouns)}" for _ in range(40))
    junk = [prose.replace(" ", " | "), " ".join(rng.choices(nouns, k=200)), "the cat sat\n" * 50, "of it"]
    docs = spark.createDataFrame(list(enumerate([prose, *junk, None])), "doc_id long, text string")
    assert [r.doc_id for r in op.judge(docs).where("kept").collect()] == [0]
    assert op.judge(docs.where("false")).count() == 0


def test_no_python_runs_in_tasks(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = op.judge(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan
