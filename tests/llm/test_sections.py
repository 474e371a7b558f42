"""Section token counts against counting token by token."""

from __future__ import annotations

import os

import pytest

from parcelflow.llm import sections as op
from parcelflow.llm.jobs import vocabulary

TEXTS = [None, "", "\n", "one\ntwo  \n\n three é", "日本語のテキスト\nmore\n", " lead", "a b " * 20_000,
         "a <|endoftext|> b\n<|endoftext|>"]


@pytest.mark.parametrize("rule", op.RULES)
def test_counts_add_up_and_follow_the_rule(spark, rule):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {}
    for r in op.section_tokens(docs, vocabulary(), border=r"[\n語b]", rule=rule).collect():
        found.setdefault(r.doc_id, {})[r.section] = r
    assert set(found) == {i for i, text in enumerate(TEXTS) if text}
    for i, rows in found.items():
        rows = [rows[k] for k in range(len(rows))]
        assert "".join(TEXTS[i][r.start : r.end] for r in rows) == TEXTS[i]
        encoded = whole.encode(TEXTS[i], add_special_tokens=False)
        assert sum(r.n_tokens for r in rows) == pytest.approx(len(encoded.ids))
        if TEXTS[i].isascii() and rule == "first":  # one byte per character
            for r in rows[:50]:
                assert r.n_tokens == sum(r.start <= a < r.end for a, _ in encoded.offsets)


def test_an_unknown_rule_is_refused(spark):
    with pytest.raises(ValueError):
        op.section_tokens(spark.createDataFrame([], "doc_id long, text string"), {}, rule="last")
