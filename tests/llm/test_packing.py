"""Packed sequences must give every document's tokens back, in few sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from parcelflow.llm import packing as op
from parcelflow.llm.jobs import vocabulary


def check_layout(rows, length):
    """No gaps or overlaps within sequences and documents; returns sequences."""
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for parts in [*sequences.values(), *(sorted(p[1:] for p in d) for d in documents.values())]:
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
    assert all(sum(n for _, n in s) <= length for s in sequences.values())
    return sequences


def test_every_token_is_packed_once(spark):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = "some made up words to pack, with 12 numbers\n and  gaps é".split(" ")
    texts = [None, "", "don't", "日本 語", *(" ".join(words[i % 9 :] * (i % 13)) for i in range(150)), "a b " * 3000]
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, offset string")
    length = 128
    rows = op.pack(docs, vocabulary(), length).collect()
    sequences = check_layout(rows, length)
    total = 0
    for r in rows:
        ids = [*whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        piece = np.array(ids[r.start : r.start + r.length], dtype="<u4")
        assert zlib.crc32(piece.tobytes()) == r.ids_crc32
        assert r.piece == 0 or r.length == length
        assert len(ids) > length or r.piece == 0
        total += r.length
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows)
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert len(sequences) <= 1.03 * total / length + 1


def test_crossover_keeps_every_piece_once():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 101, 400)
    one, other = (op.best_fit(sizes, rng.permutation(400), [], 100) for _ in range(2))
    child = op.crossover(sizes, one, other, 100, rng)
    assert sorted(p for members in child for p in members) == list(range(400))
    assert all(sizes[members].sum() <= 100 for members in child)
    assert op._from_bytes(op._to_bytes(child, 400)) == [sorted(m) for m in child]


def test_evolution_never_loses_to_best_fit_decreasing():
    rng = np.random.default_rng(4)
    for seed in range(5):
        sizes = rng.integers(20, 60, 300)
        greedy = op.best_fit(sizes, np.argsort(-sizes, kind="stable"), [], 100)
        found = op.evolve(sizes, 100, seed, [])
        assert op.cost(sizes, found, 100) <= op.cost(sizes, greedy, 100)


def test_blocks_repeated_rows_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(op, "BLOCK_PIECES", 20)
    monkeypatch.setattr(op, "BLOCK_SEQUENCES", 5)
    docs = spark.createDataFrame([(None, "a b c")] * 30 + [(1, "x " * 50)] * 30, "doc_id long, text string")
    rows = op.pack(docs, vocabulary(), 64).collect()
    assert len(rows) == 60 and len({r.sequence_id for r in rows}) == 30
    assert op.pack(docs.where("false"), vocabulary(), 64).count() == 0


def test_short_documents_fill_their_sequences(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "repeat('a ', 20 + cast(id % 20 as int)) as text")
    total, n = op.pack(docs, vocabulary()).selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert n <= -(-total // 2048) + 1
