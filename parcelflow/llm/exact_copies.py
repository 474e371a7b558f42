"""Find documents whose texts are equal by comparing recipes of chunks.

Every text is cut into chunks where its own content says so. Each distinct
chunk travels through one shuffle, in which all chunks that share a digest are
held against each other byte by byte; from then on a document is only its
ordered list of chunk identifiers, and equal lists mean equal texts. A long
document that stands in the corpus many times is never moved more than once
per task that read it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.saving import saved
from parcelflow.llm.textarrays import SLICE_BYTES, byte_values, flat_text, frugal, slices

#: No chunk but a text's last is shorter, and none is longer.
MIN_CHUNK, MAX_CHUNK = 1 << 10, 1 << 16
#: A chunk ends where the low bits of the rolling hash are zero: every 4 KiB or so.
CUT_MASK = np.uint32((1 << 12) - 1)
_WINDOW_DOUBLINGS = 4  # the rolling hash covers 16 bytes


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Where the chunks of each text end, counted from the start of ``data``.

    A cut depends on the 16 bytes before it and on the last cut of the same
    text alone, so equal texts get equal chunks. An empty text has no chunk.
    """
    rolling = byte_values()[data].astype(np.uint32)
    for k in range(_WINDOW_DOUBLINGS):
        step = 1 << k
        if len(rolling) > step:
            rolling[step:] += rolling[:-step] << np.uint32(step)
    cuts = np.flatnonzero((rolling & CUT_MASK) == 0) + 1
    found = []
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        ends, last = [], start
        if end - start > MIN_CHUNK:
            for cut in cuts[np.searchsorted(cuts, start) : np.searchsorted(cuts, end)]:
                while cut - last > MAX_CHUNK:
                    last += MAX_CHUNK
                    ends.append(last)
                if cut - last >= MIN_CHUNK:
                    last = cut
                    ends.append(last)
            while end - last > MAX_CHUNK:
                last += MAX_CHUNK
                ends.append(last)
        if end > last:
            ends.append(end)
        found.append(np.array(ends, dtype=np.int64))
    return found


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(0)
        for a, b in slices(column, 4 * SLICE_BYTES):
            data, offsets = flat_text(column.slice(a, b - a))
            seen = {}
            for start, ends in zip(offsets, chunk_ends(data, offsets), strict=False):
                for end in ends:
                    chunk = data[start:end].tobytes()
                    seen[hashlib.sha256(chunk).digest()] = chunk
                    start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.binary())],
                names=["chunk_id", "chunk"],
            )


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(1)
        for a, b in slices(column, 4 * SLICE_BYTES):
            data, offsets = flat_text(column.slice(a, b - a))
            recipes, digests = [], []
            for start, end, ends in zip(
                offsets[:-1], offsets[1:], chunk_ends(data, offsets), strict=True
            ):
                digests.append(hashlib.sha256(data[start:end]).hexdigest())
                recipe = []
                for cut in ends:
                    recipe.append(hashlib.sha256(data[start:cut]).digest())
                    start = cut
                recipes.append(b"".join(recipe))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(a, b - a),
                    pa.array(recipes, pa.binary()),
                    pa.array(digests, pa.string()),
                ],
                names=["doc_id", "recipe", "text_sha256"],
            )


def ambiguous_chunks(docs: DataFrame) -> DataFrame:
    """Chunk identifiers that stand for more than one chunk: none, in practice.

    The distinct pairs of identifier and bytes are the chunk store; an
    identifier is verified when it has one row there.
    """
    pairs = docs.select("text").mapInArrow(frugal(_chunks), "chunk_id binary, chunk binary")
    return (
        pairs.distinct()
        .groupBy("chunk_id")
        .agg(F.count(F.lit(1)).alias("n_texts"))
        .where("n_texts > 1")
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the copy group it belongs to.

    Columns: ``doc_id``, ``keep_id`` (the largest ``doc_id`` among equal
    texts), ``group_size`` (rows with this text), ``kept`` (whether this row
    stays), ``text_sha256`` (of the whole text in UTF-8).

    A null text counts as empty, and all empty texts are equal. Texts are
    compared as they are, with no normalisation. Rows without a ``doc_id`` are
    counted but always kept, since nothing could name them for removal. A row
    given twice, with the same ``doc_id``, stays twice. Other columns of
    ``docs`` are ignored.

    Raises an error if two different chunks ever share an identifier.
    """
    docs = docs.select("doc_id", "text")
    if ambiguous_chunks(docs).count():
        raise ValueError("two different chunks have the same SHA-256 digest")
    recipes = saved(docs.mapInArrow(
        frugal(_recipes), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "recipe binary, text_sha256 string"
    ))
    # Saved, so that Spark can split the join of a text with very many copies.
    groups = saved(recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    ))
    return recipes.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    The row with the largest ``doc_id`` stays, as ``copy_groups`` says.
    """
    dropped = copy_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
