"""Count the tokens of each section of a document.

Encoding sections by themselves gives other tokens than training sees, so each
document is encoded once as a whole. Every token's place in the text follows
from how many bytes the tokens before it stand for; those intervals are then
joined with the intervals of the sections.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelflow.llm.textarrays import slices
from parcelflow.llm.tokens import Encoder

#: Where a section ends: at a line feed, which belongs to the section before it.
LINE = r"\n"

#: What happens to a token that lies in more than one section: it goes to the
#: section that holds its first byte, to the one that holds most of it (the
#: earlier one if equal), or is shared out by bytes.
RULES = ("first", "most", "share")


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of its tokens cross its borders.

    Both arguments hold the ends of intervals that follow one another from
    byte 0; the last ends are equal. A token that spans more than two sections
    is treated like any other.
    """
    starts = np.append(0, token_ends[:-1]).astype(np.int64)
    n = len(section_ends)
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends - 1, side="right")
    crossing = first != last
    counts = np.bincount(first[~crossing], minlength=n).astype(float)
    crossed = np.zeros(n, dtype=np.int64)
    borders = np.append(0, section_ends)
    for token in np.flatnonzero(crossing):
        inside = np.arange(first[token], last[token] + 1)
        held = np.minimum(borders[inside + 1], token_ends[token]) - np.maximum(borders[inside], starts[token])
        crossed[inside] += 1
        if rule == "first":
            counts[inside[0]] += 1
        elif rule == "most":
            counts[inside[held.argmax()]] += 1
        else:
            counts[inside] += held / held.sum()
    return counts, crossed


def section_tokens(
    docs: DataFrame, ranks: dict[bytes | str, int], border: str = LINE, rule: str = "first"
) -> DataFrame:
    """One row per section of each whole text, in any order.

    Columns: ``doc_id``, ``section`` (from 0), ``start`` and ``end`` (code
    points, end exclusive), ``n_tokens`` (double; whole numbers unless ``rule``
    is ``share``) and ``n_crossing`` (tokens that also lie in other sections).
    Sections follow one another without gaps; each ends after a match of the
    pattern ``border``, so the counts of a document add up to its tokens.

    A null or empty text has no sections. Rows that repeat a ``doc_id`` repeat
    its sections. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends_section = Encoder(ranks), re.compile(border)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                doc, parts = [], [np.zeros((5, 0))]
                for i, text in enumerate(batch.column(1).slice(a, b - a).to_pylist(), a):
                    if not text:
                        continue
                    ends = sorted({m.end() for m in ends_section.finditer(text)} - {0} | {len(text)})
                    starts = [0, *ends[:-1]]
                    widths = [len(text[x:y].encode()) for x, y in zip(starts, ends, strict=True)]
                    counts, crossed = attribute(
                        np.cumsum(encoder.width[encoder.ids(text)]), np.cumsum(widths), rule
                    )
                    doc += [i] * len(ends)
                    parts.append(np.array([range(len(ends)), starts, ends, counts, crossed]))
                section, start, end, counts, crossed = np.concatenate(parts, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(doc, pa.int64())),
                        pa.array(section.astype(np.int32)),
                        pa.array(start.astype(np.int64)),
                        pa.array(end.astype(np.int64)),
                        pa.array(counts),
                        pa.array(crossed.astype(np.int64)),
                    ],
                    names=["doc_id", "section", "start", "end", "n_tokens", "n_crossing"],
                )

    docs = docs.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        run,
        f"doc_id {key}, section int, start long, end long, n_tokens double, n_crossing long",
    )
