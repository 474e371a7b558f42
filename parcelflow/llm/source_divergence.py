"""How far the word use of a corpus's sources differs, exactly.

Every source of a language is a row of a sparse matrix of term counts. The
distance of two sources is summed over all terms that the language keeps, also
those that neither uses, since smoothing gives these a share as well.

The matrix is multiplied row by row, as Gustavson's method does: a source's
terms are looked up in a term-major index, and what each finds there is added to
one dense accumulator with a place per peer. So no row is made for two sources
that share a term. The sums over absent terms, the baselines, come from sorted
shares and are corrected where a term is present. Each task holds a block of
terms, so neither a frequent term nor a large source fills one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.saving import saved
from parcelflow.llm.textarrays import SLICE_BYTES, flat_text, slices

#: Documents of a language that a term must stand in to be compared.
MIN_DOCUMENTS = 30
#: Added to every count, so that an absent term has a share too.
SMOOTHING = 5
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
#: Entries of the matrix in one block of terms.
BLOCK_ENTRIES = 200_000

_GROUP = ["lang", "source"]
_LETTER = np.zeros(256, dtype=bool)
_LETTER[0x80:] = True
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _terms(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms, and for each occurrence the number of its term and text.

    A term is a run of letters A-Z, which count as a-z, and of characters
    outside ASCII.
    """
    data, offsets = flat_text(column)
    letter = _LETTER[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = letter
    before[offsets] = False
    starts = np.flatnonzero(letter & ~before[:-1])
    # Terms lie side by side once everything else is gone.
    places = np.append(0, np.cumsum(letter))
    ends = np.append(places[starts], places[-1]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(ends), pa.py_buffer(_LOWER[data[letter]])
    ).dictionary_encode()
    texts = np.searchsorted(offsets, starts, side="right") - 1
    return words.dictionary, words.indices.to_numpy().astype(np.int64), texts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms, and documents that hold them, by group.

    The empty term stands for the group itself, which may have no other.
    """
    for batch in batches:
        for a, b in slices(batch.column(2), 4 * SLICE_BYTES):
            part = batch.slice(a, b - a)
            rows = part.select(_GROUP).to_pandas()
            group = rows.groupby(_GROUP, sort=False).ngroup().to_numpy()
            names = rows.drop_duplicates(ignore_index=True)
            terms, word, text = _terms(part.column(2))
            width = max(len(terms), 1)
            keys, counts = np.unique(group[text] * width + word, return_counts=True)
            once = np.unique(text * width + word)
            _, inside = np.unique(group[once // width] * width + once % width, return_counts=True)
            owner = names.iloc[np.append(keys // width, np.arange(len(names)))]
            nothing = np.zeros(len(names), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(owner["lang"], pa.string()),
                    pa.array(owner["source"], pa.string()),
                    pa.concat_arrays([
                        terms.take(pa.array(keys % width)).cast(pa.string()),
                        pa.array([""] * len(names), pa.string()),
                    ]),
                    pa.array(np.append(counts, nothing)),
                    pa.array(np.append(inside, nothing)),
                ],
                names=[*_GROUP, "term", "n", "n_docs"],
            )


def _share(count: str, total: str) -> Column:
    """A term's share of all terms in parts of UNIT, exact for any count."""
    return F.expr(
        f"1 + ({UNIT}BD * ({count} + {SMOOTHING})) "
        f"div cast(greatest({total} + {SMOOTHING} * n_terms, 1) as decimal(38, 0))"
    )


def _accumulate(block: pd.DataFrame) -> pd.DataFrame:
    """Twice each source's part in its distances to all peers, for a block of terms.

    Rows without a term name the sources, with the share that absent terms have.
    """
    heads = block[block["term"] == ""].sort_values("source")
    names, absent = heads["source"].to_numpy(), heads["share"].to_numpy()
    cells = block[block["term"] != ""]
    term = pd.factorize(cells["term"])[0]
    order = np.argsort(term, kind="stable")
    term, share = term[order], cells["share"].to_numpy()[order]
    source = np.searchsorted(names, cells["source"].to_numpy()[order])
    index = np.append(np.flatnonzero(np.diff(term, prepend=-1)), len(term))  # where each term's peers begin
    by_source = np.argsort(source, kind="stable")
    first = np.searchsorted(source[by_source], np.arange(len(names) + 1))
    found = []
    for row in range(len(names)):
        own = by_source[first[row] : first[row + 1]]
        gap = np.abs(absent - absent[row])
        # All own terms as if each peer lacked them: sorted shares and their running sums.
        shares = np.sort(share[own])
        sums = np.append(0, np.cumsum(shares))
        below = np.searchsorted(shares, absent)
        missing = absent * (2 * below - len(own)) + sums[-1] - 2 * sums[below]
        total = 2 * (missing - gap * len(own)) + gap * (len(index) - 1)
        # Peers that do have the term are corrected, one scatter for all own terms.
        lengths = index[term[own] + 1] - index[term[own]]
        at = np.arange(lengths.sum()) + np.repeat(index[term[own]] - np.cumsum(lengths) + lengths, lengths)
        mine, peer, theirs = np.repeat(share[own], lengths), source[at], share[at]
        np.add.at(total, peer, np.abs(mine - theirs) - np.abs(mine - absent[peer])
                  - np.abs(theirs - absent[row]) + gap[peer])
        peers = np.delete(np.arange(len(names)), row)
        found.append(pd.DataFrame({
            "low": names[np.minimum(row, peers)], "high": names[np.maximum(row, peers)],
            "part_sum": total[peers],
        }))
    return pd.concat(found).assign(lang=block["lang"].iloc[0])[["lang", "low", "high", "part_sum"]]


def _distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Both directions of every pair of sources: lang, source, item, value."""
    n_blocks = f"(n_cells div {BLOCK_ENTRIES} + 1)"
    heads = groups.select(
        "lang", "source", F.lit("").alias("term"), _share("0", "total").alias("share"),
        F.expr(f"explode(sequence(0, {n_blocks} - 1)) as block"),
    )
    placed = cells.select(
        "lang", "source", "term", "share", F.expr(f"pmod(xxhash64(term), {n_blocks}) as block")
    )
    return (
        placed.unionByName(heads)
        .groupBy("lang", "block")
        .applyInPandas(
            _accumulate, "lang string, low string, high string, part_sum long"
        )
        .groupBy("lang", "low", "high")
        .agg(F.expr("sum(part_sum) div 2").alias("value"))
        .select(
            "lang", "value",
            F.expr("inline(array(struct(low as source, high as item), struct(high as source, low as item)))"),
        )
    )


def audit(docs: DataFrame, top_terms: int = 50) -> DataFrame:
    """How each source of ``docs`` (text, lang, source) differs from its peers.

    A language keeps the terms that stand in at least MIN_DOCUMENTS of its
    documents. A term's share in a source, or in the whole language, is its
    smoothed part of all kept terms there. Columns: ``lang``, ``source``,
    ``part``, ``item``, ``value``, ``rank``.

    * ``part`` is ``pair``: ``item`` is another source of the language and
      ``value`` the sum of all differences in share. All pairs are returned.
    * ``part`` is ``term``: ``item`` is a term that the source uses more than
      its language does, and ``value`` by how much; the first ``top_terms``.

    The largest value has rank 1; equal values rank by ``item``. Null text,
    language and source count as empty strings. A source without any term is
    compared all the same, a language that keeps no term gives distances of 0,
    and one with a single source gives no pair. Repeated rows count each time.
    Other columns of ``docs`` are ignored.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*_GROUP, "text")))
    counts = (
        texts.mapInArrow(_count, "lang string, source string, term string, n long, n_docs long")
        .groupBy(*_GROUP, "term")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .transform(saved)
    )
    everywhere = Window.partitionBy("lang", "term")
    kept = (
        counts.where("term <> ''")
        .withColumns({
            "in_docs": F.sum("n_docs").over(everywhere),
            "lang_n": F.sum("n").over(everywhere),
            "first": F.min("source").over(everywhere) == F.col("source"),
        })
        .where(F.col("in_docs") >= MIN_DOCUMENTS)
        .select(*_GROUP, "term", "n", "lang_n", "first")
        .transform(saved)
    )
    totals = kept.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    languages = kept.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if("first").alias("n_terms"), F.sum("n").alias("lang_total")
    )
    groups = (
        counts.where("term = ''").select(*_GROUP)
        .join(totals, _GROUP, "left")
        .join(languages, "lang", "left")
        .na.fill(0)
        .transform(saved)
    )
    cells = kept.join(groups, _GROUP).select(
        *_GROUP, "term", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share"),
        "n_cells",
    ).transform(saved)
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    pairs = _distances(cells, groups).withColumn("rank", F.row_number().over(order))
    terms = (
        cells.where("share > lang_share")
        .select(*_GROUP, F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_terms)
    )
    columns = ["item", "value", "rank"]
    return pairs.select(*_GROUP, F.lit("pair").alias("part"), *columns).union(
        terms.select(*_GROUP, F.lit("term").alias("part"), *columns)
    )
