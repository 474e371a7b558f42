"""Hard negatives for contrastive training: close vectors with another label.

Anchors are compared with all vectors, tile by tile. Most pairs need no full
inner product: every vector is summarised by the mean and deviation of its
segments, and the products of means, plus those of deviations, bound a pair's
score from above. Pairs whose bound is too low go; the others are bounded again
by shorter segments, and what is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.saving import saved

#: Components are compared as whole multiples of one part in so many.
SCALE = 256
#: Lengths of the segments, level by level.
SEGMENTS = (16, 4)
#: Components that the vectors of one block may have together.
BLOCK_VALUES = 1 << 20


class Vectors:
    """Whole-number vectors as rows of a matrix, with their summaries."""

    def __init__(self, column: pa.ChunkedArray):
        values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
        self.rows = np.floor(SCALE * values.astype(np.float64)).reshape(len(column), -1)
        self.levels = [self._summary(length) for length in SEGMENTS]

    def _summary(self, length: int) -> np.ndarray:
        """Means, then deviations, each times the square root of its segment's length.

        The inner product of two summaries is the largest score that vectors
        with these means and deviations can have.
        """
        n, width = self.rows.shape
        if not n or not width:
            return np.zeros((n, 2))
        starts = np.arange(0, width, length)
        lengths = np.diff(starts, append=width)
        means = np.add.reduceat(self.rows, starts, axis=1) / lengths
        centred = self.rows - np.repeat(means, lengths, axis=1)
        spread = np.sqrt(np.add.reduceat(centred**2, starts, axis=1))
        return np.hstack([means * np.sqrt(lengths), spread])

    def largest(self) -> float:
        return float(np.abs(self.rows).max(initial=0))


class Search:
    """Exact scores of those vectors that may reach a least score."""

    def __init__(self, anchors: Vectors, vectors: Vectors):
        self.anchors, self.vectors = anchors, vectors
        largest = anchors.largest() * vectors.largest() * max(vectors.rows.shape[1], 1)
        self.slack = 0.5 + 1e-12 * largest  # for rounding in the bounds
        self.exact = [anchors.rows, vectors.rows]
        if largest >= 2**53:  # beyond what floats hold exactly
            self.exact = [np.frompyfunc(int, 1, 1)(rows) for rows in self.exact]

    def bounds(self, anchor: int, among: np.ndarray, level: int = 0) -> np.ndarray:
        return self.vectors.levels[level][among] @ self.anchors.levels[level][anchor]

    def scores(self, anchor: int, among: np.ndarray) -> np.ndarray:
        return self.exact[1][among] @ self.exact[0][anchor]

    def reaching(self, anchor: int, among: np.ndarray, least: float) -> np.ndarray:
        """Those of ``among`` whose bounds let them score ``least``."""
        for level in range(len(SEGMENTS)):
            among = among[self.bounds(anchor, among, level) >= least - self.slack]
        return among


def _positives(count: int) -> Callable:
    """The best ``count`` vectors of each anchor's own label, within one tile."""

    def find(anchors: pa.Table, vectors: pa.Table) -> list[tuple]:
        search = Search(Vectors(anchors["embedding"]), Vectors(vectors["embedding"]))
        ids, labels = (vectors[c].to_numpy() for c in ("vec_id", "label"))
        members = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
        found = []
        for i, (row, own, label) in enumerate(zip(
            *(anchors[c].to_pylist() for c in ("row_id", "vec_id", "label")), strict=True
        )):
            among = members.get(label, np.zeros(0, dtype=np.int64))
            among = among[ids[among] != own]
            if len(among) > count:
                # What the most promising ones reach is the least to beat.
                likely = among[np.argpartition(-search.bounds(i, among), count)[:count]]
                among = search.reaching(i, among, float(min(search.scores(i, likely))))
            scores = search.scores(i, among)
            best = np.lexsort((ids[among], -scores))[:count]
            found.extend((row, int(ids[among[k]]), int(scores[k])) for k in best)
        return found

    return find


def _negatives(count: int, least: int, most: int) -> Callable:
    """The best ``count`` vectors of other labels for each positive, within one tile."""

    def find(anchors: pa.Table, vectors: pa.Table) -> list[tuple]:
        search = Search(Vectors(anchors["embedding"]), Vectors(vectors["embedding"]))
        ids, labels = (vectors[c].to_numpy() for c in ("vec_id", "label"))
        others = {label: np.flatnonzero(labels != label) for label in set(anchors["label"].to_pylist())}
        found = []
        for i, (row, label, positives) in enumerate(zip(
            *(anchors[c].to_pylist() for c in ("row_id", "label", "positives")), strict=True
        )):
            wanted = [(n, p) for n, p in enumerate(positives) if least * p <= most * p]
            if not wanted:
                continue
            among = search.reaching(i, others[label], min(least * p for _, p in wanted) / 100)
            scores = search.scores(i, among)
            order = np.lexsort((ids[among], -scores))
            among, scores = ids[among[order]], scores[order]
            for n, p in wanted:
                fits = np.flatnonzero((100 * scores >= least * p) & (100 * scores <= most * p))[:count]
                found.extend((row, n, int(among[k]), int(scores[k])) for k in fits)
        return found

    return find


def _by_tile(
    anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], find: Callable, columns: list[str]
) -> DataFrame:
    """``find`` applied to every block of anchors with every block of vectors.

    Only vectors of the same length meet.
    """

    def of_tile(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = find(anchors, vectors) if len(anchors) and len(vectors) else []
        values = zip(*found, strict=True) if found else [()] * len(columns)
        return pa.table([pa.array(x, pa.int64()) for x in values], columns)

    def dealt(rows: DataFrame, own: int) -> DataFrame:
        names = ["anchor_block", "vector_block"]
        mine = F.pmod(F.xxhash64("row_id"), F.lit(blocks[own])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        return rows.select(  # aliased, since both sides may be one table
            *(F.col(c).alias(c) for c in rows.columns), F.size("embedding").alias("width"), mine.alias(names[own]), every.alias(names[1 - own])
        ).groupBy("width", "anchor_block", "vector_block")

    return dealt(anchors, 0).cogroup(dealt(vectors, 1)).applyInArrow(
        of_tile, ", ".join(f"{c} long" for c in columns)
    )


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
    least_percent: int = 80, most_percent: int = 100,
) -> DataFrame:
    """Negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks
    the anchors among its rows. Each component x counts as ``floor(SCALE * x)``,
    and a score is the inner product of two such vectors. Higher scores come
    first, equal ones by ``vec_id``. An anchor's positives are the first rows of
    its label. Its negatives for a positive are the first rows of other labels
    that score between ``least_percent`` and ``most_percent`` of the positive.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. A positive without negatives has no
    row. Rows with a null id, label or vector, or with a component that is null
    or not finite, take no part. A repeated row counts as one more row, but not
    as a positive of its own copy. Other columns of ``vectors`` are ignored.
    """
    usable = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = saved(
        vectors.withColumn("is_anchor", is_anchor)
        .where("vec_id is not null and label is not null and embedding is not null")
        .where(usable)
        .select(
            F.monotonically_increasing_id().alias("row_id"), F.col("vec_id").cast("long"),
            F.col("label").cast("long"), F.col("embedding").cast("array<double>"), "is_anchor",
        )
    )
    anchors = rows.where("is_anchor")
    size = F.coalesce(F.sum(F.size("embedding")), F.lit(0))
    totals = [table.agg(size).first()[0] for table in (anchors, rows)]
    anchor_blocks, vector_blocks = (total // BLOCK_VALUES + 1 for total in totals)
    # Small tables are cut finer, so that all cores have work.
    blocks = anchor_blocks, max(vector_blocks, 4 * rows.sparkSession.sparkContext.defaultParallelism)

    order = Window.partitionBy("row_id").orderBy(F.desc("positive_score"), "positive_id")
    best = (
        _by_tile(anchors, rows, blocks, _positives(positives), ["row_id", "positive_id", "positive_score"])
        .withColumn("n", F.row_number().over(order) - 1)
        .where(F.col("n") < positives)
        .transform(saved)
    )
    scores = best.groupBy("row_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "positive_score"))), lambda p: p["positive_score"])
        .alias("positives")
    )
    order = Window.partitionBy("row_id", "n").orderBy(F.desc("negative_score"), "negative_id")
    return (
        _by_tile(
            anchors.join(scores, "row_id"), rows, blocks, _negatives(negatives, least_percent, most_percent),
            ["row_id", "n", "negative_id", "negative_score"],
        )
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .join(best, ["row_id", "n"])
        .join(anchors.select("row_id", F.col("vec_id").alias("anchor_id")), "row_id")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
