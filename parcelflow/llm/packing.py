"""Pack tokenised documents into fixed-length training sequences.

Documents are encoded, cut to the sequence length where they are longer, and
dealt at random into blocks of a thousand sequences or more. Every block is a bin
packing problem that a grouping genetic algorithm works on: its individuals are
whole packings, and crossover takes over whole well-filled sequences. Several
islands evolve each block in tasks of their own; between epochs each island's
best packing moves on to the next island. Blocks are so large that what one
leaves unfilled is less than a thousandth of it, and there are as many as the
input needs, so the work grows in proportion and no task sees more than blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.textarrays import frugal, slices
from parcelflow.llm.tokens import Encoder
from parcelflow.session import checkpoint_root

#: Pieces and sequences' worth of ids that are packed together at least, on
#: average, if there are so many.
BLOCK_PIECES = 4096
BLOCK_SEQUENCES = 1024
END_OF_DOCUMENT = 0

Packing = list[list[int]]  # the pieces of each sequence


def pieces(docs: DataFrame, ranks: dict[bytes | str, int], length: int) -> DataFrame:
    """Each document's ids, cut into pieces of at most ``length``.

    Columns ``doc_id, piece, start, length, ids_crc32``. A document has the ids
    of its text and an end id; a null text has the end id alone. If a document
    is longer than a sequence, all pieces but the first are full ones.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                rows = []
                for doc, text in enumerate(batch.column(1).slice(a, b - a).to_pylist(), a):
                    ids = np.append(encoder.ids(text), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                    start = 0
                    for piece, end in enumerate(ends):
                        rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
                        start = end
                doc, *columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(columns[0], pa.int32()),
                     *map(pa.array, columns[1:])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    docs = docs.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        frugal(cut), f"doc_id {key}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(sizes: np.ndarray, loose: np.ndarray, packing: Packing, room: int) -> Packing:
    """Add the ``loose`` pieces to ``packing``, each where it leaves least room."""
    packing = list(packing)
    by_room: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set if a sequence has room r
    for place, members in enumerate(packing):
        left = room - int(sizes[members].sum())
        by_room.setdefault(left, []).append(place)
        open_rooms |= 1 << left
    for piece in loose.tolist():
        size = int(sizes[piece])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            place = by_room[left].pop()
            if not by_room[left]:
                open_rooms ^= 1 << left
            packing[place] = [*packing[place], piece]
        else:
            left, place = room, len(packing)
            packing.append([piece])
        by_room.setdefault(left - size, []).append(place)
        open_rooms |= 1 << (left - size)
    return packing


def crossover(
    sizes: np.ndarray, one: Packing, other: Packing, room: int, rng: np.random.Generator
) -> Packing:
    """A packing with well-filled sequences of ``one`` and what it can keep of ``other``.

    Sequences of ``other`` that share a piece with an injected one are
    dissolved; their remaining pieces are placed again by best fit, large first.
    """
    fill = np.array([sizes[members].sum() for members in one])
    # fuller sequences are likelier to be handed on
    chosen = np.flatnonzero(rng.random(len(one)) * 1.5 < (fill / room) ** 8)
    injected = [one[i] for i in chosen]
    taken = np.zeros(len(sizes), dtype=bool)
    taken[[piece for members in injected for piece in members]] = True
    kept, displaced = list(injected), []
    for members in other:
        if not taken[members].any():
            kept.append(members)
        else:
            displaced += [piece for piece in members if not taken[piece]]
    displaced = np.array(displaced, dtype=np.int64)
    return best_fit(sizes, displaced[np.argsort(-sizes[displaced], kind="stable")], kept, room)


def cost(sizes: np.ndarray, packing: Packing, room: int) -> tuple[int, float]:
    """Number of sequences; at equal numbers uneven filling is better."""
    fill = np.array([sizes[members].sum() for members in packing]) / room
    return len(packing), -float((fill**2).sum())


def evolve(
    sizes: np.ndarray, room: int, seed: int, settled: list[Packing],
    population: int = 6, generations: int = 12,
) -> Packing:
    """The best packing that one island finds, starting from ``settled`` ones."""
    rng = np.random.default_rng(seed)
    fewest = -(-int(sizes.sum()) // room)
    people = list(settled)
    while len(people) < population and fewest not in map(len, people):
        # large pieces first, with some disorder in all but the first packing
        noise = rng.normal(1, 0.1 if people else 0, len(sizes))
        people.append(best_fit(sizes, np.argsort(-sizes * noise, kind="stable"), [], room))
    people.sort(key=lambda p: cost(sizes, p, room))
    for _ in range(generations):
        if len(people[0]) <= fewest:
            break
        one, other = rng.choice(population // 2 + 1, 2, replace=False)
        people[-1] = crossover(sizes, people[one], people[other], room, rng)
        people.sort(key=lambda p: cost(sizes, p, room))
    return people[0]


def _to_bytes(packing: Packing, n: int) -> bytes:
    """The sequence that each piece is in."""
    place = np.zeros(n, dtype="<i4")
    for i, members in enumerate(packing):
        place[members] = i
    return place.tobytes()


def _from_bytes(data: bytes) -> Packing:
    place = np.frombuffer(data, dtype="<i4")
    order = np.argsort(place, kind="stable")
    ends = np.cumsum(np.bincount(place))[:-1]
    return [members.tolist() for members in np.split(order, ends)]


def pack(
    docs: DataFrame, ranks: dict[bytes | str, int], length: int = 2048, islands: int = 2, epochs: int = 2
) -> DataFrame:
    """Place every document in sequences of ``length`` ids: one row per piece.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit numbers), ``sequence_id`` and ``offset`` (its place there; a
    sequence's pieces follow one another without gaps from 0).

    A null text counts as empty and still has its end id. Repeated rows and
    rows without a ``doc_id`` are packed like others. An empty table gives an
    empty result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    cut = (
        pieces(docs, ranks, length)
        .withColumn("piece_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    full = cut.where(F.col("length") == length).select(
        *cut.columns[:-1], (-1 - F.col("piece_id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    part = cut.where(F.col("length") < length)
    count, ids = part.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    blocks = max(min(-(-count // BLOCK_PIECES), ids // (BLOCK_SEQUENCES * length)), 1)
    part = part.withColumn("block", F.pmod(F.xxhash64("piece_id"), F.lit(blocks)))

    def epoch(number: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                best = []
                for row in batch.itertuples():
                    sizes = np.array(row.sizes, dtype=np.int64)
                    settled = [_from_bytes(x) for x in (row.own, row.migrant) if x is not None]
                    seed = hash((int(row.block), int(row.island), number)) & 0xFFFFFFFF
                    best.append(evolve(sizes, length, seed, settled))
                counts = [len(p) for p in best]
                own = [_to_bytes(p, len(s)) for p, s in zip(best, batch["sizes"], strict=True)]
                yield batch[["block", "island"]].assign(own=own, n_sequences=counts)

        return run

    # pieces in a fixed order, so that a packing can name them by position
    order = F.array_sort(F.collect_list(F.struct("piece_id", "length")))
    problems = part.groupBy("block").agg(order.alias("pieces")).checkpoint()
    sizes = problems.select("block", F.col("pieces.length").alias("sizes"))
    state = sizes.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        F.lit(None).cast("binary").alias("own"), F.lit(None).cast("binary").alias("migrant"),
    )
    for number in range(epochs):
        state = (
            state.join(sizes, "block")
            .repartition(min(blocks * islands, 4096), "block", "island")
            .mapInPandas(frugal(epoch(number)), "block long, island int, own binary, n_sequences int")
            .checkpoint()
        )
        best = state
        migrants = state.select(
            "block", ((F.col("island") + 1) % islands).alias("island"), F.col("own").alias("migrant")
        )
        state = state.drop("n_sequences").join(migrants, ["block", "island"])
    best = best.groupBy("block").agg(F.min_by("own", F.struct("n_sequences", "island")).alias("own"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.array([p["piece_id"] for p in row.pieces])
                sizes = np.array([p["length"] for p in row.pieces])
                sequence = np.frombuffer(row.own, dtype="<i4").astype(np.int64)
                order = np.argsort(sequence, kind="stable")
                before = np.append(0, np.cumsum(sizes[order])[:-1])
                first = np.searchsorted(sequence[order], sequence[order])
                yield pd.DataFrame({
                    "piece_id": ids[order],
                    "sequence_id": (int(row.block) << 32) + sequence[order],
                    "offset": before - before[first],
                })

    placed = problems.join(best, "block").mapInPandas(
        place, "piece_id long, sequence_id long, offset long"
    )
    return full.unionByName(
        part.join(placed, "piece_id").select(*full.columns)
    )
