"""Link documents whose sets of word runs overlap, by combination prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact up to the hashing of shingles:

1. Documents with equal sets are one *class*; the smallest ``doc_id`` stands
   for it from then on.
2. All shingles have one global order, rare ones first. If two sets are similar
   enough, at most ``slack`` shingles of either are missing from the other, so
   ``slack + 1`` shingles from the front of each must hold a common one. That
   is the prefix, and its rare shingles are index keys by themselves.
3. A frequent shingle would gather a long list of unrelated documents. Frequent
   shingles are dealt into classes, and the keys are the *pairs* of a class
   within the prefix. With n shingles of a class in the prefix, sharing no pair
   means missing n - 1 of them, so the prefix is extended until these numbers
   add up to ``slack + 1``.
4. Classes of documents that share a key are compared by parity bitmaps, which
   bound the number of shingles in which two sets differ from below. Of the
   pairs that pass, a key gives only those that its documents need to hang
   together, closest pairs first; they are verified on whole sets. The documents
   of a long list are dealt into tiles, which are compared by themselves and then
   joined through one document of each component.
5. Documents that may still link with another component after that, also across
   tiles, get their whole sets and are compared list by list. A list gives only
   the links that join its components. So no link that joins anything is lost,
   and a comparison makes no more rows than it reads, however many documents of a
   group are nearly, but not quite, similar enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.components import components
from parcelflow.llm.saving import saved
from parcelflow.llm.textarrays import Words, flat_text, frugal, mix, shingle_hashes, slices

#: Counters of the frequency table, which is broadcast: one byte each.
COUNTERS = 1 << 20
#: Rows of the frequency table while it is summed up.
SEGMENTS = 64
#: Shingle sets below the first size use single keys alone. Larger ones deal
#: frequent shingles into so many classes, by size of the set.
CLASS_BANDS = ((0, 0), (40, 4), (400, 64))
#: Documents with one key that are compared in one task; longer lists are tiled.
TILE = 2048
MIN_PARITY_BITS = 256
#: Slots of the filter that goes before joins (8 MB), and rows it comes in.
FILTER_SLOTS, FILTER_PARTS = 1 << 26, 1 << 11


def document_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingles (sorted, distinct) of each text of ``column``.

    A text of fewer words than ``width`` has one shingle, of all its words; one
    without words has none.
    """
    for a, b in slices(column):
        words = Words(*flat_text(column.slice(a, b - a)))
        hashes = words.hashes()
        runs = shingle_hashes(hashes, width)
        for i, (first, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            if end - first >= width:
                yield a + i, np.unique(runs[first : end - width + 1])
            else:
                short = hashes[first:end]
                yield a + i, np.unique(shingle_hashes(short, len(short))) if len(short) else short


def frequency_table(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur, from 0 (rare) to 255, by hash modulo COUNTERS.

    All words of all documents are counted. Each task adds up its own counters
    and Spark the tasks', so the driver gets one small table whatever the input.
    Shingles that share a counter look more frequent than they are, which
    changes the order of the prefixes and never their correctness.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                words = Words(*flat_text(batch.column(0).slice(a, b - a)))
                runs = shingle_hashes(words.hashes(), width)
                np.add.at(counts, (runs % np.uint64(COUNTERS)).astype(np.int64), 1)
        parts = counts.reshape(SEGMENTS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SEGMENTS), pa.int32()), pa.array([x.astype("<i4").tobytes() for x in parts])],
            names=["segment", "counts"],
        )

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS // SEGMENTS, dtype=np.int64)
        for part in parts:
            for counts in part["counts"]:
                total += np.frombuffer(counts, dtype="<i4")
        yield pd.DataFrame({"segment": [key[0]], "counts": [total.tobytes()]})

    schema = "segment int, counts binary"
    rows = docs.select("text").mapInArrow(frugal(count), schema).groupBy("segment").applyInPandas(add, schema)
    counts = np.zeros((SEGMENTS, COUNTERS // SEGMENTS), dtype=np.int64)
    for row in rows.collect():
        counts[row.segment] = np.frombuffer(row.counts, dtype=np.int64)
    counts = counts.ravel()
    spread = np.sqrt(max(counts.mean(), 1.0))
    return np.clip(np.round(16 + 4 * (counts - counts.mean()) / spread), 0, 255).astype(np.uint8)


#: Table entry from which a shingle counts as frequent: six deviations of the
#: counters' usual load above it.
FREQUENT = 40


def _slack(size: int, percent: int) -> int:
    """Shingles that a set may lack of any set it links with."""
    return size - -(-percent * size // 100)


def prefix_keys(shingles: np.ndarray, table: np.ndarray, percent: int) -> np.ndarray:
    """The index keys of one set; two sets that link share at least one."""
    size = len(shingles)
    need = _slack(size, percent) + 1
    load = table[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
    order = np.lexsort((shingles, load))
    shingles, frequent = shingles[order], load[order] >= FREQUENT
    keys = []
    for band, (least, classes) in enumerate(CLASS_BANDS):
        beyond = CLASS_BANDS[band + 1][0] if band + 1 < len(CLASS_BANDS) else size + 1
        # A set near a border has the keys of both sides, as its partners may.
        if not (100 * size >= percent * least and size < beyond):
            continue
        salt = np.uint64(band + 1)
        if not classes:
            keys.append(mix(shingles[:need] + salt))
            continue
        rare = int(np.searchsorted(frequent, True))
        keys.append(mix(shingles[: min(rare, need)] + salt))
        if rare >= need:
            continue
        group = (shingles[rare:] >> np.uint64(40)) % np.uint64(classes)
        missing, members = need - rare, {}
        for shingle, kind in zip(shingles[rare:], group.tolist(), strict=True):
            earlier = members.setdefault(kind, [])
            if earlier:
                keys.append(mix(np.array(earlier) * np.uint64(3) + shingle + salt))
                missing -= 1
            earlier.append(shingle)
            if not missing:
                break
    return np.unique(np.concatenate(keys)) if keys else shingles[:0]


def parity_bits(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Which of the bitmap's places an odd number of shingles falls on.

    There are at least five places for each shingle that two linked sets of this
    size may differ in; unrelated sets then differ in far more places.
    """
    bits, places = MIN_PARITY_BITS, 10 * len(shingles) * (100 - percent) // (100 + percent)
    while bits < places:
        bits *= 2
    counts = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits)
    return np.packbits((counts & 1).astype(bool), bitorder="little").view(np.uint64)


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    """The same sets' bitmaps with fewer places."""
    while bits.shape[-1] > words:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] ^ bits[..., half:]
    return bits


class _Group:
    """The sets of one key, by their sizes and parity bitmaps."""

    def __init__(self, sizes: np.ndarray, bits: list[np.ndarray], percent: int):
        self.sizes, self.percent = sizes, percent
        self.widths = np.array([len(x) for x in bits])
        self.folded = {}
        for width in np.unique(self.widths):
            wide = np.flatnonzero(self.widths >= width)
            self.folded[width] = np.zeros((len(bits), width), dtype=np.uint64)
            self.folded[width][wide] = [_fold(bits[i], width) for i in wide]

    def close(self, i: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``among`` that set ``i`` may link with, and in how much they differ.

        Two bitmaps are compared at the width of the narrower one.
        """
        # The smaller set can't hold more of the larger one than all of itself.
        small = np.minimum(self.sizes[i], self.sizes[among])
        large = np.maximum(self.sizes[i], self.sizes[among])
        among = among[100 * small >= self.percent * large]
        found, differences = [among[:0]], [among[:0]]
        for width, bits in self.folded.items():
            at = among[np.minimum(self.widths[i], self.widths[among]) == width]
            differ = np.bitwise_count(bits[at] ^ bits[i]).sum(axis=1, dtype=np.int64)
            # 100 * common >= percent * union, where total = common + union
            # and the sets differ in union - common shingles
            total = self.sizes[i] + self.sizes[at]
            fits = 100 * (total - differ) >= self.percent * (total + differ)
            found.append(at[fits])
            differences.append(differ[fits])
        return np.concatenate(found), np.concatenate(differences)

    def forest(self) -> Iterator[tuple[int, int]]:
        """Close pairs that hold together all sets that close pairs do.

        The tree grows by the closest pair each time, so only one row of
        differences is in memory, not all close pairs.
        """
        far = np.iinfo(np.int64).max
        nearest = np.full(len(self.sizes), far)
        inside = np.zeros(len(self.sizes), dtype=np.int64)
        rest, last = np.arange(1, len(self.sizes)), 0
        while len(rest):
            found, differences = self.close(last, rest)
            nearer = differences < nearest[found]
            nearest[found[nearer]], inside[found[nearer]] = differences[nearer], last
            k = int(np.argmin(nearest[rest]))
            last = int(rest[k])
            rest = np.delete(rest, k)
            if nearest[last] < far:
                yield int(inside[last]), last

    def apart(self, labels: np.ndarray, tiles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each set with the later ones of other labels it is close to; of two tiles, those across."""
        across = tiles.min() < tiles.max()
        for i in range(len(labels) - 1):
            later = np.arange(i + 1, len(labels))
            wanted = labels[later] != labels[i]
            if across:
                wanted &= tiles[later] != tiles[i]
            close = self.close(i, later[wanted])[0]
            if len(close):
                yield i, close

    def links(
        self, labels: np.ndarray, tiles: np.ndarray, sets: list[np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Pairs of similar whole ``sets`` that join all labels which such pairs do."""
        labels = labels.copy()
        for i, close in self.apart(labels, tiles):  # which sees the labels joined so far
            for j in close:
                if labels[j] != labels[i] and _similar(sets[i], sets[j], self.percent):
                    labels[labels == labels[j]] = labels[i]
                    yield i, int(j)


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


#: What tells one list from another, and what is known of each document in it.
LIST = ["key", "tile_a", "tile_b"]
MEMBER = ["doc_id", "component_id", "tile", "n_shingles", "parity"]
#: Rows that a task gathers before it hands them on.
ROWS_AT_ONCE = 1 << 16


def _on_lists(find: Callable[..., Iterator[tuple]], percent: int, names: list[str]) -> Callable:
    """``find`` on each list of documents; the rows of a list come in a row.

    It gets the list's sets as a group and its columns, and gives rows of ``names``.
    """

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
        rows, current = [], None
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if row[: len(LIST)] != current:
                    yield rows
                    rows, current = [], row[: len(LIST)]
                rows.append(row)
        yield rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = set()
        for rows in lists(batches):
            if len(rows) < 2:
                continue
            columns = dict(zip(LIST + MEMBER + ["shingles"], zip(*rows, strict=True), strict=False))
            bits = [np.frombuffer(x, dtype=np.uint64) for x in columns["parity"]]
            for row in find(_Group(np.array(columns["n_shingles"]), bits, percent), columns):
                found.add(row)
                if len(found) == ROWS_AT_ONCE:
                    yield pd.DataFrame(found, columns=names)
                    found.clear()
        if found:
            yield pd.DataFrame(found, columns=names)

    return frugal(run)


def _closest(group: _Group, columns: dict[str, tuple]) -> Iterator[tuple]:
    """The pairs that a list's documents need to hang together."""
    ids = columns["doc_id"]
    for i, j in group.forest():
        yield min(ids[i], ids[j]), max(ids[i], ids[j])


def _labels(columns: dict[str, tuple]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(columns["component_id"], return_inverse=True)[1], np.array(columns["tile"])


def _undecided(group: _Group, columns: dict[str, tuple]) -> Iterator[tuple]:
    """The rows of a list whose documents are close to one of another component."""
    found = np.zeros(len(group.sizes), dtype=bool)
    for i, close in group.apart(*_labels(columns)):
        found[i] = found[close] = True
    for i in np.flatnonzero(found):
        yield tuple(columns[name][i] for name in LIST + MEMBER)


def _links(group: _Group, columns: dict[str, tuple]) -> Iterator[tuple]:
    """The components of a list that links join, pair by pair."""
    ids, sets = columns["component_id"], [np.frombuffer(x, dtype="<u4") for x in columns["shingles"]]
    for i, j in group.links(*_labels(columns), sets):
        yield min(ids[i], ids[j]), max(ids[i], ids[j])


def _features(width: int, percent: int, table: np.ndarray) -> Callable:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, keys, parity = [], [], [], []
            for _, shingles in document_sets(batch.column(1), width):
                sizes.append(len(shingles))
                sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                keys.append(prefix_keys(shingles, table, percent).view(np.int64))
                parity.append(parity_bits(shingles, percent).tobytes())
            ends = np.append(0, np.cumsum([len(x) for x in keys])).astype(np.int32)
            values = np.concatenate([*keys, np.zeros(0, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                    pa.array(parity, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_id", "keys", "parity"],
            )

    return frugal(features)


def _picked(
    rows: DataFrame, name: str, wanted: DataFrame, then: Callable | None = None, schema: str = ""
) -> DataFrame:
    """``rows`` without most of those whose ``name`` isn't in ``wanted``.

    Both are dealt into FILTER_SLOTS slots by a hash, and rows in slots without
    a wanted value go. That table has one fixed size, however many values there
    are. It spares the shuffle before a join; it doesn't replace the join.

    ``then`` turns the remaining rows into others of ``schema`` in the same
    Python task, as each further one would be a process of its own.
    """
    slot, part = F.pmod(F.xxhash64(name), F.lit(FILTER_SLOTS)), FILTER_SLOTS // FILTER_PARTS
    used = np.zeros((FILTER_PARTS, part // 8), dtype=np.uint8)
    filled = wanted.groupBy(F.floor(slot / part).alias("part")).agg(
        F.bitmap_construct_agg(slot % part).alias("slots")
    )
    for row in filled.collect():
        used[row.part] = np.frombuffer(row.slots, dtype=np.uint8)
    used = used.ravel()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(batch.num_columns - 1).to_numpy()
            yield batch.filter(pa.array((used[slots >> 3] >> (slots & 7) & 1).astype(bool)))

    rows = rows.withColumn("slot", slot)
    if then:
        return rows.mapInArrow(frugal(lambda batches: then(pick(batches))), schema)
    return rows.mapInArrow(frugal(pick), rows.schema).drop("slot")


def _id_type(table: DataFrame, name: str) -> str:
    return table.schema[name].dataType.simpleString()


def _shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The whole sets of the ``wanted`` texts, by the upper half of the shingles' hashes.

    32 bits are enough to tell the shingles of two texts apart.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (x >> np.uint64(32)).astype("<u4").tobytes()
                for _, x in document_sets(batch.column(1), width)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "shingles"]
            )

    schema = f"doc_id {_id_type(docs, 'doc_id')}, shingles binary"
    return saved(_picked(docs.where("doc_id is not null"), "doc_id", wanted, sets, schema))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = [
                _similar(np.frombuffer(x, dtype="<u4"), np.frombuffer(y, dtype="<u4"), percent)
                for x, y in zip(batch["x"], batch["y"], strict=True)
            ]
            yield batch.loc[fits, ["a", "b"]]

    return (
        pairs.join(sets.toDF("a", "x"), "a")
        .join(sets.toDF("b", "y"), "b")
        .mapInPandas(frugal(similar), "a {0}, b {0}".format(_id_type(pairs, "a")))
    )


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` with the component it is linked into.

    Two documents link when ``100 * common >= percent * union`` holds for their
    sets of distinct runs of ``width`` words; A-Z count as a-z. Columns:
    ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest
    ``doc_id`` that links reach, its own included).

    A text of fewer than ``width`` words has one shingle, the whole sequence. A
    null text, or one without words, has none and links with nothing, not even
    another such text. Rows that repeat a ``doc_id`` count as one document.
    Rows without a ``doc_id`` link with nothing and have no component. Other
    columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = _id_type(docs, "doc_id")
    table = frequency_table(docs, width)
    features = docs.mapInArrow(
        _features(width, percent, table),
        f"doc_id {id_type}, n_shingles long, set_id binary, keys array<long>, parity binary",
    ).transform(saved)

    linked = features.where("n_shingles > 0 and doc_id is not null")
    classes = linked.groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    firsts = linked.join(
        classes, (linked.set_id == classes.set_id) & (linked.doc_id == classes.class_id), "left_semi"
    ).select("doc_id", "n_shingles", "keys", "parity").transform(saved)
    postings = firsts.select("doc_id", F.explode("keys").alias("key"))
    # Copies share most of their keys, so many keys have the same documents; one
    # of them is enough. Their documents are told apart by sums of hash halves.
    hashed = F.xxhash64("doc_id")
    shared = (
        postings.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.shiftrightunsigned(hashed, 33)).alias("high"),
            F.sum(hashed.bitwiseAND(F.lit((1 << 31) - 1))).alias("low"),
        )
        .where("n > 1")
        .groupBy("n", "high", "low")
        .agg(F.min("key").alias("key"))
        .select("key", "n")
        .transform(saved)
    )
    n_tiles = F.expr(f"cast(ceil(n / {TILE}) as int)")
    postings = (
        _picked(postings, "key", shared)
        .join(shared, "key")
        .select("key", "doc_id", n_tiles.alias("n_tiles"))
        .withColumn("tile", F.expr("cast(pmod(xxhash64(doc_id), n_tiles) as int)"))
        .transform(saved)
    )

    pair = f"a {id_type}, b {id_type}"
    member = f"doc_id {id_type}, component_id {id_type}, tile int, n_shingles long, parity binary"

    def on_lists(rows: DataFrame, find: Callable, names: list[str], schema: str) -> DataFrame:
        rows = rows.repartition(*LIST).sortWithinPartitions(*LIST)
        return rows.mapInPandas(_on_lists(find, percent, names), schema)

    def with_parity(rows: DataFrame) -> DataFrame:
        return rows.join(firsts.select("doc_id", "n_shingles", "parity"), "doc_id").select(LIST + MEMBER)

    def closest_pairs(rows: DataFrame) -> DataFrame:
        return saved(on_lists(with_parity(rows), _closest, ["a", "b"], pair).distinct())

    def labelled(rows: DataFrame, parts: DataFrame) -> DataFrame:
        return rows.join(parts, rows.doc_id == parts.node, "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )

    # First, documents meet those of their own tile.
    alone = {"tile_a": F.col("tile"), "tile_b": F.col("tile")}
    closest = closest_pairs(postings.withColumns({"component_id": F.col("doc_id"), **alone}))
    sets = _shingle_sets(docs, _members(closest), width)

    # Copies have much the same closest pairs in all their lists, so there are few.
    parts = components(_verified(closest, sets, percent))

    # Then the tiles of a long list are joined through one document of each component.
    long_lists = postings.where("n_tiles > 1")
    tiled = not long_lists.isEmpty()

    def sets_of(wanted: DataFrame) -> DataFrame:
        """The sets of the ``wanted`` documents; across tiles, some had no pair yet and get theirs first."""
        nonlocal sets
        if tiled:
            new = saved(wanted.join(sets, "doc_id", "left_anti").distinct())
            if not new.isEmpty():
                sets = sets.union(_shingle_sets(docs, new, width))
        return saved(_picked(sets, "doc_id", wanted))

    if tiled:
        speakers = labelled(long_lists, parts).groupBy("key", "component_id").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_tiles").alias("n_tiles")
        )
        speakers = speakers.withColumn("tile", F.expr("cast(pmod(xxhash64(doc_id, 1), n_tiles) as int)"))
        pairs = closest_pairs(speakers.withColumns(alone))
        if not pairs.isEmpty():
            links = _verified(pairs, sets_of(_members(pairs)), percent)
            parts = components(parts.toDF("a", "b").union(links))

    # What still holds different components is compared in full, tile by tile. In a
    # short list, only documents with a close pair can have another.
    paired = postings.where("n_tiles = 1").join(_members(closest).distinct(), "doc_id", "left_semi")
    near = saved(labelled(paired.unionByName(long_lists), parts))
    both = (
        near.groupBy("key", "tile", "n_tiles")
        .agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .groupBy("key", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"))
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .where("low < high")
        .withColumn("tile", F.explode(F.array_distinct(F.array("tile_a", "tile_b"))))
        .drop("low", "high")
    )
    schema = f"key long, tile_a int, tile_b int, {member}"
    undecided = on_lists(with_parity(near.join(both, ["key", "tile"])), _undecided, LIST + MEMBER, schema)
    undecided = saved(undecided)
    members = classes.join(parts, classes.class_id == parts.node, "left").select(
        "set_id", F.coalesce("component_id", "class_id").alias("component_id")
    )
    # Each step of a job takes memory of the driver too, so none is made for nothing.
    if not undecided.isEmpty():
        rows = undecided.join(sets_of(undecided.select("doc_id")), "doc_id")
        links = on_lists(rows.select(*LIST, *MEMBER, "shingles"), _links, ["a", "b"], pair)
        joined = components(links).toDF("component_id", "smallest")
        members = members.join(joined, "component_id", "left").select(
            "set_id", F.coalesce("smallest", "component_id").alias("component_id")
        )
    return features.join(members, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        .when(F.col("doc_id").isNotNull(), F.col("component_id"))
        .alias("component_id"),
    )


def keep_first(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component of near copies.

    The document with the smallest ``doc_id`` stays, and so does every row
    without a ``doc_id``.
    """
    dropped = near_copies(docs, width, percent).where("component_id < doc_id").select("doc_id")
    return docs.join(dropped.distinct(), "doc_id", "left_anti")
