"""Choose documents so that sources reach target shares of a token budget.

Targets form a tree of domains, languages and sources. The budget flows from
the root to the leaves by weight. A leaf that can't use its share, even when
its documents are repeated as often as allowed, hands the rest to its siblings,
and only what no sibling can take goes to the siblings of their parent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.session import run_folder

#: Each leaf's seeded order is cut into two to this power parts, to find the one
#: in which a budget ends.
SLOT_BITS = 12


#: Share of its budget that a leaf may leave unused.
SLACK = 0.01


@dataclass
class Node:
    """A domain, language or source with its weight among its siblings."""

    weight: float = 1.0
    children: dict[str, Node] = field(default_factory=dict)
    capacity: float = 0.0

    def fill(self, capacities: Mapping[tuple[str, ...], float], path: tuple[str, ...] = ()) -> float:
        """Set what each node can use at most: the sum of its leaves."""
        if self.children:
            self.capacity = sum(
                child.fill(capacities, (*path, name)) for name, child in self.children.items()
            )
        else:
            self.capacity = capacities.get(path, 0.0)
        return self.capacity


def share_out(node: Node, budget: float, path: tuple[str, ...] = ()) -> dict[tuple[str, ...], float]:
    """The budget of every leaf; capacities must be set.

    Among siblings, those that can't use their share by weight get what they
    can use, and the others divide the rest by weight again. As a parent never
    gets more than its leaves can use, a shortage stays within a parent as long
    as a sibling has room.
    """
    if not node.children:
        return {path: min(budget, node.capacity)} if path else {}
    budget = min(budget, node.capacity)
    shares: dict[str, float] = {}
    open_names = sorted(name for name, child in node.children.items() if child.weight > 0)
    while open_names:
        weight = sum(node.children[n].weight for n in open_names)
        short = [n for n in open_names
                 if node.children[n].capacity <= budget * node.children[n].weight / weight]
        if not short:
            shares |= {n: budget * node.children[n].weight / weight for n in open_names}
            break
        for name in short:
            shares[name] = node.children[name].capacity
        budget -= sum(shares[n] for n in short)
        open_names = [n for n in open_names if n not in short]
    return {
        leaf: tokens
        for name, share in shares.items()
        for leaf, tokens in share_out(node.children[name], share, (*path, name)).items()
    }


def whole_budget(node: Node, max_epochs: int) -> float:
    """The least budget with which every leaf uses all its tokens; capacities must be set."""
    if not node.children:
        return node.capacity / max_epochs
    children = [child for child in node.children.values() if child.weight > 0]
    level = max((whole_budget(c, max_epochs) / c.weight for c in children), default=0.0)
    return sum(min(c.capacity, c.weight * level) for c in children)


def build_tree(leaves: list[tuple[str, ...]], weights: Mapping[tuple[str, ...], float]) -> Node:
    """A tree with all ``leaves``; nodes that ``weights`` doesn't name weigh 1."""
    root = Node()
    for leaf in leaves:
        node = root
        for depth, name in enumerate(leaf, 1):
            node = node.children.setdefault(name, Node(weights.get(leaf[:depth], 1.0)))
    return root


@dataclass
class Front:
    """What a leaf takes of the epoch after its whole ones."""

    budget: int
    epoch: int
    #: Tokens that can still be taken.
    room: int
    #: Stretches of the order, as the places before and after them, and the
    #: tokens of the longest document that is taken there.
    cuts: list[tuple[int, int | None, int]] = field(default_factory=list)
    done: bool = False


def _place(seed: int) -> Column:
    """A row's place in its leaf's order of an epoch, from 0."""
    return F.shiftrightunsigned(F.xxhash64("key", "epoch", F.lit(seed)), 1)


def _small_table(spark: SparkSession, rows: list[tuple], *names: str) -> DataFrame:
    """A table of ``leaf`` and whole numbers, made without a Python task."""
    schema = pa.schema([("leaf", pa.list_(pa.string())), *((name, pa.int64()) for name in names)])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)
    )


def fill_fronts(rows: DataFrame, fronts: Mapping[tuple[str, ...], Front], seed: int) -> None:
    """Cut from each leaf's order what its room holds.

    A stretch ends at the first document that overshoots the room. The next one
    starts behind it and passes over documents that are too long for what is
    left, so the stretches hold what one walk through the order would take.
    """
    spark = rows.sparkSession
    slot = F.shiftright("place", 63 - SLOT_BITS)
    while True:
        now = {n: f for n, f in fronts.items() if not f.done and f.room > SLACK / 10 * f.budget}
        if not now:
            return
        after = {name: f.cuts[-1][1] if f.cuts else -1 for name, f in now.items()}
        plan = _small_table(
            spark, [(list(name), f.epoch, after[name], f.room) for name, f in now.items()],
            "epoch", "after", "room",
        ).withColumn("epoch", F.col("epoch").cast("int"))
        fitting = (
            rows.select("leaf", "tokens", "key").join(F.broadcast(plan), "leaf")
            .withColumn("place", _place(seed))
            .where("place > after and tokens <= room")
            .select("leaf", "room", "tokens", "place", slot.alias("slot"))
        )
        # First the slot of the order in which the room runs out, from sums per
        # slot, then the place within it.
        upto = "sum(tokens) over (partition by leaf order by slot)"
        slots = (
            fitting.groupBy("leaf", "room", "slot").agg(F.sum("tokens").alias("tokens"))
            .withColumn("upto", F.expr(upto))
            .groupBy("leaf")
            .agg(
                F.expr("max(upto)").alias("total"),
                F.expr("min(slot) filter (where upto > room)").alias("slot"),
                F.expr("coalesce(max(upto) filter (where upto <= room), 0)").alias("before"),
            )
            .collect()
        )
        totals = {tuple(r.leaf): r.total for r in slots if r.slot is None}
        last = [(r.leaf, r.slot, r.before) for r in slots if r.slot is not None]
        ends = {}
        if last:
            last = _small_table(spark, last, "slot", "before")
            upto = "before + sum(tokens) over (partition by leaf order by place)"
            ends = {
                tuple(r.leaf): r
                for r in fitting.join(F.broadcast(last), ["leaf", "slot"])
                .withColumn("upto", F.expr(upto))
                .groupBy("leaf")
                .agg(
                    F.expr("min(place) filter (where upto > room)").alias("end"),
                    F.expr("coalesce(max(upto) filter (where upto <= room), min(before))").alias("used"),
                )
                .collect()
            }
        for name, front in now.items():
            end, used = (ends[name].end, ends[name].used) if name in ends else (None, totals.get(name, 0))
            front.cuts.append((after[name], end, front.room))
            front.room -= used
            front.done = end is None


def mix(
    docs: DataFrame,
    levels: list[Column],
    n_tokens: Column,
    weights: Mapping[tuple[str, ...], float],
    budget_share: float | None = None,
    max_epochs: int = 1,
    seed: int = 17,
) -> DataFrame:
    """The rows of ``docs`` to train on, once for each ``epoch`` they are in.

    ``levels`` are the columns of the tree from the outside in, such as domain,
    language and source; null is a value of its own. ``weights`` maps a path of
    their values to its weight among its siblings. The budget is
    ``budget_share`` of all tokens, or without it the least with which every
    leaf that has a weight is used whole. A leaf can use its own tokens up to
    ``max_epochs`` times. Every epoch puts the leaf's documents in an order of
    its own, drawn by ``seed``. A leaf takes whole epochs and then goes through
    the next one, taking each document that still fits its budget whole.

    Returns the columns of ``docs`` and ``epoch`` (from 0), which replaces a
    column of that name. Rows that are equal have one place in the order and
    are taken or left together. Documents without tokens come with those around
    them. The driver holds a few numbers per leaf and never documents.
    """
    spark = docs.sparkSession
    data = [c for c in docs.columns if c != "epoch"]
    leaf = F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels])
    key = F.xxhash64(*[F.col(f"row.`{c}`") for c in data])
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in data]).alias("row"),
        leaf.alias("leaf"),
        F.coalesce(n_tokens, F.lit(0)).cast("long").alias("tokens"),
    ).select("*", key.alias("key"))
    # Saved with the documents, as the choice among them needs their tokens again.
    path = run_folder(spark, "mixing")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)

    sizes = {tuple(r.leaf): r.n for r in rows.groupBy("leaf").agg(F.sum("tokens").alias("n")).collect()}
    tree = build_tree(list(sizes), weights)
    capacities = {name: n * max_epochs for name, n in sizes.items()}
    tree.fill(capacities)
    budget = whole_budget(tree, max_epochs) if budget_share is None else budget_share * sum(sizes.values())
    fronts: dict[tuple[str, ...], Front] = {}
    while True:
        for name, share in share_out(tree, budget).items():
            tokens = int(share * (1 + 1e-12))  # a whole number may come out a little short
            if name not in fronts or fronts[name].budget != tokens:
                epochs = min(tokens // sizes[name], max_epochs) if sizes[name] else 1
                room = tokens - epochs * sizes[name] if epochs < max_epochs else 0
                fronts[name] = Front(tokens, epochs, room)
        fill_fronts(rows, fronts, seed)
        # What documents are too long for goes to the siblings, from the leaves
        # that miss most: the others may still use it.
        missed = {name: f.room for name, f in fronts.items() if f.room > SLACK * f.budget}
        if not missed:
            break
        for name, room in missed.items():
            if 2 * room >= max(missed.values()):
                capacities[name] = fronts[name].budget - room
        tree.fill(capacities)

    plan = [
        (list(name), epoch, -1, None, None) for name, f in fronts.items() for epoch in range(f.epoch)
    ] + [(list(name), f.epoch, *cut) for name, f in fronts.items() for cut in f.cuts]
    plan = _small_table(spark, plan, "epoch", "after", "end", "longest").withColumn(
        "epoch", F.col("epoch").cast("int")
    )
    # The plan has a few rows per leaf, as many as the driver holds anyway, so the
    # large leaves stay where they are.
    return (
        rows.join(F.broadcast(plan), "leaf")
        .withColumn("place", _place(seed))
        .where("place > after and (end is null or place < end) and (longest is null or tokens <= longest)")
        .select("row.*", "epoch")
    )
