"""The trie of conversation beginnings, with what sharing each beginning saves.

A node is a sequence of turns with which at least one conversation starts. 128-bit digests stand for
nodes. Each node is owned by the smallest conversation that passes through it. Conversations are dealt
out to shards at random, so one very common first turn is no more work for any of them. A shard gives its
nodes slots by a minimal perfect hash, puts the owned nodes' counts into flat arrays and adds them up
from the deepest nodes to the root. The shards' sums for the nodes they share are then added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.shipping import ship_code
from strata.llm.words import mix
from strata.session import workspace

WORD = r"[^\x20\x09-\x0D]+"
NODE, PARENT = ["node_1", "node_2"], ["parent_1", "parent_2"]
#: Rows of a shard, or one conversation if that has more.
SHARD_ROWS = 500_000


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = f"{workspace(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The nodes that each conversation passes: `conv`, `depth`, the node and its parent as two numbers each, `n_words` of its last text, and whether the conversation ends there.

    Turns follow their number, a missing one first; of equal numbers the role and then a hash decide, and
    repeated rows are repeated turns. A NULL role or text is an empty one. Rows without a conversation are left out.
    `conversations` may name further conversations, which have no turns. An empty table gives no rows.
    """
    column = lambda name: F.col(f"`{name}`")
    role, text = (F.coalesce(column(c).cast("string"), F.lit("")) for c in (role, text))
    rows = turns.where(column(conv).isNotNull()).select(
        column(conv).alias("conv"), column(turn).alias("turn"), role.alias("role"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.xxhash64(role, text).alias("turn_1"), F.xxhash64(text, role, F.lit(1)).alias("turn_2"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "turn_1", "turn_2")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long")).withColumn("is_end", F.lead("conv").over(order).isNull())
    for k, name in enumerate(NODE, 1):   # a node's digest takes in each turn at its depth
        rows = rows.withColumn(f"turn_{k}", F.xxhash64("depth", f"turn_{k}")).withColumn(name, F.bit_xor(f"turn_{k}").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.select("conv", "depth", *NODE, *[F.col(n).bitwiseXOR(F.col(f"turn_{k}")).alias(p) for k, (n, p) in enumerate(zip(NODE, PARENT), 1)], "n_words", "is_end")
    ids = turns.select(column(conv).alias("conv"), F.lit(False).alias("is_end"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(column(conv).alias("conv"), F.lit(True).alias("is_end")))
    none = F.lit(0).cast("long")
    roots = ids.where("conv is not null").groupBy("conv").agg(F.min("is_end").alias("is_end")).select(
        "conv", none.alias("depth"), *[none.alias(c) for c in NODE + PARENT], none.alias("n_words"), "is_end")
    return _written(rows.unionByName(roots), "conversation_paths")


class NodeSlots:
    """A minimal perfect hash: n distinct nodes get the slots 0 to n - 1, found without a search.

    Nodes that fall on one place in a level's table go on to the next level. Each slot keeps its
    node, so a node that isn't in the table is told apart.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        taken = 0
        while len(high):
            at = self._places(high, low, len(self.levels), 2 * len(high) + 1)
            alone = np.bincount(at, minlength=2 * len(high) + 1)[at] == 1
            slots = np.full(2 * len(high) + 1, -1)
            slots[at[alone]] = own = taken + np.arange(alone.sum())
            self.high[own], self.low[own] = high[alone], low[alone]
            self.levels.append(slots)
            taken, high, low = taken + len(own), high[~alone], low[~alone]

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(mix(high + np.uint64(level)) + low) % np.uint64(size)).astype(np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each node, or -1."""
        slot = np.full(len(high), -1)
        for level, slots in enumerate(self.levels):
            open_ = np.flatnonzero(slot < 0)
            slot[open_] = slots[self._places(high[open_], low[open_], level, len(slots))]
        return np.where((slot >= 0) & (self.high[slot] == high) & (self.low[slot] == low), slot, -1) if len(self.high) else slot


def _sum_shard(rows: pa.Table) -> pa.Table:
    """For each node on the way to a node owned here: the counts of owned nodes below it, and its own data if it is owned here."""
    number = lambda name: rows[name].to_numpy()
    conversation = np.cumsum(number("depth") == 0) - 1
    owns = np.bincount(conversation, weights=number("is_owner")) > 0
    rows = rows.filter(pa.array(owns[conversation]))
    depth, owned = number("depth"), number("is_owner").astype(bool)
    (high, low), above = ([number(c).view(np.uint64) for c in names] for names in (NODE, PARENT))
    order = np.lexsort((low, high))
    new = np.append(True, (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])) if len(order) else np.zeros(0, bool)
    table = NodeSlots(high[order][new], low[order][new])
    slot, parent = table.find(high, low), table.find(*above)

    n = int(new.sum())
    place, owner, parents, depths = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
    place[slot] = np.arange(len(slot))   # any row of the node
    owner[slot[owned]] = np.flatnonzero(owned)
    parents[slot], depths[slot] = parent, depth
    sums = np.zeros((n, 3), np.int64)    # children, leaves, saved words
    own = owner >= 0
    at = owner[own]
    sums[own, 1] = number("n_convs")[at] == number("n_ends")[at]
    sums[own, 2] = (number("n_convs")[at] - 1) * number("n_words")[at]
    np.add.at(sums[:, 0], parents[own & (depths > 0)], 1)
    by_depth = np.argsort(depths, kind="stable")
    cuts = np.flatnonzero(np.diff(depths[by_depth])) + 1
    for same_depth in np.split(by_depth, cuts)[:0:-1]:
        np.add.at(sums[:, 1:], parents[same_depth], sums[same_depth, 1:])

    described = rows.take(pa.array(place))
    only_own = lambda values: pa.compute.if_else(pa.array(own), values, pa.scalar(None, values.type))
    up = pa.array(np.where(depths > 0, parents, 0))
    owner_of = described["owner"].combine_chunks()
    data = {"conv_id": only_own(owner_of), "depth": only_own(described["depth"].combine_chunks()),
            "parent_conv_id": pa.compute.if_else(pa.array(own & (depths > 0)), owner_of.take(up), pa.scalar(None, owner_of.type)),
            "n_convs": only_own(described["n_convs"].combine_chunks())}
    return pa.table({**{c: described[c] for c in NODE}, **data, **{c: pa.array(sums[:, k]) for k, c in enumerate(("n_children", "n_leaves", "saved_tokens"))}})


def _shards(batches: Iterator[pa.RecordBatch], shard_rows: int) -> Iterator[pa.RecordBatch]:
    """Sum up rows sorted by conversation and depth, so many whole conversations at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        roots = np.flatnonzero(batch.column("depth").to_numpy() == 0)
        if len(roots) and sum(map(len, held)) + roots[-1] >= shard_rows:
            yield from _sum_shard(pa.Table.from_batches([*held, batch.slice(0, int(roots[-1]))])).to_batches()
            held, batch = [], batch.slice(int(roots[-1]))
        held.append(batch)
    if held:
        yield from _sum_shard(pa.Table.from_batches(held)).to_batches()


def prefix_nodes(paths: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per node of the trie over `conversation_paths`.

    `conv_id` is the smallest conversation that passes the node, `parent_conv_id` that of its parent (NULL
    for the root), `n_convs` how many pass it, `n_children` its children, `n_leaves` the childless nodes from here
    down, and `saved_tokens` how many words from here down needn't be read again if each node is read once.
    """
    ship_code(paths.sparkSession)
    nodes = _written(paths.groupBy(*NODE).agg(F.min("conv").alias("owner"), F.count("*").alias("n_convs"), F.count_if("is_end").alias("n_ends")), "conversation_nodes")
    placed = paths.join(nodes, NODE).withColumn("is_owner", (F.col("conv") == F.col("owner")).cast("int"))
    kind = paths.schema["conv"].dataType
    schema = StructType([paths.schema[c] for c in NODE]).add("conv_id", kind).add("depth", "long").add("parent_conv_id", kind)
    for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
        schema = schema.add(c, "long")
    sums = placed.repartition("conv").sortWithinPartitions("conv", "depth").drop("conv").mapInArrow(partial(_shards, shard_rows=shard_rows), schema)
    return sums.groupBy(*NODE).agg(*[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
                                   *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])], [*NODE, "ends_sha256"])
    for batch in batches:
        high, low, ids = (c.to_pylist() for c in batch.columns)
        starts = [i for i in range(len(ids)) if (high[i], low[i]) != ((high[i - 1], low[i - 1]) if i else node)]
        if digest and (starts or [len(ids)])[0] > 0:
            digest.update(("," + ",".join(ids[:(starts or [len(ids)])[0]])).encode())
        for a, b in zip(starts, [*starts[1:], len(ids)]):
            if digest:
                yield row()
            node, digest = (high[a], low[a]), hashlib.sha256(",".join(ids[a:b]).encode())
    if digest:
        yield row()


def ending_digests(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    It tells whether two builds have the same conversations there. Ids pass by one after another, so a node where very many end takes no memory.
    """
    ends = paths.where("is_end").repartition(*NODE).sortWithinPartitions(*NODE, "conv")
    return ends.select(*NODE, F.col("conv").cast("string")).mapInArrow(_digests, StructType([paths.schema[c] for c in NODE]).add("ends_sha256", "string"))
