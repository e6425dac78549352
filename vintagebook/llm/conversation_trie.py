"""Conversations that begin alike, as a tree of shared beginnings.

Every distinct sequence of a conversation's first turns is a node. A model that
has read a node once can go on to all conversations below it, so the tree tells
how much reading they share.

A beginning is known by 128 bits, made from its turns and their places. Spark
counts conversations for each beginning; whole conversations are then dealt to
shards of bounded size. In a shard, a minimal perfect hash gives each of its
nodes a slot in flat arrays, through which the counts of subtrees add up from the
deepest nodes to the root. Shards share the nodes close to the root; each
node's own counts enter in one shard only, so the sums of all shards add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagebook.llm.common import checkpointed, python_ready

SHARD_TURNS = 50_000
CHUNK_BITS = 12  # 4096 ids to a chunk
DIGEST = ("high", "low")
PARENT = ("parent_high", "parent_low")


class SlotTable:
    """A minimal perfect hash: each of n distinct keys has its own slot below n.

    Keys are dealt to twice as many places as there are keys. Those alone in
    their place take the next free slots; the others go on to another, smaller
    round. Slots hold their keys, so that an unknown key is never mistaken for
    a known one.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.rounds: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = np.arange(len(high)), 0
        while len(left):
            place = self._places(high[left], low[left], len(self.rounds), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.rounds.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left = left[~alone[place]]
            if len(self.rounds) > 64:
                raise ValueError("keys must be distinct")
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        slots = self._slots(high, low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, turn: int, size: int) -> np.ndarray:
        """Places below ``size``, other ones in every round."""
        x = high.view(np.uint64) * np.uint64(2 * turn + 1) ^ low.view(np.uint64)
        x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        return (x ^ x >> np.uint64(29)) % np.uint64(size)

    def _slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots, left = np.zeros(len(high), np.int64), np.arange(len(high))
        for turn, (alone, rank) in enumerate(self.rounds):
            place = self._places(high[left], low[left], turn, len(alone))
            hit = alone[place]
            slots[left[hit]] = rank[place[hit]]
            left = left[~hit]
        return slots

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each key; an error if the table lacks one."""
        slots = self._slots(high, low)
        if len(high) and not (len(self.high) and np.array_equal(self.high[slots], high) and np.array_equal(self.low[slots], low)):
            raise KeyError("a key has no slot")
        return slots


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, bytes, ends`` and the digests of each conversation's
    beginnings and their parents, the empty beginning first.

    A digest is the exclusive or of hashes of all turns with their places, so a
    running aggregate gives it and taking back the last turn gives its parent's.
    """
    told = (turns.where("conv_id is not null")
            .select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
            .withColumn("depth", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))))
    hashed = told.select("conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"),
                         *(F.xxhash64(F.lit(c), "depth", "role", "text").alias(c) for c in PARENT))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    so_far = hashed.select(
        "conv_id", "depth", "bytes", F.lead("depth").over(by_depth).isNull().alias("ends"),
        *(F.bit_xor(p).over(by_depth).alias(d) for p, d in zip(PARENT, DIGEST)), *PARENT)
    paths = so_far.withColumns({p: F.col(d).bitwiseXOR(F.col(p)) for p, d in zip(PARENT, DIGEST)})
    roots = (turns.select("conv_id", F.lit(True).alias("told")).unionByName(conversations.select("conv_id", F.lit(False).alias("told")))
             .where("conv_id is not null").groupBy("conv_id").agg((~F.bool_or("told")).alias("ends")))
    zero = F.lit(0).cast("long")
    return paths.unionByName(roots.select("conv_id", F.lit(0).alias("depth"), zero.alias("bytes"), "ends",
                                          *(zero.alias(c) for c in (*DIGEST, *PARENT))))


def _add_up(table: pa.Table) -> pa.Table:
    """A shard's part in the sums of each of its nodes' subtrees."""
    column = {c: table[c].to_numpy() for c in table.column_names if c != "shard"}
    nodes = SlotTable(column["high"], column["low"])
    slot = nodes.slots(column["high"], column["low"])
    flat = {c: np.empty_like(values) for c, values in column.items()}
    for c, values in column.items():
        flat[c][slot] = values
    below = np.flatnonzero(flat["depth"] > 0)
    parent = np.zeros(len(slot), np.int64)
    parent[below] = nodes.slots(flat["parent_high"][below], flat["parent_low"][below])
    children = np.bincount(parent[below], flat["own"][below], len(slot)).astype(np.int64)
    leaves = flat["own"] * flat["childless"]
    saved = flat["own"] * (flat["n_convs"] - 1) * flat["bytes"]
    by_depth = below[np.argsort(-flat["depth"][below], kind="stable")]
    for level in np.split(by_depth, np.flatnonzero(np.diff(flat["depth"][by_depth])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    parent_conv = pa.array(flat["conv_id"][parent], pa.int64(), mask=flat["depth"] == 0)
    return pa.table({**{c: flat[c] for c in (*DIGEST, "conv_id", "depth", "n_convs")}, "parent_conv_id": parent_conv,
                     "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


SUMS = ("high long, low long, conv_id long, depth long, n_convs long, parent_conv_id long, "
        "n_children long, n_leaves long, saved_tokens long")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over each node's chunks, which come in order, one after another."""
    key, digest = None, None
    for batch in batches:
        done = []
        for *now, ids in zip(*(batch.column(c).to_pylist() for c in (*DIGEST, "ids"))):
            if now != key:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = now, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _listed(done)
    if key:
        yield _listed([(*key, digest.hexdigest())])


def _listed(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    high, low, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(digest, pa.string())],
                                      names=[*DIGEST, "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    """For each node that conversations end at: the digest of their ids.

    Ids are joined in chunks of bounded size first, so that a conversation with
    very many copies is a short list of chunks to the task that hashes it.
    """
    chunks = (paths.where("ends").groupBy(*DIGEST, F.shiftright("conv_id", CHUNK_BITS).alias("chunk"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (python_ready(chunks).repartition(*DIGEST).sortWithinPartitions(*DIGEST, "chunk").select(*DIGEST, "ids")
            .mapInArrow(_hash_lists, "high long, low long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns``
    (``conv_id, turn, role, text``).

    ``conversations`` (``conv_id``) may add some without turns. Returns
    ``conv_id`` (the smallest that begins so) and ``depth``, which name the node,
    ``parent_conv_id``, ``n_convs`` that begin so, ``n_children``, ``n_leaves``
    of its subtree, ``saved_tokens``, and ``ends_sha256`` over the ids of
    conversations that end there. ``saved_tokens`` sums, over the subtree, the
    bytes of each node's last text that needn't be read again.

    Turns are in order of ``turn``, a null first; ties go by role, then text. A
    null role or text reads as empty. Repeated rows are turns of their own. Rows
    without ``conv_id`` belong to no conversation. An empty table has no nodes.
    A conversation's turns, without their texts, must fit in a task.
    """
    if conversations is None:
        conversations = turns.select("conv_id")
    paths = checkpointed(_paths(turns, conversations))
    shards = -(-paths.count() // shard_turns) or 1
    # A node has a row for each shard that knows it, however many conversations begin so.
    known = paths.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"), *DIGEST).agg(
        *(F.min(c).alias(c) for c in ("depth", "bytes", *PARENT, "conv_id")),
        F.count(F.lit(1)).alias("convs"), F.count_if("ends").alias("ended"))
    node = Window.partitionBy(*DIGEST)
    first = F.min("conv_id").over(node)
    counted = known.select(
        "shard", *DIGEST, *PARENT, F.col("depth").cast("long"), "bytes", first.alias("conv_id"),
        F.sum("convs").over(node).alias("n_convs"), (F.col("conv_id") == first).cast("long").alias("own"),
        (F.sum("convs").over(node) == F.sum("ended").over(node)).cast("long").alias("childless"))
    sums = python_ready(counted).groupBy("shard").applyInArrow(_add_up, SUMS)
    nodes = sums.groupBy(*DIGEST).agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    return nodes.join(_ends(paths), list(DIGEST), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
