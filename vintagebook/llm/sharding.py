"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns several points (virtual nodes) on a ring of hash values. A
document belongs to the first point clockwise of its own hash; where that
shard is full, it continues clockwise to the next shard with room. Capacities
add up to the number of documents, so counts differ by at most one, while a
change in the number of shards moves few documents between the old ones.

The ring is cut into a fixed number of equal cells. Spark counts documents per
cell; from those counts alone (at most ``CELLS`` rows, whatever the corpus) the
driver works out which stretch of each cell goes to which shard. Ranks inside a
cell then place each document, so no shard is ever gathered in one task. Nor is a
cell: its rows are dealt to parts, and ranks of a part go on from the part before.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagebook.llm.common import checkpointed

CELL_BITS = 16
CELLS = 1 << CELL_BITS
VIRTUAL_NODES = 128
PARTS = 32  # of a cell, for ranking

STRETCHES = "cell int, first_rank long, end_rank long, shard int, first_slot long"


def ring_points(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, in ring order."""
    def position(shard: int, node: int) -> int:
        digest = hashlib.sha256(f"shard {shard} node {node}".encode()).digest()
        return int.from_bytes(digest[:8], "big")
    return sorted((position(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def clockwise_orders(points: list[tuple[int, int]]) -> list[list[int]]:
    """For each point, the shards in the order a key meets them from there."""
    orders: list[list[int]] = [[]] * len(points)
    order: list[int] = []
    for i in range(2 * len(points) - 1, -1, -1):
        shard = points[i % len(points)][1]
        order = [shard, *(s for s in order if s != shard)]
        orders[i % len(points)] = order
    return orders


def place(counts: Iterable[tuple[int, int]], shards: int,
          virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Deal the documents of each cell to shards, given ``(cell, documents)``.

    Returns ``STRETCHES`` rows: ranks ``first_rank`` to ``end_rank`` (exclusive)
    of a cell go to ``shard``, in slots from ``first_slot``. First every cell
    fills its own shard; what is left over then moves on clockwise.
    """
    counts = sorted(counts)
    total = sum(n for _, n in counts)
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    points = ring_points(shards, virtual_nodes)
    positions, orders = [p for p, _ in points], clockwise_orders(points)
    used = [0] * shards
    placed, left_over = [], []

    def put(cell: int, rank: int, n: int, shard: int) -> int:
        n = min(n, capacity[shard] - used[shard])
        if n:
            placed.append((cell, rank, rank + n, shard, used[shard]))
            used[shard] += n
        return n

    for cell, n in counts:
        order = orders[bisect_left(positions, cell << (64 - CELL_BITS)) % len(points)]
        done = put(cell, 0, n, order[0])
        if done < n:
            left_over.append((cell, done, n, order))
    for cell, rank, n, order in left_over:
        for shard in order[1:]:
            rank += put(cell, rank, n - rank, shard)
            if rank == n:
                break
    return placed


def ranks_in_cells(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` in their cell, from 0: part by part, and in a
    part in order of the ring."""
    in_part = Window.partitionBy("cell", "part").orderBy("ring", "doc_id", "text_crc32", "size")
    sizes = rows.groupBy("cell", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("cell", "part", (F.sum("n").over(Window.partitionBy("cell").orderBy("part")) - F.col("n")).alias("before"))
    return (rows.withColumn("rank", F.row_number().over(in_part) - F.lit(1)).join(before, ["cell", "part"])
            .withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before"))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Give every row of ``docs`` a shard and a place in it.

    Returns ``doc_id, size, text_crc32, shard, slot``: ``size`` is the UTF-8
    length of the text plus 8, ``slot`` counts from 0 in each shard without
    gaps. Shard sizes in rows differ by at most one.

    A null text counts as empty. Rows without an id are spread by their text.
    Rows that repeat an id each get their own slot, however many they are. An
    empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    doc_id = docs[id_col]
    ring = F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id))
    cell = F.shiftrightunsigned(ring, 64 - CELL_BITS).cast("int")
    # Stored once: the parts depend on the order in which rows are read.
    rows = checkpointed(docs.select(
        doc_id.alias("doc_id"), ring.alias("ring"), cell.alias("cell"),
        F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int").alias("part"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")))
    counts = rows.groupBy("cell").count().collect()  # at most CELLS rows
    stretches = docs.sparkSession.createDataFrame(
        place([(r["cell"], r["count"]) for r in counts], shards, virtual_nodes), STRETCHES)
    ranked = ranks_in_cells(rows)
    to = F.broadcast(stretches.withColumnRenamed("cell", "its_cell"))  # bounded by CELLS and shards
    return (ranked.join(to, (F.col("cell") == F.col("its_cell"))
                        & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot")))
