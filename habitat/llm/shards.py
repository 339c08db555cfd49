"""Dealing documents to shards: a consistent-hash ring with bounded loads.

Every shard stands on the ring at many points.  A key belongs to the first
point clockwise of its own hash; once that shard is full, it goes on clockwise
to the next shard with room.  The shards' capacities add up to the number of
rows, so their row counts differ by one at most, and a change of the rows or of
the number of shards moves only the rows near the borders and those that
overflow.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The ring is cut into this many cells.  Placement is planned from the number of
# rows in each cell, the only thing that reaches the driver.
CELL_BITS = 14
POINTS_PER_SHARD = 128


def ring_points(n_shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order."""
    def cell(shard: int, k: int) -> int:
        digest = hashlib.sha256(f"{shard}/{k}".encode()).digest()
        return int.from_bytes(digest[:8], "big") >> (64 - CELL_BITS)

    return sorted((cell(s, k), s) for s in range(n_shards) for k in range(points))


def plan(counts: dict[int, int], n_shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (cell, from, to, shard, slot of the first).

    ``counts`` maps a cell to its number of rows; rows of a cell are told apart
    by their place in it, ``from`` included and ``to`` excluded.
    """
    total = sum(counts.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used = [0] * n_shards
    nodes = ring_points(n_shards, points)
    where = [cell for cell, _ in nodes]
    moves, overflow = [], []

    def put(cell: int, start: int, end: int, shard: int) -> int:
        took = min(end - start, room[shard])
        if took:
            moves.append((cell, start, start + took, shard, used[shard]))
            room[shard] -= took
            used[shard] += took
        return start + took

    for cell in sorted(counts):
        home = bisect.bisect_left(where, cell) % len(nodes)
        start = put(cell, 0, counts[cell], nodes[home][1])
        if start < counts[cell]:
            overflow.append((cell, start, home))
    for cell, start, node in overflow:
        while start < counts[cell]:
            node = (node + 1) % len(nodes)
            start = put(cell, start, counts[cell], nodes[node][1])
    return moves


def assign_shards(docs: DataFrame, n_shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, size, text_crc32, shard and slot in the shard.

    Sizes are UTF-8 bytes plus one; a null text has none.  Null keys share one
    place on the ring, from which they overflow like any others; equal rows get
    slots of their own.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.xxhash64(F.col(key)).alias("_point"),
    ).withColumn("_cell", F.shiftrightunsigned("_point", 64 - CELL_BITS))
    counted = docs.groupBy(
        F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - CELL_BITS).alias("cell")).count()
    moves = plan({r["cell"]: r["count"] for r in counted.collect()}, n_shards)
    placed = spark.createDataFrame(moves, "_cell long, _from long, _to long, shard int, _slot long")
    order = Window.partitionBy("_cell").orderBy("_point", key, "text_crc32", "size")
    return (
        rows.withColumn("_at", F.row_number().over(order).cast("long") - 1)
        .join(F.broadcast(placed), "_cell")
        .where((F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_to")))
        .select(key, "size", "text_crc32", "shard", (F.col("_slot") + F.col("_at") - F.col("_from")).alias("slot"))
    )
