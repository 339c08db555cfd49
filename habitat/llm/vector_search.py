"""Exact search for the largest inner products: a kNN join over Voronoi cells.

Queries are grouped by their nearest pivot.  Each group is summed up by its
radius and by a score that every query in it is sure to reach; a vector is sent
only to the groups in which it could score that much, and each group's queries
are solved where its vectors meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitat.llm.arrow import map_rows

QUERIES_PER_CELL = 500  # aimed at; the number of cells decides how often a vector may be sent
MOST_CELLS = 256
SAMPLE = 2048  # vectors that give the sure scores
QUERY_BLOCK, DATA_BLOCK = 2_000, 20_000  # rows that meet in one task


def whole_vectors(table: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """Rows (id, v) with every component x as floor(scale * x).

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & sound).select(
        F.col(key).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are continued with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    n = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(n), width))
    out[np.arange(width) < n[:, None]] = lists.flatten().to_numpy()
    return out


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest finite scores; of equal ones, the first."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        places = np.append(above, np.flatnonzero(scores == least)[:k - len(above)])
    else:
        places = np.arange(len(scores))
    return places[np.isfinite(scores[places])]


def top_products(queries: DataFrame, data: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of every query with the rows of ``data``, its own id apart.

    Both tables have columns id and v (whole numbers as doubles; products are
    exact below 2**53).  Returns query_id, rank, vec_id and score; equal scores
    go to the smaller id, and a query with fewer partners gets fewer rows.
    """
    data, queries = data.checkpoint(), queries.checkpoint()
    n, width = data.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    cells = min(MOST_CELLS, 1 + queries.count() // QUERIES_PER_CELL)
    sample = data.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    known, known_ids = matrix(sample.column("v"), width), sample.column("id").to_numpy()
    pivots = known[:cells] if len(known) else np.zeros((1, width))

    def place(batch: pa.RecordBatch):
        q, ids = matrix(batch.column(1), width), batch.column(0).to_numpy()
        away = np.sqrt(np.maximum((q**2).sum(1)[:, None] - 2 * q @ pivots.T + (pivots**2).sum(1), 0))
        scores = np.where(ids[:, None] == known_ids, -np.inf, q @ known.T)
        sure = np.partition(scores, -k)[:, -k] if len(known) >= k else np.full(len(q), -np.inf)
        cell = away.argmin(1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(cell), pa.array(away[np.arange(len(q)), cell]), pa.array(sure)],
            ["id", "v", "cell", "away", "sure"])

    placed = map_rows(queries, place, "id long, v array<double>, cell long, away double, sure double").checkpoint()
    groups = placed.groupBy("cell").agg(F.max("away"), F.min("sure"), F.count("*")).collect()
    cell, radius, sure, size = (np.array([g[i] for g in groups]) for i in range(4))
    blocks = np.ceil(size / QUERY_BLOCK).astype(int) if len(groups) else size
    data_blocks = n // DATA_BLOCK + 1

    def send(batch: pa.RecordBatch):
        if not len(groups):
            return
        x = matrix(batch.column(1), width)
        most = x @ pivots[cell].T + radius * np.sqrt((x**2).sum(1))[:, None]
        row, group = np.nonzero(most * (1 + 1e-9 * np.sign(most)) + 1e-3 >= sure)
        copies = blocks[group]
        row, group = np.repeat(row, copies), np.repeat(group, copies)
        block = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
        for a in range(0, len(row), 20_000):
            part = slice(a, a + 20_000)
            moved = batch.take(pa.array(row[part]))
            yield pa.RecordBatch.from_arrays(
                [*moved.columns, pa.array(cell[group[part]]), pa.array(block[part])], ["id", "v", "cell", "block"])

    sent = map_rows(data, send, "id long, v array<double>, cell long, block long").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(data_blocks)))
    split = F.create_map(*(F.lit(int(x)) for pair in zip(cell, blocks) for x in pair)) if len(groups) else F.create_map()
    asked = placed.withColumn("block", F.pmod(F.xxhash64("id"), split[F.col("cell")].cast("long")) if len(groups) else F.lit(0)
                              ).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(data_blocks - 1).cast("long"))))

    def solve(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, v = table.column("id").to_numpy(), matrix(table.column("v"), width)
        order = np.argsort(ids[~asks], kind="stable")
        x, x_ids = v[~asks][order], ids[~asks][order]
        rows: list[np.ndarray] = [np.zeros((3, 0), np.int64)]
        q, q_ids = v[asks], ids[asks]
        for a in range(0, len(q), 100):
            for own, scores in zip(q_ids[a:a + 100], q[a:a + 100] @ x.T):
                scores[x_ids == own] = -np.inf
                at = best(scores, k)
                rows.append(np.stack([np.full(len(at), own), x_ids[at], scores[at].astype(np.int64)]))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], np.concatenate(rows, axis=1))))

    columns = ["id", "v", "cell", "block", "part"]
    found = (
        asked.select(*columns, F.lit(True).alias("asks")).union(sent.select(*columns, F.lit(False)))
        .groupBy("cell", "block", "part").applyInArrow(solve, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
