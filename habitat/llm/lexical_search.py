"""Exact ranked search for many queries at once over a K2-treap.

The documents of a block and the terms that the queries ask for span a grid,
whose cells hold what a term adds to a document's score.  A quadtree over the
grid keeps only squares with entries, each with the largest cell in it.  A query
follows the paths of its terms down the tree side by side: a range of documents
can score no more than the sum of its terms' largest cells there, and ranges are
opened by falling bound until none can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitat.llm.arrow import slices
from habitat.llm.terms import term_bytes

QUERY_BYTES = 4_000_000  # of query texts that are searched for at a time, about
OPENED = 40_000  # term paths followed in one step
WAITING = 4_000_000  # term paths kept for later, from which on the search goes deep first
LENGTH_SHARE = 90  # percent of a document's length that counts
LAST = np.iinfo(np.int64).max
BELOW = np.array([[bin(mask & (1 << q) - 1).count("1") for q in range(4)] for mask in range(16)])


class Treap:
    """A quadtree over (term, document) cells with the largest value of every square.

    ``peak`` has the value of each node, level by level from the cells up to the
    root, ``mask`` which of its quarters exist and ``first`` where these begin.
    Node -1 stands for all squares without entries.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, values: np.ndarray):
        self.depth = max(int(max(terms.max(), docs.max())).bit_length(), 1)
        code = np.zeros(len(terms), np.int64)
        for k in range(self.depth):  # quarters of a square: bit 1 of the term, bit 0 of the document
            code |= (terms >> k & 1) << 2 * k + 1 | (docs >> k & 1) << 2 * k
        order = np.argsort(code)
        code, peak = code[order], values[order]
        peaks, masks, firsts, base = [peak], [np.zeros(len(code), np.uint8)], [np.zeros(len(code), np.int64)], 0
        for _ in range(self.depth):
            first = np.flatnonzero(np.append(True, code[1:] >> 2 != code[:-1] >> 2))
            masks.append(np.bitwise_or.reduceat(np.uint8(1) << (code & 3).astype(np.uint8), first))
            firsts.append(first + base)
            base += len(code)
            code, peak = code[first] >> 2, np.maximum.reduceat(peak, first)
            peaks.append(peak)
        self.peak, self.mask, self.first = (np.append(np.concatenate(x), x[0].dtype.type(0)) for x in (peaks, masks, firsts))
        self.root = len(self.peak) - 2

    def halves(self, nodes: np.ndarray, term_bits: np.ndarray) -> np.ndarray:
        """The nodes that the terms' paths reach in the left and right half of each range of documents."""
        quarter = 2 * term_bits[:, None, :] + np.arange(2)[None, :, None]
        mask = self.mask[nodes][:, None, :]
        return np.where(mask >> quarter & 1, self.first[nodes][:, None, :] + BELOW[mask, quarter], -1)

    def best(self, terms: np.ndarray, ids: np.ndarray, k: int, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Merge the ``k`` best documents for ``terms`` into ``found``, as (-score, id) in order.

        ``ids`` has the documents' ids in rising order, so a range's first id is its smallest.
        """
        nodes = np.full((1, len(terms)), self.root)
        level, start = np.array([self.depth]), np.zeros(1, np.int64)
        bound = self.peak[nodes].sum(axis=1)
        while len(bound):
            if len(found) == k:
                least, last = -found[-1][0], found[-1][1]
                live = (bound > least) | ((bound == least) & (ids[start] < last))
                bound, nodes, level, start = bound[live], nodes[live], level[live], start[live]
            some = max(OPENED // len(terms), 1)
            urgent = -bound if nodes.size < WAITING else level
            now = np.argpartition(urgent, some)[:some] if len(bound) > some else np.arange(len(bound))
            down = level[now] - 1
            after = self.halves(nodes[now], terms[None, :] >> down[:, None] & 1).reshape(-1, len(terms))
            begin = (start[now, None] + np.stack([np.zeros(len(now), np.int64), 1 << down], 1)).ravel()
            sums, down = self.peak[after].sum(axis=1), np.repeat(down, 2)
            cells = (down == 0) & (sums > 0)
            found = sorted([*found, *zip((-sums[cells]).tolist(), ids[begin[cells]].tolist())])[:k]
            more = (down > 0) & (sums > 0)
            rest = np.ones(len(bound), bool)
            rest[now] = False
            bound, nodes = np.append(bound[rest], sums[more]), np.concatenate([nodes[rest], after[more]])
            level, start = np.append(level[rest], down[more]), np.append(start[rest], begin[more])
        return found


def count_terms(docs: DataFrame, wanted: list[bytes], key: str, text: str) -> DataFrame:
    """Per document with a term: key, number of terms ``n``, and places in ``wanted`` with their counts."""
    place = {t: i for i, t in enumerate(wanted)}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for id_, body in zip(*(c.to_pylist() for c in part.columns)):
                    if words := term_bytes(body).split():
                        held = Counter(map(place.get, words))
                        held.pop(None, None)
                        rows.append((id_, len(words), list(held), list(held.values())))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, kinds)], names)

    names = ["key", "n", "terms", "counts"]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        work, "key long, n long, terms array<int>, counts array<int>")


def search_blocks(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int,
                  k: int) -> DataFrame:
    """The ``k`` best documents of every task for each query: (query, key, score)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            ids = batch.column(0).fill_null(LAST).to_numpy()
            order = np.argsort(ids, kind="stable")
            column = np.empty(len(order), np.int64)
            column[order] = np.arange(len(order))
            held = batch.column(2)
            terms, counts = held.flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
            if not len(terms):
                continue
            size = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_terms
                             for n in batch.column(1).to_pylist()], np.int64)
            row = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
            values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * size[row]))
            treap, there = Treap(terms.astype(np.int64), column[row], values), np.bincount(terms, minlength=len(weights)) > 0
            ids = np.append(ids[order], np.full((1 << treap.depth) - len(ids), LAST))
            for q, own in enumerate(queries):
                if len(own := own[there[own]]):
                    found[q] = treap.best(own, ids, k, found[q])
        rows = [(q, id_ if id_ != LAST else None, -score) for q, best in enumerate(found) for score, id_ in best]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                         ["query", "key", "score"])

    return counted.mapInArrow(work, "query long, key long, score long")


def _search(docs: DataFrame, items: list[Row], k: int, key: str, text: str) -> DataFrame:
    asked = [sorted(set(term_bytes(body).split())) for _, body in items]
    wanted = sorted({t for terms in asked for t in terms})
    place = {t: i for i, t in enumerate(wanted)}
    counted = count_terms(docs, wanted, key, text).checkpoint()
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(wanted))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding], np.int64)
    found = search_blocks(counted, [np.array([place[t] for t in terms], np.int64) for terms in asked], weights,
                          n_docs, n_terms, k)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("key").asc_nulls_last())
    ids = docs.sparkSession.createDataFrame([(q, item) for q, (item, _) in enumerate(items)], "query long, item long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(
        F.broadcast(ids), "query").select("item", "rank", "key", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents for every item: item key, rank from 1, document key and score.

    A document's score adds up, over the distinct terms of the item, the term's
    rarity times a share that rises with its count in the document and falls with
    the document's length.  Only scores above 0 count; equal ones are ranked by
    key, which must be a whole number, a null one last.  Null texts have no terms.
    Rows that share a key are ranked each by itself, among documents and items.

    Items are searched for in groups of a few megabytes of text, so the terms
    sent to all tasks are limited, and every group reads all documents.
    """
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    groups = size // QUERY_BYTES + 1
    out = None
    for group in range(groups):
        own = items.select(F.col(item_key).cast("long"), item_text).where(
            F.pmod(F.xxhash64(item_key, item_text), F.lit(groups)) == group).collect()
        found = _search(docs, own, k, key, text)
        out = found if out is None else out.union(found)
    return out.toDF(item_key, "rank", key, "score")
