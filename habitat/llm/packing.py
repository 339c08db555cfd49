"""Packing documents into token windows by Karmarkar-Karp multiway differencing.

Documents are cut at the window size; full windows stand alone.  What remains
of them is dealt, block by block, to windows of near-equal length: every piece
starts as a partition of its own, and the two partitions with the largest
differences between their windows are merged, fullest onto emptiest, until one
is left.  If a window exceeds the capacity, the block gets one window more.
"""

from __future__ import annotations

import heapq
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from habitat.llm.arrow import slices
from habitat.llm.bpe import LibraryVocabulary, read_vocabulary, vocabulary

CAPACITY = 1024
BLOCK_WINDOWS = 32  # windows that are balanced together
SPARE = 8  # tokens left free per window, so that near-equal windows fit
LONGEST = 512  # of the pieces that are balanced; smaller ones balance better


def balance(sizes: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Deal items to as few near-equal windows as differencing can fit them in."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = difference(sizes, windows)
        if max((sum(sizes[i] for i in w) for w in dealt), default=0) <= capacity:
            return [w for w in dealt if w]
        windows += 1


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Multiway differencing of item sizes into a fixed number of windows."""
    # A partition: (minus its largest difference, tie-break, sums from the fullest, items alike)
    heap = [(-s, i, [s] + [0] * (windows - 1), [[i]] + [[] for _ in range(windows - 1)])
            for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    ties = itertools.count(len(sizes))
    while len(heap) > 1:
        _, _, sums_a, items_a = heapq.heappop(heap)
        _, _, sums_b, items_b = heapq.heappop(heap)
        merged = sorted(((a + b, k) for k, (a, b) in enumerate(zip(sums_a, reversed(sums_b)))), reverse=True)
        items = [items_a[k] + items_b[-1 - k] for _, k in merged]
        sums = [s for s, _ in merged]
        heapq.heappush(heap, (sums[-1] - sums[0], next(ties), sums, items))
    return heap[0][3] if heap else []


class Packer:
    """Collects the pieces of one task and gives out finished windows."""

    def __init__(self, first_window: int, capacity: int):
        self.next_window, self.capacity = first_window, capacity
        self.waiting: list[tuple] = []  # (key, start, ids, document's tokens)
        self.tokens = 0

    def place(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, total in pieces:
            yield key, start, len(ids), zlib.crc32(ids), total, self.next_window, offset
            offset += len(ids)
        self.next_window += 1

    def add(self, key: object, ids: np.ndarray) -> Iterator[tuple]:
        total, start = len(ids), 0
        while total - start >= self.capacity:
            yield from self.place([(key, start, ids[start:start + self.capacity], total)])
            start += self.capacity
        full = BLOCK_WINDOWS * (self.capacity - min(SPARE, self.capacity // 64))
        while start < total:
            size = min(total - start, LONGEST, full - self.tokens)
            self.waiting.append((key, start, ids[start:start + size], total))
            self.tokens += size
            start += size
            if self.tokens == full:
                yield from self.finish()

    def finish(self) -> Iterator[tuple]:
        waiting, self.waiting, self.tokens = self.waiting, [], 0
        for window in balance([len(p[2]) for p in waiting], self.capacity):
            yield from self.place([waiting[i] for i in sorted(window)])


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = CAPACITY,
                   end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, telling its window and place in it.

    A document is its ids and ``end_id``; a null or empty text has only that.
    Every partition packs its own rows, so nothing is shuffled and its last
    block is the only one that may leave a window partly empty.  Equal rows are
    packed as separate documents.
    """
    shared = read_vocabulary(docs.sparkSession, vocabulary_path)
    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value, LibraryVocabulary)
        packer = Packer(TaskContext.get().partitionId() << 36, capacity)
        keys = pa.null()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], keys), *(pa.array(c, pa.int64()) for c in columns[1:])], names)

        for batch in batches:
            keys = batch.schema.types[0]
            for part in slices(batch, 1):
                rows = []
                ids = vocab.encode_all([t or "" for t in part.column(1).to_pylist()])
                for k, x in zip(part.column(0).to_pylist(), ids):
                    rows += packer.add(k, np.frombuffer(x + end, "<u4"))
                if rows:
                    yield table(rows)
        if rows := list(packer.finish()):
            yield table(rows)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, " + ", ".join(f"`{n}` long" for n in names[1:]))
