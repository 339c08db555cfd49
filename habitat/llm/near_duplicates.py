"""Near-duplicate texts by weighted MinHash signatures from hashed darts.

A text is a weighted set: its five-word shingles, each with its number of
occurrences.  Every shingle owns an endless hashed stream of darts, thrown at
random weights in order of rank.  A dart counts if it lands within the
shingle's weight, and the earliest one that counts for a coordinate is its
value in the signature, so that two texts agree in a coordinate with the
probability of their weighted Jaccard similarity.  Only the few earliest darts
are ever thrown, whatever the number of coordinates.

Texts that agree in a band of coordinates are compared exactly, bucket by
bucket, and those that are similar enough end in one class.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitat.llm.arrow import free_name, map_rows, slices
from habitat.llm.groups import join_to_groups, linked_groups

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5  # a pair at the threshold is missed once in some 3,000 times
BLOCK = 256  # texts of a bucket that are compared with as many others in one task
REMEMBERED = 300_000  # hashed words that a task keeps
LONGEST = 24  # characters of a word that is kept; text without spaces is one long word
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _even(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 to 1, without 1."""
    return (x >> np.uint64(11)) * 2.0**-53


class Words(dict):
    """Hashes of words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word.encode())
        if len(word) <= LONGEST:
            self[word] = value
        return value


def shingles(texts: list[str], known: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as (text, shingle, occurrences), sorted by text.

    Case and white space don't count.  A text of fewer than five words is one shingle.
    """
    words = [t.lower().split() for t in texts]
    n = np.array([len(w) for w in words])
    flat = np.fromiter((known[w] for ws in words for w in ws), np.uint64, int(n.sum()))
    flat = np.concatenate([flat, np.zeros(SHINGLE, np.uint64)])
    own = np.repeat(np.arange(len(texts)), n)
    left = np.repeat(np.cumsum(n), n) - np.arange(len(own))  # words from here to the end of the text
    value = np.zeros(len(own), np.uint64)
    for k in range(SHINGLE):
        value = mix(value * STEP + np.where(left > k, flat[k:k + len(own)], np.uint64(k)))
    first = np.append(True, own[1:] != own[:-1])[:len(own)]
    whole = (left >= SHINGLE) | first
    own, value = own[whole], value[whole]
    order = np.lexsort((value, own))
    own, value = own[order], value[order]
    new = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (value[1:] != value[:-1]))[:len(own)])
    return own[new], value[new], np.diff(np.append(new, len(own)))


def signatures(own: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, size: int) -> np.ndarray:
    """An n x size array of signatures; row i is of the weighted set with own == i.

    Sets without elements keep zeros.
    """
    out = np.zeros(n * size, np.uint64)
    total = np.bincount(own, weight, n)
    # So many darts on average that hardly a coordinate stays empty; where one does, more are thrown.
    reach = size * (math.log(size) + 3) / np.maximum(total, 1e-300)
    waiting = total > 0
    while waiting.any():
        some = waiting[own]
        darts = _throw(own[some], element[some], weight[some], reach)
        slot = darts[0] * size + (mix(darts[2]) % np.uint64(size)).astype(np.int64)
        earliest = np.full(n * size, np.inf)
        np.minimum.at(earliest, slot, darts[1])
        won = darts[1] == earliest[slot]
        out[slot[won]] = darts[2][won]
        waiting &= np.isinf(earliest.reshape(n, size)).any(axis=1)
        reach = np.where(waiting, reach * 2, reach)
    return out.reshape(n, size)


def _throw(own: np.ndarray, element: np.ndarray, weight: np.ndarray, reach: np.ndarray):
    """Darts that land below the weights, as (set, rank, dart), up to each set's reach."""
    found = []
    low, high, region = 0.0, 1.0, 0
    while len(own):  # weights are cut into regions 0-1, 1-2, 2-4, 4-8 and so on
        o, e, w = own, element, weight
        rank, n = np.zeros(len(o)), 0
        while len(o):
            dart = mix(e + np.uint64(((region << 32) + n + 1) * int(STEP) % 2**64))
            rank = rank - np.log1p(-_even(dart)) / (high - low)
            near = rank < reach[o]
            o, e, w, rank, dart, n = o[near], e[near], w[near], rank[near], dart[near], n + 1
            height = low + (high - low) * _even(mix(dart ^ STEP))
            hit = height < w
            found.append((o[hit], rank[hit], dart[hit]))
        more = weight > high
        own, element, weight = own[more], element[more], weight[more]
        low, high, region = high, high * 2, region + 1
    return tuple(np.concatenate(x) for x in zip(*found))


def _signed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: id, a hash of its words in order (``same``), and of every band of its signature."""
    known = Words()
    names = ["id", "same", "bands"]

    def work(batch: pa.RecordBatch):
        for part in slices(batch, 1):
            texts = [t or "" for t in part.column(1).to_pylist()]
            own, element, weight = shingles(texts, known)
            found = signatures(own, element, weight.astype(float), len(texts), BANDS * ROWS)
            bands = np.zeros((len(texts), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands * STEP + found.reshape(-1, BANDS, ROWS)[:, :, k])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64) * STEP).view(np.int64)
            some = np.bincount(own, minlength=len(texts)) > 0
            same = [xxhash.xxh3_64_intdigest(" ".join(t.lower().split())) - 2**63 for t in texts]
            yield pa.RecordBatch.from_arrays([
                part.column(0).cast(pa.int64()), pa.array(same, pa.int64()),
                pa.array([b if s else b[:0] for b, s in zip(bands, some)], pa.list_(pa.int64())),
            ], names)

    return map_rows(docs.where(F.col(key).isNotNull()).select(key, text), work,
                    "id long, same long, bands array<long>")


def _elements(docs: DataFrame) -> DataFrame:
    """Per row: id and its shingles as 32-bit hashes, one for each occurrence."""
    known = Words()

    def work(batch: pa.RecordBatch):
        for part in slices(batch, 1):
            own, element, weight = shingles([t or "" for t in part.column(1).to_pylist()], known)
            nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            value = mix(np.repeat(element, weight) + nth.astype(np.uint64) * STEP).astype(np.uint32).view(np.int32)
            ends = np.cumsum(np.bincount(np.repeat(own, weight), minlength=part.num_rows))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(value))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "elements"])

    return map_rows(docs, work, "id long, elements array<int>")


def similar_groups(ids: np.ndarray, sets: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Links (id, smallest id of its group) between sets joined by chains of similar pairs."""
    n = np.array([len(s) for s in sets])
    value, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), n)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(value), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    alike = shared >= least * (n[:, None] + n[None, :] - shared) - 1e-6
    links, left = [], np.ones(len(sets), bool)
    for start in np.argsort(ids, kind="stable"):
        if left[start]:
            left[start], edge = False, [start]
            while edge:
                new = np.flatnonzero(alike[edge].any(axis=0) & left)
                left[new] = False
                links += [(int(ids[k]), int(ids[start])) for k in new]
                edge = new.tolist()
    return links


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: key and class_id, the smallest key of its class.

    Two texts are linked if the weighted Jaccard similarity of their five-word
    shingles is at least ``similarity``; linked texts share a class.  Texts of
    the same words always do.  Null texts count as empty, which resemble only
    each other.  Rows without a key take no part; repeated rows are repeated in
    the result.
    """
    signed = _signed(docs, key, text).checkpoint()
    texts = signed.groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("n"), F.first("bands").alias("bands")).checkpoint()
    placed = texts.select("id", F.explode("bands").alias("bucket"))
    # Buckets that hold the same texts are compared once.
    buckets = (
        placed.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"))
        .where("size > 1").groupBy("size", "members").agg(F.min("bucket").alias("bucket"))
    )
    # A large bucket is cut into blocks; every two of them meet in one task.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    units = (
        placed.join(buckets, "bucket").withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
        .checkpoint()
    )
    wanted = units.select("id").distinct()
    sets = _elements(docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
                     .join(wanted, "id", "left_semi"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        ids, at = np.unique(ids, return_index=True)
        lists = table.column("elements").combine_chunks().take(pa.array(at))
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        links = similar_groups(ids, [values[a:b] for a, b in zip(ends, ends[1:])], similarity)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    links = units.join(sets, "id").groupBy("unit").applyInArrow(compare, "a long, b long")
    found = texts.select("same", "id", "n").join(linked_groups(links), "id", "left").select(
        "same", "n", F.coalesce("root", "id").alias("class_id"))
    total = signed.count()
    return join_to_groups(signed.select("id", "same"), found, "same", "n", total, "id").select(
        F.col("id").alias(key), "class_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest key of every class, with the columns it came with.

    Of repeated rows one stays.  Rows without a key stay.
    """
    mark, nth = free_name(docs, "_drop"), free_name(docs, "_nth")
    extra = classes(docs, key, text).where(F.col(key) != F.col("class_id")).select(F.col(key).alias(mark)).distinct()
    rest = docs.join(extra, F.col(key) == F.col(mark), "left_anti")
    same = Window.partitionBy(key).orderBy(F.xxhash64(text))
    return (
        rest.withColumn(nth, F.when(F.col(key).isNotNull(), F.row_number().over(same)))
        .where(F.coalesce(F.col(nth), F.lit(1)) == 1).select(*docs.columns)
    )
