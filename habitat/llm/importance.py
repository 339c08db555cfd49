"""Drawing the documents of a corpus that resemble a target collection.

Every text becomes a bag of hashed features: its terms and its pairs of
adjacent terms, each counted under its CRC-32 modulo ``BUCKETS``.  A feature that
is commoner in the target than in the corpus raises a document's weight, and
noise added to the weight turns the highest scores into a random draw in which
fitting documents are likelier.

The terms are looked up in an Aho-Corasick automaton.  Its entries are words
with the space on either side, so that each match is a whole word, and carry the
word's checksum and length.  The checksum of a pair follows from those of its two
words, so no pair is ever put together as text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitat.llm.arrow import slices
from habitat.llm.terms import term_bytes

BUCKETS = 10_000
LONGEST = 63  # bytes of the words in a dictionary
PIECE = 4_000_000  # bytes scanned at a time

# What a checksum contributes to that of a longer string: by the number of bytes
# that follow, for each of its four bytes.
ZEROS = [b"\0" * n for n in range(LONGEST + 2)]
CARRIED = np.array([[[zlib.crc32(z, b << 8 * k) ^ zlib.crc32(z) for b in range(256)] for k in range(4)] for z in ZEROS],
                   np.uint32).reshape(-1)


def carry(crc: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The part of a string's CRC-32 that stems from its beginning, whose own is ``crc``."""
    at = following * 1024
    return (CARRIED[at + (crc & 255)] ^ CARRIED[at + 256 + (crc >> 8 & 255)]
            ^ CARRIED[at + 512 + (crc >> 16 & 255)] ^ CARRIED[at + 768 + (crc >> 24)])


class Dictionary:
    """The words that occur more than once in ``data``, with their checksums and lengths."""

    def __init__(self, data: bytes):
        words = [w for w, n in Counter(data.split()).items() if n > 1 and len(w) <= LONGEST]
        self.found = ahocorasick.Automaton()
        for word in words:
            self.found.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) << 8 | len(word))
        if words:
            self.found.make_automaton()

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word of ``data`` starts, its checksum and its length; ``data`` begins and ends with a space."""
        inside = np.frombuffer(data, np.uint8) != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        start, end = edges[::2], edges[1::2]
        payload = np.full(len(start), -1, np.int64)
        if len(self.found):
            # One character a byte, so that the automaton counts in bytes too.
            hits = np.fromiter(self.found.iter(data.decode("latin-1")), [("end", np.int64), ("payload", np.int64)])
            payload[np.searchsorted(end, hits["end"])] = hits["payload"]
        crc = (payload >> 8).astype(np.uint32)
        for i in np.flatnonzero(payload < 0).tolist():  # rare and very long words
            crc[i] = zlib.crc32(data[start[i]:end[i]])
        return start, crc, end - start


def pair_checksums(data: bytes, start: np.ndarray, crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The checksum of every word but the last, a space and the next word."""
    one = np.ones(1, np.int64)
    first, second, size = crc[:-1], crc[1:], length[1:]
    short = np.minimum(size, LONGEST)
    space = np.full(1, zlib.crc32(b" "), np.uint32)
    pairs = carry(carry(first, one) ^ space, short) ^ second
    for i in np.flatnonzero(size > LONGEST).tolist():
        pairs[i] = zlib.crc32(data[start[i + 1]:start[i + 1] + size[i]], zlib.crc32(b" ", int(first[i])))
    return pairs


def hashed_features(texts: list[str | None], words: Dictionary | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Per text: its number of terms, and the bucket of each of its features."""
    bodies = [term_bytes(t) for t in texts]
    data = b" " + b" ".join(bodies) + b" "
    words = words or Dictionary(data)
    cuts = [0]
    while cuts[-1] < len(data) - 1:  # pieces share the space between them
        at = data.rfind(b" ", cuts[-1] + 1, cuts[-1] + PIECE)
        cuts.append(at if at > 0 else data.index(b" ", cuts[-1] + 1))
    found = [(start + a, crc, length) for a, b in zip(cuts, cuts[1:]) for start, crc, length in [words.scan(data[a:b + 1])]]
    start, crc, length = map(np.concatenate, zip(*found))
    single, pair = ((x % BUCKETS).astype("<u2") for x in (crc, pair_checksums(data, start, crc, length)))
    ends = np.searchsorted(start, np.cumsum([len(b) + 1 for b in bodies]))
    for a, b in zip([0, *ends.tolist()], ends.tolist()):
        yield b - a, np.concatenate([single[a:b], pair[a:max(b - 1, a)]])


def feature_table(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: the key, ``n_words``, and ``buckets`` with two bytes for each feature."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = None  # made of the task's first texts; other words are looked at one by one
        for batch in batches:
            for part in slices(batch, 1, 4 * PIECE):
                texts = part.column(1).to_pylist()
                words = words or Dictionary(b" ".join(map(term_bytes, texts)))
                counts, buckets = zip(*hashed_features(texts, words))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(counts, pa.int64()), pa.array([b.tobytes() for b in buckets], pa.binary())],
                    ["key", "n_words", "buckets"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("buckets", T.BinaryType())])
    return docs.select(key, text).mapInArrow(work, schema)


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                for buckets in part.column(0).to_pylist():
                    total += np.bincount(np.frombuffer(buckets, "<u2"), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    sums = features.select("buckets").mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in sums.collect():  # a fixed number of rows
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the target, rounded down."""
    whole, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * wanted)))
                     for s, t in zip(corpus.astype(float), target.astype(float))], np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row: key, n_words, n_features and the mean gain of its features, rounded down (0 without features)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [np.frombuffer(b, "<u2") for b in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(b) for b in bags], pa.int64()),
                pa.array([int(gains[b].sum()) // max(len(b), 1) for b in bags], pa.int64())],
                ["key", "n_words", "n_features", "weight"])

    schema = T.StructType([*features.schema.fields[:2], T.StructField("n_features", T.LongType()),
                           T.StructField("weight", T.LongType())])
    return features.mapInArrow(work, schema)


def draw_similar(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 25,
                 least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` terms, likelier ones resembling ``target``.

    Per document: key, n_features, weight, score and rank, which counts the drawn
    documents from 1 by falling score, equal ones by key, and is null for all
    others.  ``seed`` and the key decide a document's noise, so a draw can be
    repeated; rows that share a key share their noise too, and a null key counts
    as an empty one.  A null text has no terms.  An empty target makes rare
    features the most wanted ones.
    """
    features = feature_table(docs, key, text).checkpoint()
    gains = bucket_gains(bucket_counts(features), bucket_counts(feature_table(target, text, text)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weigh(features, gains).select(
        "*", (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score"),
        (F.col("n_words") >= least_words).alias("_open")).checkpoint()
    drawn = scored.where("_open").count() * percent // 100
    # Scores are whole numbers of a narrow range, so there are few levels however many documents there are.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.where("_open").groupBy("score").agg(F.count("*").alias("n")).select(
        "score", F.lit(True).alias("_open"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", "_open").orderBy("key"))
    return scored.join(F.broadcast(levels), ["score", "_open"], "left").withColumn("rank", place).select(
        F.col("key").alias(key), "n_features", "weight", "score",
        F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
