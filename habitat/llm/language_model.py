"""Likelihood of texts by partial matching: a byte is predicted from those before it.

A trie of byte contexts counts what followed each of them in the training texts.
The longest known context predicts; a byte that never followed it costs an
escape to the context without its oldest byte, where the bytes already ruled out
no longer count.  In the end all bytes not yet ruled out are equally likely.

The trie is never in one place.  Texts are taken in slices of some megabytes.
Each slice lists its distinct strings of a context and a byte once, with their
counts; these are added up over the corpus, and each slice gets back the
predictions for its own strings only.  Word counts, from which a plainer model
is made for comparison, take the same way.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitat.llm.arrow import slices

ORDER = 5  # bytes of context
SLICE = 32_000_000  # bytes of text whose strings are listed together
CHUNK = 1_000_000  # bytes whose contexts are held at a time
WORDS_CHUNK = 4_000_000  # bytes whose words are looked up at a time
LISTED = 1_000_000  # strings that are listed before they are counted together
STRINGS = 500_000  # distinct strings that are predicted in one task, about

# Bytes that UTF-8 never uses: what stands before a text, and its end.
BEFORE, END = b"\xfe", b"\xff"
SYMBOLS = 256

# White space becomes a space and A-Z lower case.
PLAIN = bytes(32 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def held_out(key: str) -> Column:
    """Whether a document is kept from training, by the checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 7 == 2


def release() -> None:
    """Give memory that Arrow keeps for reuse back to the system: a worker waits with it for its next task."""
    pa.default_memory_pool().release_unused()


def plain_words(text: str | None) -> bytes:
    """The text's words in lower case with one space between them; a null text has none."""
    return b" ".join((text or "").encode().translate(PLAIN).split())


def _store(docs: DataFrame, known: Column, key: str, text: str) -> DataFrame:
    """Per document: key, whether it is known, its slice, and its words with their length, compressed."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        number, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in slices(batch, 2):
                bodies, numbers = [plain_words(t) for t in part.column(2).to_pylist()], []
                for body in bodies:
                    if size and size + len(body) > SLICE:
                        number, size = number + 1, 0
                    size += len(body)
                    numbers.append(number)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(numbers, pa.int64()),
                    pa.array([len(b) for b in bodies], pa.int64()),
                    pa.array([pa.compress(b, "zstd", asbytes=True) for b in bodies], pa.binary())],
                    ["key", "known", "slice", "length", "body"])

    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType), T.StructField("known", T.BooleanType()),
        *(T.StructField(n, T.LongType()) for n in ("slice", "length")), T.StructField("body", T.BinaryType())])
    return docs.select(key, F.coalesce(known, F.lit(False)).alias("known"), text).mapInArrow(work, schema)


def _bodies(table: pa.Table | pa.RecordBatch) -> Iterator[bytes]:
    for size, body in zip(table.column("length").to_pylist(), table.column("body")):
        yield pa.decompress(body.as_buffer(), size, "zstd", asbytes=True) if size else b""


def _chunks(bodies: list[bytes], most: int) -> Iterator[slice]:
    """Cut a list of texts so that each part has about ``most`` bytes, one text at least."""
    part = np.cumsum([len(b) for b in bodies]) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(bodies)])


def _per_slice(stored: DataFrame, name: str, kind: str, count: Callable) -> DataFrame:
    """What ``count`` lists for the texts of each slice: rows of (slice, name, n)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        rows = ((number, known, body) for batch in batches for number, known, body in zip(
            batch.column("slice").to_pylist(), batch.column("known").to_pylist(), _bodies(batch)))
        for number, group in itertools.groupby(rows, lambda r: r[0]):
            _, known, bodies = zip(*group)
            keys, counts = count(known, bodies)
            for k in range(0, len(keys), 100_000):
                some = keys[k:k + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), number)), some, counts[k:k + 100_000]],
                                                 ["slice", name, "n"])
            del keys, counts, bodies, group
            release()

    return stored.mapInArrow(work, f"slice long, {name} {kind}, n long")


def split_words(bodies: list[bytes]) -> pa.ListArray:
    """The words of each text and an empty one for its end."""
    return pc.split_pattern(pa.array([b + b" " if b else b for b in bodies], pa.binary()), " ")


def count_words(known: list[bool], bodies: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """All distinct words of the texts, with their number in known ones."""
    learnt = split_words([b for own, b in zip(known, bodies) if own]).flatten().value_counts()
    words, counts = learnt.field(0), learnt.field(1)
    other = split_words([b for own, b in zip(known, bodies) if not own]).flatten().unique()
    other = other.filter(pc.invert(pc.is_in(other, words)))
    return pa.concat_arrays([words, other]), pa.concat_arrays([counts, pa.array(np.zeros(len(other), np.int64))])


def context_strings(bodies: list[bytes]) -> np.ndarray:
    """Each byte of the texts, and each text's end, as a number together with the ``ORDER`` bytes before it."""
    data = np.frombuffer(b"".join(BEFORE * ORDER + b + END for b in bodies), np.uint8)
    out = np.zeros(len(data) - ORDER, np.int64)
    for k in range(ORDER + 1):
        out = out << 8 | data[k:len(data) - ORDER + k]
    return out[data[ORDER:] != BEFORE[0]]


def count_strings(known: list[bool], bodies: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """All distinct strings of the texts, with their number in known ones."""
    keys, counts, found = np.zeros(0, np.int64), np.zeros(0), []
    for part in _chunks(bodies, CHUNK):
        place, own = pd.factorize(context_strings(bodies[part]))
        weights = np.repeat(known[part], [len(b) + 1 for b in bodies[part]])
        found.append((own, np.bincount(place, weights, len(own))))
        if sum(len(own) for own, _ in found) > LISTED or part.stop == len(bodies):
            keys, counts = map(np.concatenate, zip((keys, counts), *found))
            place, keys = pd.factorize(keys)
            counts, found = np.bincount(place, counts, len(keys)), []
    return pa.array(keys), pa.array(counts.astype(np.int64))


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _place(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number stands among the sorted keys, or -1."""
    at = np.searchsorted(keys, wanted)
    return np.where(np.append(keys, -1)[at] == wanted, at, -1)


def predict(strings: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The log10 probability of each string's last byte after the others.

    ``strings`` are all that share their last two context bytes with one of
    them, and ``pairs`` counts the last two bytes of all strings anywhere.
    """
    levels = {1: (np.flatnonzero(pairs), pairs[pairs > 0])}
    levels[0] = _add_up(levels[1][0] & 255, levels[1][1])
    keys, n = strings[counts > 0], counts[counts > 0]
    for order in range(ORDER, 1, -1):
        levels[order] = keys, n = _add_up(keys & (1 << 8 * (order + 1)) - 1, n)
    out, waiting = np.zeros(len(strings)), np.ones(len(strings), bool)
    ruled_out, kinds_out = np.zeros((2, len(strings)), np.int64)  # in the context looked at, by the longer one
    for order in range(ORDER, -1, -1):
        keys, n = levels[order]
        own = strings & (1 << 8 * (order + 1)) - 1
        first = np.flatnonzero(np.append(True, keys[1:] >> 8 != keys[:-1] >> 8)[:len(keys)])
        add = lambda x: np.append(np.add.reduceat(x, first) if len(first) else x[:0], 0)  # none at place -1
        context = _place(keys[first] >> 8, own >> 8)
        total, kinds = add(n)[context] - ruled_out, add(np.ones_like(n))[context]
        at = _place(keys, own)
        hit = waiting & (at >= 0)
        out[hit] += np.log10((2 * n[at[hit]] - 1) / (2 * total[hit]))
        waiting &= ~hit
        escape = waiting & (context >= 0) & (total > 0)
        out[escape] += np.log10((kinds - kinds_out)[escape] / (2 * total[escape]))
        kinds_out = kinds
        if order:
            shorter, m = levels[order - 1]
            ruled_out = add(m[_place(shorter, keys & (1 << 8 * order) - 1)] if len(keys) else n)[context]
    out[waiting] -= np.log10(SYMBOLS - kinds_out[waiting])
    return out


def _predictions(strings: DataFrame) -> DataFrame:
    """The prediction of every distinct string: (string, value)."""
    pairs = np.zeros(1 << 16, np.int64)
    for pair, n in strings.groupBy(F.col("string").bitwiseAND(0xFFFF)).agg(F.sum("n")).collect():  # 65,536 at most
        pairs[pair] = n
    units = strings.count() // STRINGS + 1

    def work(table: pa.Table) -> pa.Table:
        keys = table.column("string").to_numpy()
        return pa.table({"string": keys, "value": predict(keys, table.column("n").to_numpy(), pairs)})

    ending = F.shiftright("string", 8).bitwiseAND(0xFFFF)
    return strings.select("string", "n", F.pmod(F.xxhash64(ending), F.lit(units)).alias("unit")).groupBy(
        "unit").applyInArrow(work, "string long, value double")


def _score_slice(texts: pa.Table, values: pa.Table) -> pa.Table:
    release()
    words = values.select(["word", "value", "fresh"]).filter(values.column("word").is_valid())
    counts = words.column("value").to_numpy()
    strings = values.select(["string", "value"]).filter(values.column("string").is_valid())
    place, logs = pd.Index(strings.column("string").to_numpy()), strings.column("value").to_numpy()
    bodies, scores, totals = list(_bodies(texts)), [], []
    for part in _chunks(bodies, CHUNK):
        ends = np.cumsum([len(b) + 1 for b in bodies[part]])
        scores.append(np.add.reduceat(logs[place.get_indexer(context_strings(bodies[part]))], np.append(0, ends[:-1])))
    for part in _chunks(bodies, WORDS_CHUNK):
        split = split_words(bodies[part])
        n = counts[pc.index_in(split.flatten(), words.column("word")).to_numpy()]
        first = split.offsets.to_numpy()[:-1]
        totals.append((split.value_lengths().to_numpy(), np.add.reduceat((n > 0).astype(np.int64), first),
                       np.add.reduceat(np.log10(n + 1), first)))
    n_tokens, n_known, base = map(np.concatenate, zip(*totals))
    fresh = np.zeros(len(bodies), np.int64)
    fresh[0] = np.count_nonzero(words.column("fresh").to_numpy())
    return pa.table([texts.column("key"), texts.column("known"), pa.array(n_tokens.astype(np.int64)), pa.array(n_known),
                     pa.array(fresh), pa.array(base), pa.array(np.concatenate(scores))],
                    ["key", "known", "n_tokens", "n_known", "fresh", "base", "score"])


def score_documents(docs: DataFrame, unseen: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely each text is to a model of the texts for which ``unseen`` is false.

    Per document: key, held_out, n_tokens (words and one end), n_known of them
    that occur in training texts, train_tokens (in all training texts),
    base_score (by the words' counts alone) and score (by partial matching),
    both as log10 of a probability.  Both models see the words in lower case with
    one space between them, so the two scores compare.  A null text counts as
    empty; its end is scored all the same.  Where nothing is left for training,
    all bytes are equally likely.
    """
    stored = _store(docs, ~unseen, key, text).checkpoint()
    everywhere = Window.partitionBy("word")
    words = _per_slice(stored, "word", "binary", count_words).select(
        "slice", "word", F.lit(None).cast("long").alias("string"), F.sum("n").over(everywhere).cast("double").alias("value"),
        ((F.min("slice").over(everywhere) == F.col("slice")) & (F.sum("n").over(everywhere) > 0)).alias("fresh"))
    # A string is listed once a slice, so its list of slices is short beside the texts.
    strings = _per_slice(stored, "string", "long", count_strings).groupBy("string").agg(
        F.sum("n").alias("n"), F.collect_list("slice").alias("slices")).checkpoint()
    predicted = strings.join(_predictions(strings), "string").select(
        F.explode("slices").alias("slice"), F.lit(None).cast("binary").alias("word"), "string", "value",
        F.lit(False).alias("fresh"))
    names = ["known", "n_tokens", "n_known", "fresh", "base", "score"]
    kinds = ["boolean", "long", "long", "long", "double", "double"]
    schema = T.StructType([stored.schema["key"], *(T.StructField(*x) for x in zip(names, map(T._parse_datatype_string, kinds)))])
    scored = stored.groupBy("slice").cogroup(words.union(predicted).groupBy("slice")).applyInArrow(
        _score_slice, schema).checkpoint()
    total, distinct = scored.agg(
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n_tokens"))), F.lit(0)), F.coalesce(F.sum("fresh"), F.lit(0))).first()
    return scored.select(
        F.col("key").alias(key), (~F.col("known")).alias("held_out"), "n_tokens", "n_known", F.lit(total).alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"), "score")
