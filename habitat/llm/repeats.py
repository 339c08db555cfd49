"""Removing long strings that occur more than once in a corpus.

Every window of ``LENGTH`` bytes is filed under the smallest hash among its
shorter grams, so equal windows are always filed together and neighbouring
windows mostly share a file.  Runs of windows that are equal as a whole need no
further look.  The others are cut out of their texts and compared with a suffix
array: a scan of its common prefixes with a stack yields the tree of
common-prefix intervals, and an interval whose suffixes differ in the byte
before them is a maximal repeat, with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitat.llm.arrow import free_name, map_rows, slices
from habitat.llm.near_duplicates import mix

LENGTH = 200
GRAM = 80
BLOCK = 1 << 20  # window starts that are hashed at a time
UNIT_BYTES = 500_000  # text that one suffix array covers, about
DEEPEST = 256  # symbols that suffixes are compared by
CROWD = 4_000  # different runs under one gram, from which their windows are filed one by one

BASE = 0x9E3779B97F4A7C15 | 1
POWERS = np.cumprod(np.append(np.uint64(1), np.full(BLOCK + LENGTH, BASE, np.uint64)))
INVERSE = np.cumprod(np.append(np.uint64(1), np.full(BLOCK + LENGTH, pow(BASE, -1, 2**64), np.uint64)))
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


def window_runs(data: np.ndarray, ends: np.ndarray, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows under one gram: (gram hash, hash of the run's bytes, first start, windows, twice).

    ``twice`` tells that the gram may stand in the run more than once, so that
    its windows may equal each other.

    ``data`` holds texts one after the other and ``ends`` where each of them ends.
    """
    for block in range(0, max(len(data) - LENGTH + 1, 0), BLOCK):
        part = data[block:block + BLOCK + LENGTH - 1]
        sums = np.append(np.uint64(0), np.cumsum(BYTES[part] * POWERS[:len(part)]))
        grams = mix((sums[gram:] - sums[:-gram]) * INVERSE[:len(part) - gram + 1])
        width = LENGTH - gram + 1
        least = sliding(np.minimum, grams, width)
        # A gram is chosen if no window around it has a smaller one; equal neighbours may share a run.
        around = np.pad(least, (width - 1, width - 1))
        chosen = np.flatnonzero(sliding(np.maximum, around, width) == grams)
        again = np.append(0, np.cumsum((grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) <= width)))
        start = np.arange(len(least)) + block
        inside = ends[np.searchsorted(ends, start, "right")] - start >= LENGTH
        first = inside & np.append(True, (least[1:] != least[:-1]) | ~inside[:-1])
        at = np.flatnonzero(first)
        windows = np.diff(np.append(np.cumsum(inside)[at] - 1, inside.sum()))
        until = at + windows + LENGTH - 1
        whole = mix((sums[until] - sums[at]) * INVERSE[at] + windows.astype(np.uint64))
        low = np.searchsorted(chosen, at)
        high = np.searchsorted(chosen, at + windows + width - 1) - 1
        twice = (high > low) & (again[np.maximum(high, 0)] > again[np.minimum(low, len(again) - 1)])
        yield least[at], whole, at + block, windows, twice


def sliding(smaller: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest (or largest) of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values, reach = smaller(values[:-reach], values[reach:]), reach * 2
    return smaller(values[:len(values) - (width - reach)], values[width - reach:])


def _runs(texts: DataFrame, gram: int) -> DataFrame:
    """The runs of each text (id, bytes, offset), with what is already known to repeat.

    Of runs that are equal within a few megabytes only the first is filed under
    its gram, with their number; the others are spread, as they need no partner.
    """
    names = ["gram", "run", "copies", "id", "start", "windows", "twice"]

    def work(batch: pa.RecordBatch):
        for part in slices(batch, 1):
            column = part.column(1)
            offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            ends = offsets[1:] - offsets[0]
            ids, shift = part.column(0).to_numpy(), part.column(2).to_numpy()
            for key, run, start, windows, twice in window_runs(data, ends, gram):
                _, at, same, n = np.unique(mix(run) ^ key, return_index=True, return_inverse=True, return_counts=True)
                spare = np.ones(len(key), bool)
                spare[at] = False
                text = np.searchsorted(ends, start, "right")
                own = start - np.append(0, ends)[text] + shift[text]
                key = np.where(spare, mix(key + (ids[text] * 31 + own).astype(np.uint64)), key)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key.view(np.int64)), pa.array(run.view(np.int64)), pa.array(n[same].astype(np.int64)),
                    pa.array(ids[text]), pa.array(own.astype(np.int64)), pa.array(windows.astype(np.int64)), pa.array(twice)], names)

    runs = map_rows(texts, work, ", ".join(f"{n} long" for n in names[:-1]) + ", twice boolean")
    # A gram as long as a window is one, so different runs under it hold equal windows.
    repeated = (F.col("copies") > 1) | ((F.col("twice") | (F.col("kinds") > 1)) & F.lit(gram == LENGTH))
    alike, filed = Window.partitionBy("gram", "run"), Window.partitionBy("gram")
    return (
        runs.withColumn("nth", F.row_number().over(alike.orderBy("id", "start")))
        .withColumn("copies", F.sum("copies").over(alike))
        .withColumn("kinds", F.sum((F.col("nth") == 1).cast("long")).over(filed))
        .where((F.col("copies") > 1) | (F.col("kinds") > 1) | F.col("twice"))
        .select("gram", "id", "start", "windows", "kinds", repeated.alias("repeated"),
                ((F.col("nth") == 1) & ((F.col("kinds") > 1) | F.col("twice"))).alias("open"))
    )


def _ranked(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    out = np.empty(len(keys), np.int32)
    out[order] = np.append(0, np.cumsum(ordered[1:] != ordered[:-1]))[:len(keys)]
    return out


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in the order of their first ``DEEPEST`` symbols, and the ranks of their
    beginnings of 1, 2, 4, ... symbols.

    The last symbol of each text must occur once, so that no repeat runs across it.
    """
    ranks = [symbols.astype(np.int32)]
    pairs = (symbols.astype(np.int64) + 1) << 31 | np.append(symbols[1:] + 1, 0)
    bits = int(symbols.max(initial=0) + 2).bit_length()
    if bits <= 15:  # four symbols fit one key, so two rounds can be left out
        pairs = np.append(symbols + 1, np.zeros(3, np.int64))
        pairs = pairs[:-3] << 3 * bits | pairs[1:-2] << 2 * bits | pairs[2:-1] << bits | pairs[3:]
        ranks.append(None)
    ranks.append(_ranked(pairs))
    while (step := 1 << (len(ranks) - 1)) < DEEPEST and ranks[-1].max(initial=0) + 1 < len(symbols):
        now = ranks[-1]
        after = np.append(now[step:] + 1, np.zeros(min(step, len(now)), np.int32))
        ranks.append(_ranked(now.astype(np.int64) << 32 | after))
    return np.argsort(ranks[-1], kind="stable"), ranks


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Symbols that each suffix in ``order`` shares with the one before it, ``DEEPEST`` at most."""
    out = np.zeros(len(order), np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    steps = [(1 << level, r) for level, r in enumerate(ranks) if r is not None][::-1]
    if ranks[1] is None:
        steps += [steps[-1]] * 2  # single symbols, up to three of them
    for step, rank in steps:
        inside = np.maximum(a, b) < len(rank)
        equal = np.zeros(len(a), bool)
        equal[inside] = rank[a[inside]] == rank[b[inside]]
        a += equal * step
        b += equal * step
    out[1:] = np.minimum(a - order[:-1], DEEPEST)
    return out


def maximal_repeats(order: np.ndarray, prefixes: np.ndarray, before: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Groups (length, from, to) of suffixes in ``order`` that share ``least`` symbols or more.

    ``before`` is the symbol before each suffix in ``order``, or a negative
    number of its own where the repeat can't be extended to the left.  A repeat
    longer than ``DEEPEST`` is found as overlapping ones of that length.
    """
    found = []
    changes = np.append(0, np.cumsum(before[1:] != before[:-1]))  # equal throughout: not diverse
    close = np.flatnonzero(prefixes >= least)
    for run in np.split(close, np.flatnonzero(np.diff(close) > 1) + 1) if len(close) else []:
        stack: list[tuple[int, int]] = []  # (length, first suffix) of the intervals around the scan
        end = int(run[-1]) + 1
        for k, length in zip([*run.tolist(), end], [*prefixes[run].tolist(), 0]):
            first = k - 1
            while stack and stack[-1][0] > length:
                size, first = stack.pop()
                if changes[k - 1] > changes[first] or size >= DEEPEST:
                    found.append((size, first, k))
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, first))
    return found


def repeated_spans(texts: list[bytes], windows: list[int]) -> list[tuple[int, int, int]]:
    """What repeats among texts, as (text, from, to); a repeat starts in a text's first ``windows`` bytes."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    symbols = np.zeros(ends[-1], np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends - 1] = False
    symbols[inside] = np.frombuffer(b"".join(texts), np.uint8)
    symbols[ends - 1] = 256 + np.arange(len(texts))
    order, ranks = suffix_array(symbols)
    text = np.searchsorted(ends, order, "right")
    place = order - starts[text]
    open_ = place < np.array(windows)[text]
    # Suffixes beyond the windows belong to other runs; what stays keeps its common prefixes' minimum.
    full = common_prefixes(order, ranks)
    kept = np.flatnonzero(open_)
    if not len(kept):
        return []
    prefixes = np.minimum.reduceat(full[:kept[-1] + 1], np.append(0, kept[:-1] + 1))
    prefixes[0] = 0
    order, text, place = order[kept], text[kept], place[kept]
    before = np.where(place > 0, symbols[order - 1], -1 - np.arange(len(order)))
    cover = np.zeros(len(order), np.int64)
    for size, a, b in sorted(maximal_repeats(order, prefixes, before, LENGTH)):
        cover[a:b] = size
    hit = np.flatnonzero(cover)
    return list(zip(text[hit].tolist(), place[hit].tolist(), (place[hit] + cover[hit]).tolist()))


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined, in order."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])[:len(start)]
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)] if len(start) else reach


def _solve(table: pa.Table) -> pa.Table:
    texts = table.column("text").to_pylist()
    spans = repeated_spans(texts, table.column("windows").to_pylist())
    ids, shift = table.column("id").to_numpy(), table.column("start").to_numpy()
    text, a, b = np.array(spans, np.int64).reshape(-1, 3).T
    out: list[np.ndarray] = [np.zeros((3, 0), np.int64)]
    for k in np.unique(text):
        own = text == k
        s, e = merge_spans(a[own], b[own])
        out.append(np.stack([np.full(len(s), ids[k]), s + shift[k], e + shift[k]]))
    return pa.table(dict(zip(["id", "start", "end"], np.concatenate(out, axis=1))))


def find_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Spans (id, start, end) of bytes within strings of ``LENGTH`` that start in two places or more.

    ``docs`` has a long column ``id``; rows that share one must hold the same text.
    """
    bodies = docs.select("id", F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    runs = _runs(bodies.withColumn("offset", F.lit(0).cast("long")), GRAM).checkpoint()
    total = runs.where("open").agg(F.sum(F.col("windows") + LENGTH)).first()[0] or 0
    units = total // UNIT_BYTES + 1
    wanted = runs.where("open").groupBy("id").agg(F.collect_list(F.struct("start", "windows", "gram", "kinds")).alias("runs"))
    pieces = bodies.join(wanted, "id").select("id", "text", F.explode("runs").alias("r")).select(
        "id", "r.start", "r.windows", "r.gram", "r.kinds",
        F.substring("text", F.col("r.start").cast("int") + 1, (F.col("r.windows") + LENGTH - 1).cast("int")).alias("text"))
    few = pieces.where(F.col("kinds") <= CROWD).withColumn("unit", F.pmod("gram", F.lit(units)))
    many = _runs(pieces.where(F.col("kinds") > CROWD).select("id", "text", F.col("start").alias("offset")), LENGTH)
    span = ["id", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end")]
    return (
        runs.where("repeated").select(*span)
        .union(few.groupBy("unit").applyInArrow(_solve, "id long, start long, end long"))
        .union(many.where("repeated").select(*span))
    )


def _without(docs: DataFrame, text: str, schema: T.StructType, finish: Callable) -> DataFrame:
    """Hand each batch of rows, their texts' bytes and spans to remove to ``finish``."""
    mark, spans, own_id = (free_name(docs, n) for n in ("_id", "_spans", "_found"))
    keyed = docs.withColumn(mark, F.xxhash64(docs.columns[0], F.col(text)))
    found = find_repeats(keyed.select(F.col(mark).alias("id"), F.col(text).alias("text"))).groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias(spans)).withColumnRenamed("id", own_id)
    at = docs.columns.index(text)

    def work(batch: pa.RecordBatch):
        for part in slices(batch, at):
            lists, kept = part.column(part.num_columns - 1), []
            for body, own in zip(part.column(at).to_pylist(), lists):
                data = (body or "").encode()
                s, e = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if own.is_valid and len(own.values):
                    s, e = merge_spans(own.values.field(0).to_numpy(), own.values.field(1).to_numpy())
                edges = [0, *np.stack([s, e], 1).ravel().tolist(), len(data)]
                kept.append((len(data), int((e - s).sum()), len(s),
                             b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            yield finish(part, kept)

    joined = keyed.join(found, F.col(mark) == F.col(own_id), "left").select(*docs.columns, spans)
    return map_rows(joined, work, schema)


def repeat_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_bytes, n_removed, n_spans and kept_sha256 of the rest.

    Removed is every byte within a string of 200 bytes that also starts
    elsewhere in the corpus, the same document included.  Texts are compared as
    UTF-8; null counts as empty.  Repeated rows are each other's repeats.
    """
    names = [key, "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def finish(part: pa.RecordBatch, kept: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            part.column(0), *(pa.array([k[i] for k in kept], pa.int64()) for i in range(3)),
            pa.array([hashlib.sha256(k[3]).hexdigest() for k in kept], pa.string())], names)

    schema = T.StructType([docs.schema[key], *(T.StructField(n, T.LongType()) for n in names[1:4]),
                           T.StructField("kept_sha256", T.StringType())])
    return _without(docs.select(key, text), text, schema, finish)


def remove_repeats(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The same rows without the repeated bytes; ``length``, if there, is counted anew.

    A character that is cut through goes too.  A null text stays null.
    """
    at, names = docs.columns.index(text), docs.columns

    def finish(part: pa.RecordBatch, kept: list[tuple]) -> pa.RecordBatch:
        columns = part.columns[:len(names)]
        texts = [k[3].decode("utf-8", "ignore") if k[1] else None for k in kept]
        old = columns[at].to_pylist()
        new = [o if t is None else t for o, t in zip(old, texts)]
        columns[at] = pa.array(new, pa.string())
        if length in names:
            n = names.index(length)
            columns[n] = pa.array([o if t is None else len(t) for o, t in zip(columns[n].to_pylist(), texts)],
                                  columns[n].type)
        return pa.RecordBatch.from_arrays(columns, names)

    return _without(docs, text, docs.schema, finish)
