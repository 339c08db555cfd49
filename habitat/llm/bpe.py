"""Byte-pair encoding and decoding with a published byte-level vocabulary.

A text is cut into short pieces that cannot merge with each other.  Each piece
is held as an array of part boundaries beside an array with the merge rank of
every two adjacent parts; the smallest rank is looked up, its boundary deleted
and the ranks of its neighbours refreshed, until no two parts can merge.
"""

from __future__ import annotations

import array
import bisect
import functools
import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from habitat.llm.arrow import map_rows, slices

NONE = 1 << 30
SCANNED = 64  # bytes; longer pieces keep their ranks in a heap
CACHED = 300_000  # pieces with their ids that a task remembers
LONGEST = 24  # characters of a piece that is remembered; text without spaces is one long piece

# The split that the vocabulary was made with; white space is Unicode's property.
SPACE = r"\t-\r \x85\xa0  -     　"
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
SPACE_RUN = re.compile(r" (?:\s|$)")
BEFORE_WORD = re.compile(r"(?= \S)")


def _byte_of() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def forget_long(known: dict[str, bytes], new: Iterable[str]) -> None:
    """Drop the long ones of ``new`` pieces, so that the number of pieces bounds the memory."""
    for piece in new:
        if len(piece) > LONGEST:
            del known[piece]


class PairRanks:
    """Merge ranks of pairs of adjacent tokens, looked up for many pairs at once."""

    def __init__(self, ranks: dict[tuple[int, int], int]):
        keys = np.array([(a << 32) | b for a, b in ranks], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array(list(ranks.values()), np.int32)[order]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NONE)


class Vocabulary:
    """A byte-level vocabulary with its merges, and the ids of recent pieces."""

    def __init__(self, data: bytes):
        spec, byte = json.loads(data), _byte_of()
        raw = lambda token: bytes(byte[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        merges = [tuple(map(raw, m if isinstance(m, list) else m.split(" "))) for m in spec["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): n for n, (a, b) in enumerate(merges)}
        self.pair_ranks = PairRanks(self.ranks)
        self.merged = np.array([ids[a + b] for a, b in merges] + [-1], np.int32)
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of many short pieces, all merged side by side.

        Row by row, ``parts`` holds what lies between the remaining boundaries
        and ``ranks`` the rank of each part with the next.
        """
        out: list[bytes] = [b""] * len(words)
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max())
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        parts = np.pad(np.where(np.arange(width) < sizes[:, None], self.byte_ids[data], -1), ((0, 0), (0, 1)),
                       constant_values=-1)
        ranks = self.pair_ranks(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            done = least == NONE
            if done.any():
                for r, ids, n in zip(rows[done].tolist(), parts[done], sizes[done].tolist()):
                    out[r] = ids[:n].tobytes()
                live = ~done
                rows, parts, ranks, sizes, at, least = (x[live] for x in (rows, parts, ranks, sizes, at, least))
                if not len(rows):
                    break
            here = np.arange(len(rows))
            after = np.arange(parts.shape[1] - 1) + (np.arange(parts.shape[1] - 1) > at[:, None])
            parts = np.pad(np.take_along_axis(parts, after, 1), ((0, 0), (0, 1)), constant_values=-1)
            ranks = np.take_along_axis(np.pad(ranks, ((0, 0), (0, 1)), constant_values=NONE), after, 1)
            sizes = sizes - 1
            parts[here, at] = self.merged[least]
            ranks[here, at] = self.pair_ranks(parts[here, at], parts[here, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[here, left] = np.where(at > 0, self.pair_ranks(parts[here, left], parts[here, at]), ranks[here, left])
        return out

    def merge_long(self, word: bytes) -> bytes:
        """The same for a long piece: linked parts, and their ranks in a heap."""
        part, n = self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(i: int) -> tuple[int, int, int, int] | None:
            j = after[i] if i >= 0 else n
            r = self.ranks.get((part[i], part[j])) if j < n else None
            return None if r is None else (r, i, part[i], part[j])

        heap = [p for i in range(n - 1) if (p := pair(i))]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if part[i] != a or j >= n or part[j] != b:
                continue
            part[i], part[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for p in (pair(before[i]), pair(i)):
                if p:
                    heapq.heappush(heap, p)
        return np.array([p for p in part if p >= 0], "<i4").tobytes()

    def learn(self, texts: list[str], known: dict[str, bytes]) -> None:
        """Put the ids of texts, each of which starts and ends a piece, into ``known``."""
        split = [PIECES.findall(t) for t in texts]
        new = {p for pieces in split for p in pieces} - self.pieces.keys()
        if len(self.pieces) + len(new) > CACHED:
            self.pieces.clear()
            new = {p for pieces in split for p in pieces}
        words = sorted(((p.encode(), p) for p in new), key=lambda w: len(w[0]))
        short = bisect.bisect_right(words, SCANNED, key=lambda w: len(w[0]))
        for k in range(0, short, 4096):
            some = words[k:min(k + 4096, short)]
            self.pieces.update(zip((p for _, p in some), self.merge_short([w for w, _ in some])))
        for word, p in words[short:]:
            self.pieces[p] = self.merge_long(word)
        for text, pieces in zip(texts, split):
            known[text] = b"".join([self.pieces[p] for p in pieces])
        forget_long(self.pieces, new)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """All ids of each text, four little-endian bytes each."""
        # A space before a word always starts a piece, so what lies between two
        # such spaces can be encoded, and remembered, by itself.
        plans = []
        for text in texts:
            parts = [text]
            if self.split_special and any(s in text for s in self.special):
                parts = self.split_special.split(text)
            plans.append([BEFORE_WORD.split(p) if SPACE_RUN.search(p) or "\0" in p else
                          p.replace(" ", "\0 ").split("\0") for p in parts])
        new = {c for parts in plans for p in parts for c in p} - self.chunks.keys()
        if len(self.chunks) + len(new) > CACHED:
            self.chunks.clear()
            new = {c for parts in plans for p in parts for c in p}
        self.learn(list(new), self.chunks)
        known = self.chunks.__getitem__
        ids = [b"".join(b"".join(map(known, p)) if k % 2 == 0 else np.array([self.special[p[0]]], "<u4").tobytes()
                        for k, p in enumerate(parts)) for parts in plans]
        forget_long(self.chunks, new)
        return ids

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: bytes) -> str:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


class LibraryVocabulary(Vocabulary):
    """The same ids, with new pieces encoded by an installed library where only the ids matter."""

    def __init__(self, data: bytes):
        super().__init__(data)
        special = set(self.special.values())
        self.library = tiktoken.Encoding(
            "pieces", pat_str=PIECES.pattern, special_tokens={},
            mergeable_ranks={t: i for i, t in enumerate(self.tokens) if i not in special})

    def learn(self, texts: list[str], known: dict[str, bytes]) -> None:
        encode = self.library.encode_ordinary
        known.update((t, array.array("I", encode(t)).tobytes()) for t in texts)


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file's contents for all tasks; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


@functools.lru_cache(maxsize=2)
def vocabulary(data: bytes, kind: type[Vocabulary] = Vocabulary) -> Vocabulary:
    """The worker's copy, with the pieces it remembers."""
    return kind(data)


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, key: str = "doc_id",
                     text: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode every text and decode its ids again.

    Per row: key, n_tokens, ids_sha256 (of the ids as little-endian 32-bit
    integers) and decoded_sha256, and the ids themselves if asked for.  A null
    text counts as empty, which has no ids.  Rows are independent of each other.
    """
    shared = read_vocabulary(docs.sparkSession, vocabulary_path)
    names = [key, "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]

    def work(batch: pa.RecordBatch):
        vocab = vocabulary(shared.value)
        for part in slices(batch, 1):
            ids = vocab.encode_all([t or "" for t in part.column(1).to_pylist()])
            columns = [
                part.column(0),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(vocab.decode(x).encode()).hexdigest() for x in ids], pa.string()),
            ]
            if with_ids:
                columns.append(pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return map_rows(docs.select(key, text), work, schema)
