"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word as clean or toxic.  Only documents are labelled, so
the words to learn from are labelled first: a word of a toxic document counts
as toxic if it, or its beginning, is much commoner in toxic documents than in
clean ones.  Forward-backward gives each word's probability; these add up to
the document's score and name the offending offsets.
"""

from __future__ import annotations

import itertools
import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.llm.arrow import map_rows, slices

SAMPLE = {0: 2500, 1: 800}  # most labelled documents, clean and toxic, that the model is fitted on
CHAINED_CLEAN = 800  # clean ones among them whose words also train the chain
CHAIN = 50_000  # words; a longer text starts a new chain after so many
BLOCK = 128  # words whose transitions are multiplied side by side
SURPRISE = 14.0  # log likelihood ratio from which a feature tells toxic documents
TELLING_RATIO = 15  # times as common as in clean documents
REMEMBERED = 300_000  # words with their scores that a task keeps
LONGEST = 24  # characters of a word that is kept; text without spaces is one long word
SIGNS = string.punctuation + "«»„“”‘’–—…¡¿"
BEGINNINGS = (3, 4, 5, 7)  # characters


def features(word: str) -> list[str]:
    """A word without the signs around it, and its beginnings, marked as such."""
    core = word.strip(SIGNS).lower()
    return [core, *(f"{core[:n]}-" for n in BEGINNINGS if len(core) > n)] if core else []


@dataclass
class Field:
    """Weights of the chain.  A score is the log odds of toxic against clean."""

    weights: dict[str, float]  # by feature
    bias: float
    moves: np.ndarray  # 2 x 2 log potentials, from the state before to this one
    document: np.ndarray  # weights of a document's summary


def _chains(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> list[np.ndarray]:
    """Potentials of each word, by states: clean-clean, clean-toxic, toxic-clean, toxic-toxic.

    The first word of a chain forgets what came before.
    """
    toxic = np.exp(np.clip(scores, -30, 30))
    return [np.where(starts, 1.0, np.exp(moves[i, j])) * (toxic if j else 1.0) for i in (0, 1) for j in (0, 1)]


def _pass(m: list[np.ndarray]) -> np.ndarray:
    """The probability of toxic after each potential, from an even start.

    Products within blocks are taken side by side, then the blocks are joined.
    """
    n = len(m[0])
    blocks = -(-n // BLOCK)
    steps = []
    for x, rest in zip(m, (1.0, 0.0, 0.0, 1.0)):
        full = np.full(blocks * BLOCK, rest)
        full[:n] = x
        steps.append(np.ascontiguousarray(full.reshape(blocks, BLOCK).T))
    inner = np.empty((4, BLOCK, blocks))
    p, q, r, s = (x[0] for x in steps)
    for t in range(BLOCK):
        if t:
            a, b, c, d = (x[t] for x in steps)
            p, q, r, s = p * a + q * c, p * b + q * d, r * a + s * c, r * b + s * d
            if t % 8 == 0:
                size = p + q + r + s
                p, q, r, s = p / size, q / size, r / size, s / size
        inner[:, t] = p, q, r, s
    toxic, entry = 0.5, np.empty(blocks)
    for k, (a, b, c, d) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist())):
        entry[k] = toxic
        clean = (1 - toxic) * a + toxic * c
        toxic = (1 - toxic) * b + toxic * d
        toxic /= clean + toxic
    clean = (1 - entry) * inner[0] + entry * inner[2]
    toxic = (1 - entry) * inner[1] + entry * inner[3]
    return (toxic / (clean + toxic)).T.reshape(-1)[:n]


def forward_backward(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and those of each pair of states (4 x words)."""
    m = _chains(scores, starts, moves)
    forward = _pass(m)
    # Backwards, the weight of a state is what may follow it.
    backward = np.full(len(scores), 0.5)
    if len(scores) > 1:
        backward[:-1] = _pass([x[:0:-1] for x in (m[0], m[2], m[1], m[3])])[::-1]
    toxic, clean = forward * backward, (1 - forward) * (1 - backward)
    before = np.append(0.5, forward[:-1])
    pairs = np.stack([(1 - before) * m[0] * (1 - backward), (1 - before) * m[1] * backward,
                      before * m[2] * (1 - backward), before * m[3] * backward])
    return toxic / (clean + toxic), pairs / pairs.sum(0)


def chain_starts(lengths: list[int]) -> np.ndarray:
    starts = np.zeros(sum(lengths), bool)
    at = 0
    for n in lengths:
        starts[at:at + n:CHAIN] = True
        at += n
    return starts


def summary(p: np.ndarray) -> np.ndarray:
    """What a document's marginals say: how many words are toxic, how dense, how sure."""
    total = float(p.sum())
    return np.array([1.0, np.log1p(total), np.log1p(100 * total / (len(p) + 50)), p.max(initial=0.0)])


def label_words(texts: list[list[str]], toxic: list[int]) -> list[np.ndarray]:
    """Toxic words of toxic documents, by how much commoner their features are there."""
    seen = (Counter(), Counter())
    for words, y in zip(texts, toxic):
        if y:
            seen[1].update({f for w in set(words) for f in features(w)})
    often = {f for f, k in seen[1].items() if k > 2}  # rarer ones can't tell
    for words, y in zip(texts, toxic):
        if not y:
            seen[0].update(often.intersection(f for w in set(words) for f in features(w)))
    n = Counter(toxic)
    share = n[1] / max(n[0] + n[1], 1)

    def telling_feature(f: str, k: int) -> bool:
        """Likelihood ratio against the feature being spread alike over both classes."""
        c = seen[0][f]
        surprise = k * math.log(k / (k + c) / share) + (c and c * math.log(c / (k + c) / (1 - share)))
        return surprise > SURPRISE and k / n[1] > TELLING_RATIO * c / n[0]

    telling = {f for f in often if n[0] and telling_feature(f, seen[1][f])}
    hit = {w: not telling.isdisjoint(features(w)) for words in texts for w in set(words)}
    return [np.array([y and hit[w] for w in words], float) for words, y in zip(texts, toxic)]


def fit(texts: list[str], toxic: list[int], rounds: int = 25, rate: float = 1.0) -> Field:
    """Fit the chain to labelled words by gradient ascent, then the document score."""
    words = [t.split() for t in texts]
    labels = label_words(words, toxic)
    clean = itertools.accumulate(1 - y for y in toxic)
    chained = [k for k, (y, c) in enumerate(zip(toxic, clean)) if y or c <= CHAINED_CLEAN]
    words, labels, toxic = ([x[k] for k in chained] for x in (words, labels, toxic))
    y = np.concatenate([*labels, np.zeros(0)])
    numbers: dict[str, int] = {}
    word = np.array([numbers.setdefault(w, len(numbers)) for ws in words for w in ws], int)
    columns_of: dict[str, int] = {}
    known = [[columns_of.setdefault(f, len(columns_of)) for f in features(w)] for w in numbers]
    rows = np.repeat(np.arange(len(known)), [len(k) for k in known])
    columns = np.array([s for k in known for s in k], int)
    starts, bias, moves = chain_starts([len(w) for w in words]), -4.0, np.zeros((2, 2))
    weights, squares, move_squares = np.zeros(len(columns_of)), np.full(len(columns_of), 1e-9), np.full((2, 2), 1e-9)
    inner, step = ~starts, max(len(y), 1)
    pairs_seen, p = np.zeros((2, 2)), y
    if len(y):
        np.add.at(pairs_seen, (np.append(0, y[:-1]).astype(int)[inner], y[inner].astype(int)), 1)
    for _ in range(rounds if len(y) else 0):
        per_word = np.bincount(rows, weights[columns], len(known)) + bias
        p, pairs = forward_backward(per_word[word], starts, moves)
        wrong = np.bincount(word, y - p, len(known))
        slope = np.bincount(columns, wrong[rows], len(weights)) / step - 1e-7 * weights
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
        slope = (pairs_seen - pairs[:, inner].sum(1).reshape(2, 2)) / step
        move_squares += slope**2
        moves += 0.1 * slope / np.sqrt(move_squares)
    document = np.array([-2.0, 1.0, 0.0, 1.0])
    ends = np.cumsum([0, *map(len, words)])
    x = np.array([summary(p[a:b]) for a, b in zip(ends, ends[1:])]).reshape(-1, 4)
    target = np.array(toxic, float)
    for _ in range(25 if len(x) else 0):  # Newton's method with a small penalty
        q = 1 / (1 + np.exp(-x @ document))
        slope = x.T @ (target - q) - 0.1 * document
        document = document + np.linalg.solve((x.T * (q * (1 - q))) @ x + 0.1 * np.eye(4), slope)
    kept = {f: float(weights[k]) for f, k in columns_of.items() if abs(weights[k]) > 0.01}
    return Field(kept, bias, moves, document)


class Tagger(dict):
    """Applies a fitted field in a task; remembers the scores of words."""

    def __init__(self, field: Field):
        super().__init__()
        self.field = field

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        weight = self.field.weights.get
        score = self.field.bias + sum([weight(f, 0.0) for f in features(word)])
        if len(word) <= LONGEST:
            self[word] = score
        return score

    def tag(self, texts: list[str]) -> list[tuple[float, list[tuple[int, int]]]]:
        """Score and offending (start, end) character offsets of each text."""
        words = [t.split() for t in texts]
        scores = np.array(list(map(self.__getitem__, itertools.chain.from_iterable(words))))
        starts = chain_starts([len(w) for w in words])
        p = forward_backward(scores, starts, self.field.moves)[0] if len(scores) else scores
        out, at = [], 0
        for text, ws in zip(texts, words):
            own = p[at:at + len(ws)]
            at += len(ws)
            score = 1 / (1 + np.exp(-summary(own) @ self.field.document))
            out.append((float(score), spans(text, ws, own >= 0.5)))
        return out


def spans(text: str, words: list[str], toxic: np.ndarray) -> list[tuple[int, int]]:
    """Runs of toxic words as character offsets."""
    found: list[tuple[int, int]] = []
    if not toxic.any():
        return found
    at = 0
    for k, w in enumerate(words):
        at = text.index(w, at)
        if toxic[k]:
            if k and toxic[k - 1]:
                found[-1] = (found[-1][0], at + len(w))
            else:
                found.append((at, at + len(w)))
        at += len(w)
    return found


def held_out(key: str) -> F.Column:
    """Rows that no model learns from: a fifth, chosen by their key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          sample: dict[int, int] = SAMPLE) -> Field:
    """Fit on up to ``sample[label]`` documents of either label, in order of a hash.

    Held-out rows, rows without a label and null texts are not learnt from.
    Without any labels every document scores alike, below one half.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(key)).select(F.col(key).alias("_key"), "toxic")
    chosen = known.where(F.lit(False))
    for y, most in sample.items():
        chosen = chosen.union(known.where(F.col("toxic") == y).orderBy(F.xxhash64("_key"), "_key").limit(most))
    chosen = (
        docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text")).where("_text is not null")
        .join(F.broadcast(chosen), F.col("_doc") == F.col("_key")).select("_key", "_text", "toxic")
        .orderBy("_key", "_text").collect()
    )
    return fit([r["_text"] for r in chosen], [r["toxic"] for r in chosen])


def score_documents(docs: DataFrame, field: Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, score from 0 to 1, predicted (1 from a half on) and the toxic spans.

    A null text is scored as an empty one.  Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    taggers: list[Tagger] = []
    names = [key, "score", "predicted", "spans"]

    def work(batch: pa.RecordBatch):
        if not taggers:
            taggers.append(Tagger(shared.value))
        for part in slices(batch, 1, 1_000_000):
            tagged = taggers[0].tag([t or "" for t in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([
                part.column(0),
                pa.array([s for s, _ in tagged], pa.float64()),
                pa.array([int(s >= 0.5) for s, _ in tagged], pa.int32()),
                pa.array([[{"start": a, "end": b} for a, b in found] for _, found in tagged],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ], names)

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), work,
                    f"`{key}` {kind}, score double, predicted int, spans array<struct<start: long, end: long>>")


def drop_toxic(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """The rows whose text scores below one half, with the columns they came with."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    taggers: list[Tagger] = []
    at = docs.columns.index(text)

    def work(batch: pa.RecordBatch):
        if not taggers:
            taggers.append(Tagger(shared.value))
        for part in slices(batch, at, 1_000_000):
            tagged = taggers[0].tag([t or "" for t in part.column(at).to_pylist()])
            yield part.filter(pa.array([s < 0.5 for s, _ in tagged], pa.bool_()))

    return map_rows(docs, work, docs.schema)
