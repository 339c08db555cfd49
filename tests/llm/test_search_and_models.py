"""Resampling, ranked search, the byte model and archives of several records a member, against plain Python."""

from __future__ import annotations

import collections
import gzip
import hashlib
import itertools
import math
import re
import time
import zlib

import numpy as np
import pytest

from habitat.llm import importance, language_model, lexical_search, warc

# Invented texts: empty, null, repeated, with capitals, signs, digits and very long words.
TEXTS = [None, "", " \t\n", "a", "The cat. The CAT, the dog!", "x" * 3000, "one " + "y" * 64 + " two " + "z" * 63,
         "été 42 [brackets] under_score `tick` Ünder ÉTÉ", "the cat sat on the mat " * 40, "the cat sat on the mat " * 40,
         " ".join(f"w{n % 70}" for n in range(500)), "\x00nul \x85 next　wide", "cat " * 25, "dog " * 25]
TARGETS = ["the cat sat", None, "w1 w2 w3 w69", "", "été 42", "unknown words only", "the cat sat"]
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall((text or "").encode())]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n long, key string")


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame(list(enumerate(TARGETS)), "item_id long, text string")


def features(text):
    words = terms(text)
    return [zlib.crc32(x) % importance.BUCKETS for x in words + [b" ".join(p) for p in zip(words, words[1:])]]


def test_draw_matches_a_plain_count(docs, targets):
    corpus = collections.Counter(itertools.chain(*map(features, TEXTS)))
    wanted = collections.Counter(itertools.chain(*map(features, TARGETS)))
    whole, other = corpus.total() + importance.BUCKETS, wanted.total() + importance.BUCKETS
    expected, drawn = {}, []
    for i, text in enumerate(TEXTS):
        own = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * whole / ((corpus[b] + 1) * other))) for b in own)
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight // max(len(own), 1) + math.floor(-1000 * math.log(-math.log(noise)))
        expected[i] = [len(own), weight // max(len(own), 1), score, None]
        if len(terms(text)) >= 20:
            drawn.append((-score, i))
    for rank, (_, i) in enumerate(sorted(drawn)[:50 * len(drawn) // 100], 1):
        expected[i][3] = rank
    got = {r.doc_id: list(r)[1:] for r in importance.draw_similar(docs, targets, percent=50).collect()}
    assert got == expected and any(e[3] for e in expected.values())
    assert importance.draw_similar(docs.limit(0), targets.limit(0)).count() == 0


def test_ranked_search_matches_a_full_scan(spark, docs, targets, monkeypatch):
    held = {i: collections.Counter(terms(t)) for i, t in enumerate(TEXTS) if terms(t)}
    n_docs, n_terms = len(held), sum(c.total() for c in held.values())
    frequency = collections.Counter(itertools.chain(*held.values()))
    expected = set()
    for item, text in enumerate(TARGETS):
        scores = []
        for i, own in held.items():
            size = 10 + 90 * own.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 8 * size)) for t in set(terms(text)) if t in own)
            scores += [(-score, i)] * (score > 0)
        expected |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:3], 1)}
    for opened, waiting in ((lexical_search.OPENED, lexical_search.WAITING), (1, 0)):  # best first, and deep first
        monkeypatch.setattr(lexical_search, "OPENED", opened)
        monkeypatch.setattr(lexical_search, "WAITING", waiting)
        assert {tuple(r) for r in lexical_search.rank_documents(docs, targets, k=3).collect()} == expected
    assert lexical_search.rank_documents(docs.limit(0), targets).count() == 0
    assert lexical_search.rank_documents(docs, targets.limit(0)).count() == 0


def test_search_leaves_hopeless_ranges_closed():
    rng = np.random.default_rng(1)
    docs = np.repeat(np.arange(4096), 5)
    term, value = rng.integers(0, 64, len(docs)), rng.integers(1, 50, len(docs))
    pairs, at = np.unique(term * 4096 + docs, return_index=True)
    value[at[docs[at] == 77]] = 5_000
    treap = lexical_search.Treap(pairs // 4096, pairs % 4096, value[at])
    opened = []
    halves = treap.halves
    treap.halves = lambda nodes, bits: opened.append(len(nodes)) or halves(nodes, bits)
    own = np.unique(term[docs == 77])
    assert treap.best(own, np.arange(4096), 1, [])[0][1] == 77
    assert sum(opened) < 4096


def test_unigram_scores_match_a_plain_count(docs):
    unseen = language_model.held_out("doc_id")
    low = str.maketrans({chr(b): chr(b + 32) for b in range(65, 91)})
    words = {i: [*WORD.findall((t or "").translate(low)), None] for i, t in enumerate(TEXTS)}
    held = {i for i in words if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = collections.Counter(itertools.chain(*(w for i, w in words.items() if i not in held)))
    total = counts.total()
    got = language_model.score_documents(docs, unseen).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id in held, len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert language_model.score_documents(docs.limit(0), unseen).count() == 0


def test_predictions_of_a_context_add_up_to_one():
    bodies = [b"the cat sat on the mat", b"the dog ate the cat", b""]
    strings, counts = (x.to_numpy() for x in language_model.count_strings([True] * 3, bodies))
    pairs = np.bincount(strings & 0xFFFF, counts, 1 << 16).astype(np.int64)
    for text in (b"the c", b"zzthe", b"zzzzz"):  # a known context, one known in part, an unknown one
        context = int.from_bytes(text, "big") << 8
        every = np.array([context | b for b in range(256)])
        asked = np.setdiff1d(every, strings)
        both = np.concatenate([strings, asked])
        logs = language_model.predict(both, np.append(counts, np.zeros(len(asked), np.int64)), pairs)
        assert (10 ** logs[np.isin(both, every)]).sum() == pytest.approx(1)


def test_held_out_texts_are_likelier_than_shuffled_ones(spark):
    rng = np.random.default_rng(3)
    parts = ["tha", "ler", "ino", "est", "ou", "re"]  # made-up words of a few syllables
    words = ["".join(rng.choice(parts, 3)) for _ in range(300)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(200)]
    mixed = ["".join(rng.permutation(list(t))) for t in texts[:50]]
    rows = [(i, t, i < 50) for i, t in enumerate(texts)] + [(1000 + i, t, True) for i, t in enumerate(mixed)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fresh boolean")
    score = {r.doc_id: r.score for r in language_model.score_documents(frame, frame["fresh"]).collect()}
    assert all(score[i] > score[1000 + i] / 2 for i in range(50))


def test_all_records_of_a_member_are_read():
    plain = [gzip.decompress(warc.record(i, "u", f"payload {i} ".encode() * 20, None, "2026-01-01T00:00:00Z"))
             for i in range(6)]
    damaged = plain[3].replace(b"payload 3", b"PAYLOAD 3", 1)  # made up for the test: a wrong digest
    data = gzip.compress(b"".join(plain[:3])) + gzip.compress(damaged + plain[4]) + gzip.compress(plain[5])
    ids = [f.headers.get("warc-record-id") for f in warc.salvage(data)]
    assert ids == ["<urn:page:0>", "<urn:page:1>", "<urn:page:2>", "<urn:page:4>", None, "<urn:page:5>"]
    cut = gzip.compress(b"".join(plain))[:-20]  # the end of a whole archive is missing
    assert [f.problem for f in warc.salvage(cut)][-1] == "cut-off member"


def test_reading_time_follows_the_archive():
    one = warc.record(1, "u", bytes(range(256)) * 8, None, "2026-01-01T00:00:00Z")

    def seconds(n):
        began = time.process_time()
        assert sum(1 for _ in warc.salvage(one * n)) == n
        return time.process_time() - began

    assert seconds(20_000) < 12 * max(seconds(2_000), seconds(2_000))
