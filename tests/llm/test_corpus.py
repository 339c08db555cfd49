"""Corpus operators against brute force, exact round trips and made-up odd rows."""

from __future__ import annotations

import collections
import gzip
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from habitat.llm import (bpe, html_text, near_duplicates, packing, quality, repeats, shards, toxicity, vector_search,
                         warc)

# Invented texts: empty, null, very long, repeated, with odd white space and signs.
WORDS = [f"w{n}" for n in range(400)]
LONG = " ".join(WORDS)
ODD = [None, "", " ", "a", "\n\n", "x" * 3000, LONG, LONG, LONG.replace("w7 ", "changed "), "For " * 900,
       "é ü\t日本\x00 \x1f end", "the cat sat on the mat\nthe cat sat on the mat\n the dog", LONG[::-1],
       LONG[:500] + " tail " + LONG[900:1500], "<|endoftext|> # * $ % & | < >", "  two   spaces \r\n x  ", "-" * 200, "-" * 250]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with repeated rows and columns whose names the operators use themselves."""
    rows = [(i, t, "en", None, i) for i, t in enumerate(ODD)] + [(7, LONG, "en", None, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string, n_chars long, id long")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures_match_a_plain_count(docs):
    got = by_id(quality.measure(docs).select("doc_id", "quality.*"))
    for i, text in enumerate(ODD):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, i
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.measure(docs.limit(0)).count() == 0


def test_clean_texts_of_other_languages_are_kept(spark):
    texts = {  # made up for the test; a number after every two words keeps them from repeating
        "ru": "дом стоит у реки рядом лес", "el": "το σπίτι είναι κοντά στο ποτάμι", "ar": "البيت قريب من النهر",
        "zh": "房子在河边旁边有一片安静的小树林 那里的人们每天早上都去散步", "pl": "dom nie jest daleko od rzeki",
        "caps": "THE HOUSE STANDS NEAR", "list": "pump valve pipe steel"}
    rows = []
    for name, text in texts.items():
        words = text.split() * 30
        rows.append((name, " ".join(f"{a} {b} {n}" for n, (a, b) in enumerate(zip(words[::2], words[1::2])))))
    got = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == set(texts) - {"list"}


def test_encoding_equals_the_library_and_decodes_back(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = by_id(bpe.encode_documents(docs, with_ids=True))
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_windows_hold_every_id_once(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    windows, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs.dropDuplicates(["doc_id"])).collect():
        windows[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    for i, text in enumerate(ODD):
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)


def test_differencing_adds_windows_until_they_fit():
    dealt = packing.balance([600] * 5, 1024)
    assert len(dealt) == 5 and sorted(i for w in dealt for i in w) == list(range(5))
    sums = [sum(w) for w in ([s for i, s in enumerate([8, 7, 6, 5, 4]) if i in part] for part in packing.difference([8, 7, 6, 5, 4], 2))]
    assert sorted(sums) == [14, 16]


def test_repeated_bytes_match_brute_force(docs, monkeypatch):
    texts = [(t or "").encode() for t in ODD] + [LONG.encode()]
    seen = collections.Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for crowd in (repeats.CROWD, 1):
        monkeypatch.setattr(repeats, "CROWD", crowd)
        got = by_id(repeats.repeat_report(docs))
        for i, t in enumerate(texts[:len(ODD)]):
            gone = np.zeros(len(t) + 1, bool)
            for k in range(len(t) - 199):
                if seen[t[k:k + 200]] > 1:
                    gone[k:k + 200] = True
            kept = np.frombuffer(t, np.uint8)[~gone[:-1]].tobytes()
            runs = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
            assert tuple(got[i])[1:] == (len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()), i
    assert repeats.remove_repeats(docs).columns == docs.columns
    assert repeats.repeat_report(docs.limit(0)).count() == 0


def test_signatures_agree_like_weighted_sets():
    rng = np.random.default_rng(3)
    element, one = rng.integers(0, 2**63, 300).astype(np.uint64), rng.integers(1, 9, 300).astype(float)
    other = np.where(rng.random(300) < 0.4, rng.integers(1, 9, 300), one)
    found = near_duplicates.signatures(np.repeat([0, 1], 300), np.tile(element, 2), np.append(one, other), 2, 4000)
    assert abs((found[0] == found[1]).mean() - np.minimum(one, other).sum() / np.maximum(one, other).sum()) < 0.04


def test_near_duplicates_share_a_class(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    rows = near_duplicates.classes(docs).collect()
    got = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == len(ODD) + 1
    assert got[6] == got[7] == got[8] == 6 and got[5] == 5 and got[12] == 12
    kept = sorted(r.doc_id for r in near_duplicates.keep_one(docs).collect())
    assert kept == sorted(set(got.values()))
    assert near_duplicates.classes(docs.limit(0)).count() == 0


def test_word_probabilities_match_enumeration():
    rng = np.random.default_rng(5)
    scores, moves = rng.normal(size=7), rng.normal(size=(2, 2))
    total, toxic = 0.0, np.zeros(7)
    for n in range(2**7):
        y = np.array([n >> k & 1 for k in range(7)])
        weight = np.exp(scores @ y + sum(moves[a, b] for a, b in zip(y, y[1:])))
        total, toxic = total + weight, toxic + weight * y
    starts = np.arange(7) == 0
    assert np.allclose(toxicity.forward_backward(scores, starts, moves)[0], toxic / total)


def test_toxic_documents_are_told_apart(spark, small_dir, docs):
    table, labels = (spark.read.parquet(f"{small_dir}/../sf0.1/{t}.parquet") for t in ("documents", "labels"))
    field = toxicity.train(table, labels)
    scored = toxicity.score_documents(table.where(toxicity.held_out("doc_id")), field).join(labels, "doc_id")
    rows = scored.where("toxic is not null").select("predicted", "toxic").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.96
    assert toxicity.score_documents(docs, field).count() == len(ODD) + 1
    assert toxicity.drop_toxic(docs, field).columns == docs.columns
    text = "What an idiot, they said"
    (_, [(a, b)]), = toxicity.Tagger(field).tag([text])
    assert text[a:b].startswith("idiot")


def test_shards_fill_evenly(docs):
    rows = shards.assign_shards(docs, 4).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len((ODD[r.doc_id] or "").encode()) + 1
        assert r.text_crc32 == zlib.crc32((ODD[r.doc_id] or "").encode())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(len(slots[s]) for s in range(4)) <= 1


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_CELL", 4)
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 60)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(200, 6)))]
    rows += [(300 + i, [0.5] * 6) for i in range(90)]  # many equal vectors
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    data = vector_search.whole_vectors(table, "vec_id", "embedding")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in
           vector_search.top_products(data.where("id % 10 = 0"), data).collect()}
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows}
    for q in [i for i in whole if i % 10 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_archives_round_trip(spark, tmp_path):
    body = "<p>" + "same " * 40
    pages = [(1, "http://a.example/x y", body), (2, None, body), (3, "u", "tiny"), (4, "u", "tiny"), (5, "u", None),
             (6, "u", "WARC/1.1\r\n\r\n" * 20), (0, "u", "é" * 9000), (7, "u", "large " * 2_800_000), (8, "u", "last")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w"), with_payload=True).collect()}
    assert len(got) == len(pages) and all(r.problem is None for r in got.values())
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 1) if i == 2 else ("response", None))


def test_damaged_archives_are_salvaged():
    made = [warc.record(i, "u", f"payload {i} ".encode() * 30, None, "2026-01-01T00:00:00Z") for i in range(5)]
    broken = bytearray(made[1])
    broken[40] ^= 255  # deliberately corrupted
    data = made[0] + bytes(broken) + b"noise" + gzip.decompress(made[2]) + made[3] + made[4][:-20]
    found = list(warc.salvage(data))
    assert [f.headers.get("warc-record-id") for f in found] == ["<urn:page:0>", None, "<urn:page:2>", "<urn:page:3>", None]
    assert sum(f.length for f in found) == len(data)
    assert (found[1].offset, found[1].length) == (len(made[0]), len(made[1]) + 5)


@pytest.mark.parametrize("html, text", [
    ("", ""), ("<p>a<p>b", "a\n\nb"), ("a<br>b  c\n d", "a\nb c d"), ("<div>x</div>y", "x\ny"),
    ("<head><title>t</title></head><script>s<b></script>v &amp; w", "v & w"),
    ("<p hidden>no<p style='display: none'>no</p><!-- no -->yes", "yes"),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>", "- a\n  - b\n- c"), ("<ol start=3><li>a<li>b</ol>", "3. a\n4. b"),
    ("<table><tr><th>n<th>long<tr><td>wide one<td>2</table>", "n         long\nwide one  2"),
    ("<pre>a  b\n c</pre>", "a  b\n c"), ("<b><i>x</b>y", "xy"), ("a < b <", "a < b <"),
])
def test_pages_are_laid_out(html, text):
    assert html_text.visible_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("a<svg>" + "<path d='M0 0'/>" * 300 + "</svg>b", "ab"), ("a<svg>" + "<g>" * 300 + "</svg>b", "ab"),
    ("a<svg><style/><title/><path/></svg>b", "ab"), ("a<svg/>b<math/>c", "abc"),
    ("a<svg><path><div>b</div>", "a\nb"), ("<div hidden>" + "<i>" * 300 + "x</div>b", "b"),
])
def test_text_after_drawings_is_kept(html, text):
    assert html_text.visible_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<table><tr><td>a</td><form><td>b</td></form></tr></table>", "a  b"),
    ("<table><tr><td>a</td><a href=x><td>b</td></a></tr></table>", "a  b"),
    ("<table><tr><td>a</td>beside<td>b</table>", "beside\na  b"),
    ("<table><tr><td>1</td></tr><form><tr><td>2</td></tr></form></table>", "1\n2"),
    ("x <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>tex</annotation></math>", "x a=2"),
    ("<svg><title>t</title><text>Jan</text><text>Feb</text><defs><text>d</text></defs></svg>", "Jan Feb"),
    ("<p>Size <select><option>S<option selected>M</select> left", "Size M left"),
    ("<select><option disabled>pick<option>S<option>M</select>", "S"), ("<select multiple><option>a<option>b</select>", "a\nb"),
])
def test_text_in_tables_drawings_and_lists_is_kept(html, text):
    assert html_text.visible_text(html).strip() == text


@pytest.mark.parametrize("html, text", [
    ("""<p class="a"">first</p><p class="b"">second</p>""", "first\n\nsecond"),
    ("""<p class='a''>first</p><p "b>second</p>""", "first\n\nsecond"), ("""<a title = "x > y" b='>'>z</a>""", "z"),
    ("""<a href="x>y</a>""", "y"), ("""<p title="a"hidden>no</p><p title=it's>yes""", "yes"),
])
def test_stray_quotes_end_with_their_tag(html, text):
    assert html_text.visible_text(html) == text


def test_deep_and_broken_pages_end():
    assert html_text.visible_text("<div>" * 3000 + "x") == "x"
    assert html_text.visible_text("<a href='" * 2000) is not None
