"""Unread messages, name suggestions and similar planets, against plain Python."""

from __future__ import annotations

from collections import defaultdict
from math import dist, isfinite
from statistics import stdev

import pytest

from habitat.operators import ingest, similar
from habitat.plans import ingest as ingest_q
from habitat.schemas import RAW_FEATURES


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def suggested(name: str, known: set[str]) -> tuple[str | None, int | None]:
    plain, digits = name.strip().casefold(), [c for c in name if c in "0123456789"]
    found = [(edits(plain, k.strip().casefold()), k) for k in known if [c for c in k if c in "0123456789"] == digits]
    distance, best = min(found, key=lambda f: (f[0], f[1].encode()), default=(3, None))
    return (best, distance) if distance <= 2 else (None, None)


@pytest.fixture(scope="module")
def latest(spark, odd_dir):
    return ingest_q.latest_record_per_name(spark, odd_dir).collect()


def test_suggestions_on_odd_tables(spark, odd_dir, latest):
    known = {r.Name for r in latest}
    requested = {r[0] for r in spark.read.parquet(f"{odd_dir}/planet_watchlist.parquet").select("requested_name").collect()}
    expected = {n: suggested(n, known) for n in requested - known - {None}}
    got = ingest_q.name_suggestions(spark, odd_dir).collect()
    assert {r.requested_name: (r.suggestion, r.distance) for r in got} == expected and len(got) == len(expected) > 0


def test_suggestions_for_odd_names(spark):
    known = {"", "a", "ab", "Straße 7", "Nova-12 b", "nova-12 c", "Nova-21 b", "ΟΔΟΣ", "x" * 900 + "1", "Kepler", "Keplerion"}
    asked = ["", " ", "b", "abc", "STRASSE 7", "Nova-12b", "oNva-12 b", "Nova-12 d", "Nova-13 b", "οδος", "y" + "x" * 899 + "1",
             "Keplre", "Keplerio", "epler n", "quite another", "ab", None, "b"]
    got = similar.suggest_names(spark.createDataFrame([(n,) for n in asked], "requested_name string"),
                                spark.createDataFrame([(n,) for n in known], "Name string")).collect()
    expected = {n: suggested(n, known) for n in set(asked) - known - {None}}
    assert {r.requested_name: (r.suggestion, r.distance) for r in got} == expected and len(got) == len(expected)


def test_unread_messages_on_odd_tables(spark, odd_dir):
    arrived = {(r.topic, r.partition, r.offset): r.batch for r in
               spark.read.parquet(f"{odd_dir}/message_arrivals.parquet").collect()}
    messages = {(r.topic, r.partition, r.offset): r.timestamp for r in
                spark.read.parquet(f"{odd_dir}/planet_messages.parquet").drop("key", "value").collect()}
    clock, expected = None, {}
    for batch in sorted({arrived[m] for m in messages if m in arrived}):
        clock = max(t for m, t in messages.items() if arrived.get(m, batch + 1) <= batch)
        waiting, read = defaultdict(list), defaultdict(int)
        for m, t in messages.items():
            read[m[:2]] += arrived.get(m) == batch
            if t <= clock and arrived.get(m, batch + 1) > batch:
                waiting[m[:2]].append(t)
        expected |= {(batch, *part): (n, len(waiting[part]), min(waiting[part], default=None)) for part, n in read.items()}
    got = ingest_q.unread_messages(spark, odd_dir).collect()
    assert {(r.batch, r.topic, r.partition): tuple(r)[3:] for r in got} == expected and len(got) == len(expected) > 0


@pytest.mark.parametrize("blocks", [(20_000, 2_000), (40, 15)])
def test_similar_planets_on_odd_tables(spark, odd_dir, latest, blocks, monkeypatch):
    monkeypatch.setattr(similar, "KNOWN_BLOCK", blocks[0])
    monkeypatch.setattr(similar, "ASKED_BLOCK", blocks[1])
    whole = lambda r: all(r[c] is not None and isfinite(r[c]) for c in RAW_FEATURES)
    known = [r for r in latest if whole(r)]
    spread = [stdev(r[c] for r in known) for c in RAW_FEATURES]
    place = lambda r: [r[c] / s for c, s in zip(RAW_FEATURES, spread) if s]
    expected = []
    for c in filter(whole, spark.read.parquet(f"{odd_dir}/candidate_planets.parquet").collect()):
        near = sorted((dist(place(c), place(k)), k.Name.encode()) for k in known if k.Name != c.Name)[:5]
        expected += [(c.candidate_id, i, pytest.approx(d)) for i, (d, _) in enumerate(near, 1)]
    got = ingest_q.similar_planets(spark, odd_dir).collect()
    rows = sorted((r.candidate_id, r.place, r.distance) for r in got)
    assert expected and rows == sorted(expected, key=lambda e: (e[0], e[1]))


def test_candidates_are_compared_with_near_cells_only(spark, monkeypatch):
    """Of 4,000 planets on a line each candidate needs few; 30 with equal measures are told apart by name."""
    compared, fields = spark.sparkContext.accumulator(0), "Name string, " + ", ".join(f"{c} double" for c in RAW_FEATURES)
    nearest = similar._nearest

    def counted(asked, known, *rest):
        compared.add(len(asked) * len(known))
        return nearest(asked, known, *rest)

    monkeypatch.setattr(similar, "KNOWN_BLOCK", 100)
    monkeypatch.setattr(similar, "_nearest", counted)
    at = {f"p{n:04}": float(max(n, 30)) for n in range(4_000)}
    planet = lambda name, x: (name, x, *[1.0] * (len(RAW_FEATURES) - 1))
    known = spark.createDataFrame([planet(*p) for p in at.items()], fields).selectExpr("*", "1 AS Colonisable")
    asked = {0: ("p0002", 29.0), 1: ("p2000", 2000.2), 2: ("new", 9e9), **{n: ("new", n * 7 + 0.3) for n in range(3, 500)}}
    rows = similar.similar_planets(spark.createDataFrame([(n, *planet(*a)) for n, a in asked.items()], "candidate_id long, " + fields),
                                   known).collect()
    expected = {(n, i): name for n, (own, x) in asked.items() for i, name in enumerate(
        sorted((k for k in at if k != own), key=lambda k: (abs(at[k] - x), k))[:5], 1)}
    assert {(r.candidate_id, r.place): r.Name for r in rows} == expected and len(rows) == len(expected)
    assert 0 < compared.value < len(asked) * len(at) / 10


def test_empty_tables(spark):
    names = spark.createDataFrame([], "requested_name string"), spark.createDataFrame([], "Name string")
    assert similar.suggest_names(*names).collect() == []
    known = ingest.latest_record_per_name(ingest.normalize_records(spark.createDataFrame(
        [], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")))
    candidates = spark.createDataFrame([], "candidate_id bigint, " + known.select("Name", *RAW_FEATURES)._jdf.schema().toDDL())
    assert similar.similar_planets(candidates, known).collect() == []
