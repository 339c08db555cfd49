"""Newest record per name and many-name profiles against a Python version."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from habitat.plans import ingest as ingest_q
from habitat.plans import streams as streams_q
from tests import brute_force as B
from tests.oracle import normalise


def _records(folder):
    rows = pq.read_table(os.path.join(folder, "planet_messages.parquet")).to_pylist()
    out = []
    for r in rows:
        if B.validate(r["value"]):
            continue
        obj = B.parse(r["value"])
        rec = {"Name": obj["Name"].strip()}
        for f in B.PLANET[1:]:
            rec[f] = B.lenient_int(obj[f]) if f in B.INTS else B.lenient_float(obj[f])
        rec.update(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                   ts=r["timestamp"].replace(tzinfo=None),
                   source="dataset" if r["topic"] == "dataset_planets" else None)
        out.append(rec)
    return out


def _newest(records):
    best, count = {}, {}
    for r in records:
        key = (r["ts"], r["offset"], r["partition"], r["topic"])
        count[r["Name"]] = count.get(r["Name"], 0) + 1
        if r["Name"] not in best or key > best[r["Name"]][0]:
            best[r["Name"]] = (key, r)
    return {n: (v[1], count[n]) for n, v in best.items()}


def _in(x, lo, hi):
    return x is not None and not math.isnan(x) and lo <= x <= hi


def _score(r):
    return ((20 if _in(r["Temperature"], 0, 40) else 0) + (25 if _in(r["Gravity"], 0.8, 1.2) else 0)
            + (30 if r["Water_Presence"] == 1 else 0) + (15 if _in(r["Sunlight_Hours"], 10, 14) else 0)
            + (10 if r["Minerals"] is not None and r["Minerals"] > 500 else 5))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_latest_record_per_name(spark, request, which):
    folder = request.getfixturevalue(which)
    newest = _newest(_records(folder))
    expected = [(n, *[r[f] for f in B.PLANET[1:]], r["source"], r["ts"], r["topic"], r["partition"],
                 r["offset"], c) for n, (r, c) in newest.items()]
    got = ingest_q.latest_record_per_name(spark, folder).collect()
    assert normalise(got, 15) == normalise(expected, 15)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_planet_profile_lookup(spark, request, which):
    folder = request.getfixturevalue(which)
    newest = {n: r for n, (r, _) in _newest(_records(folder)).items()}
    board = sorted(newest, key=lambda n: (-_score(newest[n]), n))[:10]
    watch = pq.read_table(os.path.join(folder, "planet_watchlist.parquet")).to_pylist()
    names = {w["requested_name"] for w in watch if w["requested_name"] is not None}
    got = {r.requested_name: r for r in streams_q.planet_profile_lookup(spark, folder).collect()}
    assert set(got) == names & set(newest)
    for n, r in got.items():
        assert r.score_colonisation == _score(newest[n])
        assert r.rang == (board.index(n) + 1 if n in board else None)
        assert r.Minerals == newest[n]["Minerals"]
