"""Ingest operators against a row-at-a-time Python version of the rules."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from habitat.operators import ingest
from habitat.schemas import ENVELOPE_SCHEMA
from tests import brute_force as B
from tests.oracle import normalise

TOPIC = "planet_discoveries"

# Made-up payloads covering every decoding and validation edge.
EDGE_PAYLOADS = [
    '{"Name": "Made-up A", "Num_Moons": 1, "Minerals": 10, "Gravity": 1.0, "Sunlight_Hours": 0, '
    '"Temperature": -500, "Rotation_Time": 1, "Water_Presence": 0, "Colonisable": 1}',
    '{"Name": "  Padded\\u3000", "Num_Moons": "2", "Minerals": 3.0, "Gravity": "1.5", '
    '"Sunlight_Hours": 24, "Temperature": NaN, "Rotation_Time": "1e2", "Water_Presence": 1, '
    '"Colonisable": 0, "id": 7}',
    '{"Name": "Frac", "Num_Moons": 1.5, "Minerals": -1, "Gravity": 0, "Sunlight_Hours": 24.1, '
    '"Temperature": 1, "Rotation_Time": -3, "Water_Presence": 2, "Colonisable": 3}',
    '{"Name": 12, "Num_Moons": true, "Minerals": "abc", "Gravity": NaN, "Sunlight_Hours": -0.1, '
    '"Temperature": Infinity, "Rotation_Time": 0, "Water_Presence": null, "Colonisable": "1"}',
    '{"Name": " \\t ", "Num_Moons": 3000000000, "Minerals": 1e2, "Gravity": -Infinity}',
    '{"Name": "' + "x" * 100 + '", "Num_Moons": 0, "Minerals": 0, "Gravity": 2.0, '
    '"Sunlight_Hours": 8, "Temperature": 20, "Rotation_Time": 12, "Water_Presence": 1, "Colonisable": 1}',
    '{"Name": "' + "y" * 100 + ' ", "Num_Moons": 0, "Minerals": 0, "Gravity": 2.0, '
    '"Sunlight_Hours": 8, "Temperature": 20, "Rotation_Time": 12, "Water_Presence": 1, "Colonisable": 1}',
    '{"name": "lower", "num_moons": 1}', '{"Name": null}', '{"Name": "a: NaN, b", "Gravity": NaN}',
    '{"Name": "q\\"NaN", "Gravity": 1}', "[1, 2]", '"text"', "Name=x;Gravity=1", "", None,
    '{"Name": "trunc', '{"a": 1}"', '{"Name": "Ünïcødé ✓", "Num_Moons": -0, "Minerals": 12345678901234567890}',
]


def _envelopes(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8"), TOPIC, 0, i, None, 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _pyrows(folder):
    return pq.read_table(os.path.join(folder, "planet_messages.parquet")).to_pylist()


def _check_decode(df, rows):
    expected = [(r["topic"], r["partition"], r["offset"], *B.decode(r["value"])) for r in rows]
    got = [tuple(x) for x in df.select(
        "topic", "partition", "offset", "Name", "Num_Moons", "Minerals", "Gravity",
        "Sunlight_Hours", "Temperature", "Rotation_Time", "Water_Presence", "Colonisable",
        "timestamp_reception", "source").collect()]
    assert normalise(got, 15) == normalise(expected, 15)


def _check_validate(df, rows):
    expected = Counter((r["topic"], r["partition"], r["offset"], tuple(B.validate(r["value"])))
                       for r in rows)
    got = Counter((r.topic, r.partition, r.offset, tuple(r.reasons)) for r in df.collect())
    assert got == expected
    assert all(r.accepted == (len(r.reasons) == 0) for r in df.collect())


def test_decode_edge_payloads(spark):
    env = _envelopes(spark, EDGE_PAYLOADS)
    rows = [{"topic": TOPIC, "partition": 0, "offset": i,
             "value": None if p is None else p.encode("utf-8")} for i, p in enumerate(EDGE_PAYLOADS)]
    _check_decode(ingest.decode_messages(env), rows)


def test_validate_edge_payloads(spark):
    env = _envelopes(spark, EDGE_PAYLOADS)
    rows = [{"topic": TOPIC, "partition": 0, "offset": i,
             "value": None if p is None else p.encode("utf-8")} for i, p in enumerate(EDGE_PAYLOADS)]
    _check_validate(ingest.validate_records(env), rows)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_decode_and_validate_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    env = spark.read.parquet(os.path.join(folder, "planet_messages.parquet"))
    rows = _pyrows(folder)
    _check_decode(ingest.decode_messages(env), rows)
    _check_validate(ingest.validate_records(env), rows)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_recognised_and_normalised(spark, request, which):
    folder = request.getfixturevalue(which)
    env = spark.read.parquet(os.path.join(folder, "planet_messages.parquet"))
    rows = _pyrows(folder)
    expected = Counter((r["topic"], r["partition"], r["offset"]) for r in rows
                       if (o := B.parse(r["value"])) is not None and "Name" in o)
    got = Counter((r.topic, r.partition, r.offset) for r in ingest.recognised_messages(env).collect())
    assert got == expected
    normal = ingest.normalize_records(env).collect()
    accepted = [r for r in rows if not B.validate(r["value"])]
    assert len(normal) == len(accepted)
    for r in normal:
        assert r.Name == r.Name.strip() and r.Name != ""
        assert r.timestamp_reception is not None
        assert r.source == ("dataset" if r.topic == "dataset_planets" else None)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_csv_cast_and_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = spark.read.parquet(os.path.join(folder, "planet_csv.parquet"))
    rows = pq.read_table(os.path.join(folder, "planet_csv.parquet")).to_pylist()
    expected = [(r["file_name"], r["line_no"], *B.csv_cast(r)) for r in rows]
    got = [tuple(x) for x in ingest.csv_typed_read(lines).collect()]
    assert normalise(got, 15) == normalise(expected, 15)
    counts = ingest.ingest_counts(lines).first()
    ok = sum(B.csv_accepted(r) for r in rows)
    assert (counts.total_processed, counts.success_count, counts.error_count) == (
        len(rows), ok, len(rows) - ok)


def test_publish_round_trip(spark, small_dir):
    """Decoding the published messages gives back the typed accepted rows."""
    lines = spark.read.parquet(os.path.join(small_dir, "planet_csv.parquet"))
    published = ingest.publish_records(lines)
    typed = ingest.accepted_csv_records(lines).select(*B.PLANET)
    env = published.selectExpr("key", "value", "topic", "0 AS partition",
                               "monotonically_increasing_id() AS offset",
                               "CAST(NULL AS TIMESTAMP) AS timestamp", "0 AS timestampType")
    decoded = ingest.decode_messages(env)
    assert normalise(decoded.select(*B.PLANET).collect(), 17) == normalise(typed.collect(), 17)
    assert decoded.where("source = 'dataset' AND timestamp_reception IS NULL").count() == typed.count()
    assert published.where("CAST(key AS STRING) = get_json_object(CAST(value AS STRING), '$.Name')").count() \
        == typed.count()


def test_topic_counts(spark, odd_dir):
    env = spark.read.parquet(os.path.join(odd_dir, "planet_messages.parquet"))
    rows = _pyrows(odd_dir)
    got = {r.topic: (r.readable_messages, r.end_offset_total, r.partitions)
           for r in ingest.topic_counts(env).collect()}
    for topic in {r["topic"] for r in rows}:
        pos = {(r["partition"], r["offset"]) for r in rows if r["topic"] == topic}
        parts = {p for p, _ in pos}
        ends = sum(max(o for p2, o in pos if p2 == p) + 1 for p in parts)
        assert got[topic] == (len(pos), ends, len(parts))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rejection_reasons(spark, request, which):
    folder = request.getfixturevalue(which)
    env = spark.read.parquet(os.path.join(folder, "planet_messages.parquet"))
    rows = _pyrows(folder)
    per_topic = Counter(r["topic"] for r in rows)
    counts = Counter((r["topic"], reason) for r in rows for reason in B.validate(r["value"]))
    got = {(r.topic, r.reason): (r.messages, r.share) for r in ingest.rejection_reasons(env).collect()}
    assert set(got) == set(counts)
    for key, n in counts.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(n / per_topic[key[0]])
