"""Behaviour on inputs that are damaged, extreme or spread over many files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from habitat.operators import  ingest
from habitat.schemas import ENVELOPE_SCHEMA, PLANET_FIELDS, PLANET_SCHEMA, TOPIC_SINGLE
from habitat.sources.messages import envelope_file_stream
from habitat.streaming import jobs as streams

# An invented planet record.
GOOD = {"Name": "Testa", "Num_Moons": 1, "Minerals": 5, "Gravity": 1.0, "Sunlight_Hours": 9.0,
        "Temperature": 3.5, "Rotation_Time": 20.0, "Water_Presence": 1, "Colonisable": 0,
        "timestamp_reception": None}


def messages(spark, *texts: str):
    rows = [(None, bytearray(t.encode()), TOPIC_SINGLE, 0, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    return df.withColumns({"timestamp": F.timestamp_seconds(F.lit(0)), "timestampType": F.lit(0)}).to(ENVELOPE_SCHEMA)


def test_very_long_strings_are_rejected_not_fatal(spark):
    long = [json.dumps(GOOD | {"Name": "x" * 1_000_000}), json.dumps(GOOD | {"Name": "é" * 100_000}),
            json.dumps(GOOD | {"Name": "y" * 50_000})[:-9] + " NaN}"]
    got = {r["offset"]: r["reasons"] for r in ingest.validate_records(messages(spark, *long)).collect()}
    assert got[0] == got[1] == ["range:Name"]
    assert got[2]


def test_text_after_the_object_is_malformed(spark):
    good = json.dumps(GOOD)
    texts = [good, good + "}", good + " garbage}", good + " " + good, good + "] {}", f" {good} ", good + "," + good]
    rows = ingest.validate_records(messages(spark, *texts)).orderBy("offset").collect()
    assert [r["reasons"] == ["malformed"] for r in rows] == [False, True, True, True, True, False, True]


def test_numbers_that_are_not_finite_survive_publishing(spark):
    values = [("Nana", 1, 2, float("inf"), 3.0, float("nan"), 4.0, 1, 0),
              ('"Gravity":"NaN"', 1, 2, 1.5, 3.0, float("-inf"), 4.0, 1, 0)]
    sent = ingest.encode_records(spark.createDataFrame(values, PLANET_SCHEMA), TOPIC_SINGLE)
    texts = [bytes(r["value"]).decode() for r in sent.collect()]
    back = ingest.decode_messages(messages(spark, *texts)).orderBy("offset").select(*PLANET_FIELDS).collect()
    assert [repr(tuple(r)) for r in back] == [repr(v) for v in values]


@pytest.mark.parametrize("parts", [1, 3])
def test_a_dump_streams_alike_as_file_and_folder(spark, tmp_path, parts):
    rows = messages(spark, *[json.dumps(GOOD | {"Minerals": n}) for n in range(9)])
    rows.repartition(parts).write.parquet(str(tmp_path / "in" / "planet_messages.parquet"))
    out = streams.run_classifier(envelope_file_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"),
                                 console_preview=True)
    assert spark.read.parquet(out).count() == 9


def test_a_failed_stream_stops_its_siblings_only(spark, tmp_path):
    messages(spark, json.dumps(GOOD)).write.parquet(str(tmp_path / "planet_messages.parquet"))
    source = envelope_file_stream(spark, str(tmp_path))

    def fail(batch, number):
        raise ValueError("made to fail")

    def start(name, work):
        return source.writeStream.foreachBatch(work).option("checkpointLocation", str(tmp_path / name)).start()

    other, sibling = start("other", lambda b, n: None), start("sibling", lambda b, n: None)
    with pytest.raises(Exception, match="made to fail"):
        streams.await_all([start("failing", fail), sibling])
    assert not sibling.isActive and other.isActive
    other.stop()
