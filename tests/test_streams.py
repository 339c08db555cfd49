"""Streams equal their batch counterparts, restarts add nothing, and the
watermark drops only rows behind it."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime

import pytest

from habitat.operators import ingest, scoring, summaries
from habitat.operators.windows import window_stats
from habitat.schemas import ENVELOPE_SCHEMA
from habitat.sinks.files import write_batch
from habitat.streaming import jobs
from habitat.sources.messages import envelope_file_stream
from tests.oracle import normalise


def test_classifier_stream_equals_batch_and_restarts_cleanly(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="classifier-")
    path = jobs.run_classifier(envelope_file_stream(spark, odd_dir), out)
    first = spark.read.parquet(path).drop("processing_time")
    env = spark.read.parquet(os.path.join(odd_dir, "planet_messages.parquet"))
    batch = scoring.classify(ingest.normalize_records(env.where("topic = 'planet_discoveries'")))
    batch = batch.select(*first.columns)
    assert normalise(first.collect()) == normalise(batch.collect())
    jobs.run_classifier(envelope_file_stream(spark, odd_dir), out)
    assert spark.read.parquet(path).count() == first.count()
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.count() + first.count() == env.where("topic = 'planet_discoveries'").count()


def test_feed_summary_stream_equals_batch(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="feed-")
    path = jobs.run_feed_summary(envelope_file_stream(spark, odd_dir), out)
    env = spark.read.parquet(os.path.join(odd_dir, "planet_messages.parquet"))
    batch = summaries.feed_summary(ingest.recognised_records(env))
    assert normalise(spark.read.parquet(path).collect()) == normalise(batch.collect())


def test_windows_single_batch_equal_batch(spark, small_dir):
    out = tempfile.mkdtemp(prefix="windows-")
    updates = jobs.run_discovery_windows(envelope_file_stream(spark, small_dir), out)
    final = jobs.final_window_versions(spark.read.parquet(updates))
    env = spark.read.parquet(os.path.join(small_dir, "planet_messages.parquet"))
    batch = window_stats(ingest.decode_legacy_messages(env.where("topic = 'planet_discoveries'")))
    assert normalise(final.select(*batch.columns).collect()) == normalise(batch.collect())


def test_a_restart_between_two_writes_loses_and_repeats_nothing(spark, odd_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="fanout-")
    written = []

    def broken(df, path, batch_id):
        written.append(path)
        if path.endswith("quarantine"):
            raise RuntimeError("disk full")  # made up for the test
        write_batch(df, path, batch_id)

    monkeypatch.setattr(jobs, "write_batch", broken)
    with pytest.raises(Exception, match="disk full"):
        jobs.start_fanout(envelope_file_stream(spark, odd_dir), out).awaitTermination()
    assert f"{out}/classified" in written and not os.path.exists(f"{out}/quarantine")
    monkeypatch.undo()
    for _ in range(2):  # the second start finds nothing new
        jobs.start_fanout(envelope_file_stream(spark, odd_dir), out).awaitTermination()
    env = spark.read.parquet(os.path.join(odd_dir, "planet_messages.parquet")).where("topic = 'planet_discoveries'")
    inspected = ingest.inspect_messages(env)
    for name, want in (("classified", inspected.where("accepted")), ("quarantine", inspected.where("NOT accepted")),
                       ("raw", ingest.decode_legacy_messages(env))):
        got = spark.read.parquet(f"{out}/{name}").select("partition", "offset").collect()
        assert sorted(got) == sorted(want.select("partition", "offset").collect()), name


def test_no_windows_without_legacy_messages(spark):
    src, out = tempfile.mkdtemp(prefix="plain-src-"), tempfile.mkdtemp(prefix="plain-out-")
    plain = (None, b'{"Name": "A"}', "planet_discoveries", 0, 0, datetime(2026, 3, 2), 0)  # made up for the test
    spark.createDataFrame([plain], ENVELOPE_SCHEMA).write.parquet(f"{src}/planet_messages.parquet")
    updates = jobs.run_discovery_windows(envelope_file_stream(spark, src), out)
    assert jobs.final_window_versions(jobs.window_updates(spark, updates)).count() == 0


def test_escaped_keys_are_found_in_the_legacy_layout(spark):
    bodies = [b'{"nom": "A"}', b'{"\\u006eom": "B"}', b'{"Name": "nom"}', None]  # made up for the test
    rows = [(None, b, "planet_discoveries", 0, i, datetime(2026, 3, 2), 0) for i, b in enumerate(bodies)]
    found = ingest.decode_legacy_messages(spark.createDataFrame(rows, ENVELOPE_SCHEMA))
    assert sorted(r.nom for r in found.collect()) == ["A", "B"]


def _legacy(i: int, minute: int) -> tuple:
    # Made-up legacy message at 00:<minute>.
    body = ('{"id": "x%d", "nom": "N%d", "masse": 1.0, "type": "terrestre", "statut": "confirmée"}'
            % (i, i)).encode("utf-8")
    return (None, body, "planet_discoveries", 0, i, datetime(2026, 3, 2, 0, minute), 0)


def test_watermark_drops_only_rows_behind_it(spark):
    src = tempfile.mkdtemp(prefix="late-src-")
    out = tempfile.mkdtemp(prefix="late-out-")
    batches = [[(0, 1), (1, 30)], [(2, 31)], [(3, 2), (4, 22)]]
    for n, rows in enumerate(batches):
        df = spark.createDataFrame([_legacy(i, m) for i, m in rows], ENVELOPE_SCHEMA)
        df.coalesce(1).write.parquet(f"{src}/part{n}")
        for f in os.listdir(f"{src}/part{n}"):
            if f.endswith(".parquet"):
                os.rename(f"{src}/part{n}/{f}", f"{src}/planet_messages.parquet.{n}")
        time.sleep(1.1)
    stream = (spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("pathGlobFilter", "planet_messages.parquet.*").parquet(src))
    updates = jobs.run_discovery_windows(stream, out)
    final = {r.window_start.minute: r["count"] for r in
             jobs.final_window_versions(spark.read.parquet(updates)).collect()}
    # 00:02 arrives after the watermark passed 00:20 and is dropped; 00:22 is kept.
    assert final == {0: 1, 20: 1, 30: 2}
