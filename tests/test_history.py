"""Planet versions, run changes, bulk-load gaps, the live board and the lasting
streams, against row-at-a-time Python on the odd tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from habitat.operators import history, ingest, scoring
from habitat.plans import ingest as ingest_q
from habitat.plans import snapshot as snapshot_q
from habitat.plans import streams as streams_q
from habitat.schemas import ENVELOPE_SCHEMA, PLANET_FIELDS
from habitat.session import checkpoint_dir
from habitat.sources import csv
from habitat.sources.messages import envelope_file_stream
from habitat.streaming import current_planets, jobs

MEASURES = PLANET_FIELDS[1:]


def _plain(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    env = spark.read.parquet(os.path.join(odd_dir, "planet_messages.parquet"))
    return ingest.normalize_records(env).collect()


def _newest(rows):
    """The newest record of each name."""
    best = {}
    for r in rows:
        key = (r.kafka_timestamp, r.offset, r.partition, r.topic)
        if r.Name not in best or key > best[r.Name][0]:
            best[r.Name] = (key, r)
    return {name: r for name, (_, r) in best.items()}


def test_planet_history_equals_a_walk_through_each_name(spark, odd_dir, records):
    by_name = defaultdict(dict)
    for r in sorted(records, key=lambda r: (r.kafka_timestamp, r.offset, r.partition, r.topic)):
        by_name[r.Name][r.kafka_timestamp] = tuple(_plain(r[c]) for c in MEASURES)
    expected = set()
    for name, moments in by_name.items():
        starts = []
        for time, values in sorted(moments.items()):
            if not starts or starts[-1][1] != values:
                starts.append((time, values))
        ends = [t for t, _ in starts[1:]] + [None]
        expected |= {(name, *v, t, end, end is None) for (t, v), end in zip(starts, ends)}
    got = [tuple(map(_plain, r)) for r in ingest_q.planet_history(spark, odd_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_run_changes(spark):
    checkpoint_dir(spark)
    cold, warm = (1, 100, 1.0, 10.0, -100.0, 24.0, 0, 0), (1, 900, 1.0, 10.0, 15.0, 24.0, 1, 0)
    rows = [("r1", "up", *cold), ("r2", "up", *warm), ("r1", "down", *warm), ("r2", "down", *cold),
            ("r1", "gone", *cold), ("r2", "new", *cold), ("r2", "new", *warm), ("r1", "same", *cold),
            ("r2", "same", *cold), ("r3", "unfinished", *cold), ("r2", None, *cold)]
    schema = ("run_id string, Name string, Num_Moons int, Minerals int, Gravity double, Sunlight_Hours double, "
              "Temperature double, Rotation_Time double, Water_Presence int, Colonisable int")
    df = spark.createDataFrame(rows, schema)
    got = {r.Name: r for r in history.run_changes(df, "r1", "r2").collect()}
    assert {name: r.change for name, r in got.items()} == {n: n for n in ("up", "down", "gone", "new", "same")}
    assert (got["new"].rows_before, got["new"].rows_after, got["new"].score_before) == (0, 2, None)
    assert {r.change for r in history.run_changes(df, None, "r1").collect()} == {"new"}
    assert history.run_changes(df, None, None).count() == 0


def test_run_changes_covers_both_latest_runs(spark, odd_dir):
    runs = sorted({r.run_id for r in spark.read.parquet(f"{odd_dir}/run_manifest.parquet").collect()})[-2:]
    rows = spark.read.parquet(f"{odd_dir}/snapshot_planets.parquet").where(F.col("run_id").isin(runs)).collect()
    counts = Counter((r.Name, r.run_id) for r in rows if r.Name is not None)
    got = snapshot_q.run_changes(spark, odd_dir).collect()
    assert {(r.Name, r.rows_before, r.rows_after) for r in got} == {
        (name, counts[name, runs[0]], counts[name, runs[1]]) for name, _ in counts}


def test_bulk_load_reconciliation(spark, odd_dir, records):
    lines = ingest.accepted_csv_records(spark.read.parquet(f"{odd_dir}/planet_csv.parquet")).collect()
    sent = Counter(r.Name for r in lines)
    arrived = Counter(name for name, _, _ in {
        (r.Name, r.partition, r.offset) for r in records if r.topic == "dataset_planets"})
    got = {tuple(r) for r in ingest_q.bulk_load_reconciliation(spark, odd_dir).collect()}
    assert got == {(n, sent[n], arrived[n], max(0, sent[n] - arrived[n])) for n in sent | arrived}


def test_csv_files_keep_lines_quotes_and_columns(spark):
    checkpoint_dir(spark)
    folder = tempfile.mkdtemp(prefix="csv-")
    good = "3,500,1.0,12.0,15.0,24.0,1,1"
    # Made-up lines: doubled quotes, a backslash, line breaks inside quotes, a blank line.
    text = ("Name," + ",".join(MEASURES) + "\n"
            + f'"Ko ""B"", 1",{good}\nback\\slash,{good}\n"two\n\nlines",{good}\n\n  pad ,{good}\n'
            + f'"",{good}\nlast,1.5,500,1.0,12.0,15.0,24.0,1,1')
    with open(f"{folder}/a+b c.csv", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    with open(f"{folder}/turned.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff" + ",".join([*MEASURES, "extra", "Name"]) + f"\r\n{good},x,Orva\r\n")
    expected = {("a+b c.csv", 2, 'Ko "B", 1', True), ("a+b c.csv", 3, "back\\slash", True),
                ("a+b c.csv", 4, "two\n\nlines", True), ("a+b c.csv", 5, "  pad ", True),
                ("a+b c.csv", 6, None, False), ("a+b c.csv", 7, "last", False), ("turned.csv", 2, "Orva", True)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "40b"):  # small blocks start inside fields and records
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = ingest_q.csv_file_load(spark, folder).collect()
            assert {(r.file_name, r.line_no, r.Name, r.loadable) for r in got} == expected and len(got) == 7
            assert {r.Gravity for r in got} == {"1.0"}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_missing_quote_costs_one_record(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="damaged-")
    good = '"3","500","1.0","12.0","15.0","24.0","1","1"'
    plain = "3,500,1.0,12.0,15.0,24.0,1,1"
    # Made-up lines: missing quotes, doubled quotes, records of several lines, one of which holds a whole record.
    lines = ["Name," + ",".join(MEASURES), f'"A",{good}', f'"B",{good}'[:-1], f'"C ""x""",{good}', f"D,{plain}",
             '"two', f"inner,{plain}", f'lines",{good}', "", f'"E,{good}', f'"F",{good}', f'"open",{good}'[:-1]]
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    expected = {(2, "A", None), (3, None, lines[2]), (4, 'C "x"', None), (5, "D", None),
                (6, f"two\ninner,{plain}\nlines", None), (9, None, ""), (10, None, lines[9]), (11, "F", None),
                (12, None, lines[11])}
    for chunk in (100_000, 4):  # small chunks end inside records
        monkeypatch.setattr(csv, "CHUNK", chunk)
        monkeypatch.setattr(csv, "LONGEST", min(chunk, 1_000))
        got = ingest_q.damaged_csv_load(spark, folder).collect()
        assert {(r.first_line, r.Name, r.raw_line) for r in got} == expected and len(got) == len(expected)
        assert all(r.damaged == (r.raw_line is not None) and r.loadable != r.damaged for r in got)


def test_live_board_after_every_batch(spark, odd_dir, records):
    arrivals = {(r.topic, r.partition, r.offset): r.batch for r in
                spark.read.parquet(f"{odd_dir}/message_arrivals.parquet").collect()}
    last = max(arrivals.values()) + 1
    batch_of = [(arrivals.get((r.topic, r.partition, r.offset), last), r) for r in records]
    scored = spark.createDataFrame(records, ingest.normalize_records(
        spark.createDataFrame([], ENVELOPE_SCHEMA)).schema)
    score = {(r.topic, r.partition, r.offset): r.score_colonisation
             for r in scoring.with_colonisation_score(scored).collect()}
    expected = set()
    for batch in {b for b, _ in batch_of}:
        known = _newest(r for b, r in batch_of if b <= batch).values()
        best = sorted(known, key=lambda r: (-score[r.topic, r.partition, r.offset], r.Name))[:10]
        expected |= {(batch, n, r.Name, score[r.topic, r.partition, r.offset], r.kafka_timestamp)
                     for n, r in enumerate(best, 1)}
    got = streams_q.live_leaderboard(spark, odd_dir).drop("potentiel_colonisation").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_each_batch_lists_only_what_it_changed(spark, odd_dir, records):
    arrivals = {(r.topic, r.partition, r.offset): r.batch for r in
                spark.read.parquet(f"{odd_dir}/message_arrivals.parquet").collect()}
    last = max(arrivals.values()) + 1
    by_batch = defaultdict(list)
    for r in records:
        by_batch[arrivals.get((r.topic, r.partition, r.offset), last)].append(r)
    seen, known, expected = [], {}, set()
    for batch in sorted(by_batch):
        seen += by_batch[batch]
        for name, r in _newest(seen).items():
            measures = tuple(_plain(r[m]) for m in MEASURES)
            if known.get(name) != measures:
                expected.add((batch, name, "updated" if name in known else "new", *measures, r.kafka_timestamp))
                known[name] = measures
    got = [tuple(map(_plain, r)) for r in streams_q.current_planets_refresh(spark, odd_dir).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_current_planets_survive_failed_and_repeated_batches(spark, records, monkeypatch):
    root = tempfile.mkdtemp(prefix="current-")
    schema = ingest.normalize_records(spark.createDataFrame([], ENVELOPE_SCHEMA)).schema
    frame = spark.createDataFrame(sorted(records, key=lambda r: (r.topic, r.partition, r.offset))[:200], schema)
    first, second = frame.where("offset % 2 = 0"), frame.where("offset % 2 = 1")

    def now():
        return sorted(map(repr, current_planets.read_current(spark, root).collect()))

    current_planets.take_in(first, root, 0, buckets=8)
    before = now()
    merge = current_planets._merge
    fail = F.udf(lambda name: 1 // 0, "string")  # made up for the test: the write breaks off
    monkeypatch.setattr(current_planets, "_merge", lambda *a: merge(*a).withColumn("source", fail("Name")))
    with pytest.raises(Exception, match="ZeroDivisionError"):
        current_planets.take_in(second, root, 1)
    assert now() == before
    monkeypatch.undo()
    current_planets.take_in(second, root, 1)
    after = now()
    assert after != before and len(after) == frame.select("Name").distinct().count()
    for batch in (0, 1):
        current_planets.take_in(first, root, batch)
    assert now() == after
    name = frame.first().Name
    some = current_planets.find_planets(spark.createDataFrame([(name,), (None,)], "requested_name string"), root)
    assert name in {r.Name for r in some.collect()} and some.count() < len(after)


def test_one_alert_per_highly_habitable_planet(spark, odd_dir):
    env = spark.read.parquet(f"{odd_dir}/planet_messages.parquet").where("topic = 'planet_discoveries'")
    high = scoring.classify(ingest.normalize_records(env)).where("priority = 'HIGH'").select(
        *jobs.ALERT_COLUMNS).collect()
    out = tempfile.mkdtemp(prefix="alerts-")
    for _ in range(2):  # the second start finds nothing new
        path = jobs.run_priority_alerts(envelope_file_stream(spark, odd_dir), out)
        alerts = [tuple(r) for r in spark.read.parquet(path).collect()]
        assert sorted(a[0] for a in alerts) == sorted({r.Name for r in high})
        assert set(alerts) <= {tuple(r) for r in high}


def test_service_runs_until_told_to_stop_and_resumes(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="service-")
    total = spark.read.parquet(f"{odd_dir}/planet_messages.parquet").where("topic = 'planet_discoveries'").count()
    asked = []

    def stop() -> bool:
        asked.append(datetime.now())
        return len(asked) > 1

    jobs.run_service(envelope_file_stream(spark, odd_dir), out, stop=stop)
    assert len(asked) == 2
    counts = dict(map(tuple, jobs.run_service(envelope_file_stream(spark, odd_dir), out, available_now=True).collect()))
    assert counts["classified"] + counts["quarantine"] == total and counts["raw_discoveries"] > 0


def test_messages_are_scored_by_the_stored_model(spark, odd_dir):
    env = spark.read.parquet(f"{odd_dir}/planet_messages.parquet").where("topic = 'planet_discoveries'")
    got = streams_q.stream_model_scoring(spark, odd_dir).collect()
    accepted = ingest.normalize_records(env).collect()
    assert Counter((r.partition, r.offset) for r in got) == Counter((r.partition, r.offset) for r in accepted)
    unknown = {(r.partition, r.offset) for r in accepted if math.isnan(r.Temperature)}
    for r in got:
        if (r.partition, r.offset) in unknown:
            assert r.probability is None and r.prediction is None
        else:
            assert 0 <= r.probability <= 1 and r.prediction == float(r.probability > 0.5)
