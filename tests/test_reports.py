"""Reports and lists over the stored streams and topics, against row-at-a-time Python on the odd tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from habitat.operators import ingest, scoring, summaries
from habitat.plans import ingest as ingest_q
from habitat.plans import streams as streams_q
from habitat.streaming import reports


@pytest.fixture(scope="module")
def envelopes(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/planet_messages.parquet")


@pytest.fixture(scope="module")
def batch_of(spark, odd_dir):
    """The batch in which a message arrived; messages without one come last."""
    known = {(r.topic, r.partition, r.offset): r.batch for r in
             spark.read.parquet(f"{odd_dir}/message_arrivals.parquet").collect()}
    return lambda r: known.get((r.topic, r.partition, r.offset), max(known.values()) + 1)


@pytest.fixture(scope="module")
def classified(envelopes):
    return scoring.classify(ingest.normalize_records(envelopes.where("topic = 'planet_discoveries'"))).collect()


def test_totals_after_every_batch(spark, odd_dir, classified, batch_of):
    by_batch = defaultdict(list)
    for r in classified:
        by_batch[batch_of(r)].append(r)
    seen, expected = [], {}
    for batch in sorted(by_batch):
        seen += by_batch[batch]
        scores = [r.habitability_score for r in seen if r.habitability_score is not None]
        expected[batch] = (len(by_batch[batch]), len(seen), sum(r.planet_class == "Highly Habitable" for r in seen),
                           sum(bool(r.requires_further_study) for r in seen), pytest.approx(fmean(scores)))
    got = streams_q.class_totals_by_batch(spark, odd_dir).collect()
    assert {r.batch: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    last = max(got, key=lambda r: r.batch)
    summary = streams_q.classified_summary(spark, odd_dir).first()
    assert tuple(summary)[:3] == tuple(last)[2:5] and summary.avg_habitability == pytest.approx(last.avg_habitability)
    hours = streams_q.hourly_counts(spark, odd_dir).collect()
    assert sum(r["count"] for r in hours) == len(classified)


def test_a_report_reads_only_new_batches_and_can_be_repeated(spark, tmp_path):
    rows = [(b, "Highly Habitable" if i % 2 else "Other", i % 3 == 0, float(i)) for b in range(3) for i in range(4)]
    spark.createDataFrame(rows, "batch bigint, planet_class string, requires_further_study boolean, habitability_score double"
                          ).write.partitionBy("batch").parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    unreadable = F.when(F.col("batch") < 2, F.raise_error(F.lit("read again"))).otherwise(F.col("planet_class"))
    for frame in (stored.where("batch < 2"), stored.withColumn("planet_class", unreadable), stored):
        reports.add_totals(frame, f"{tmp_path}/totals")
    got = sorted(map(tuple, reports.stored_totals(spark, f"{tmp_path}/totals").collect()))
    assert got == [(b, 4, 4 * (b + 1), 2 * (b + 1), 2 * (b + 1), 4 * (b + 1), 6.0 * (b + 1)) for b in range(3)]


def test_late_messages_correct_their_windows(spark, odd_dir, envelopes, batch_of):
    rows = ingest.decode_legacy_messages(envelopes.where("topic = 'planet_discoveries'")).collect()
    newest = defaultdict(lambda: datetime.min)
    for r in rows:
        newest[batch_of(r)] = max(newest[batch_of(r)], r.kafka_timestamp)
    groups = defaultdict(lambda: ([], []))
    for r in rows:
        start = r.kafka_timestamp.replace(minute=r.kafka_timestamp.minute // 5 * 5, second=0, microsecond=0)
        earlier = [t for b, t in newest.items() if b < batch_of(r)]
        late = bool(earlier) and start + timedelta(minutes=5) <= max(earlier) - timedelta(minutes=10)
        groups[start, r.type, r.statut][late].append(r)
    expected = {}
    for key, (first, late) in groups.items():
        if late:
            known = [r.masse for r in first + late if r.masse is not None]
            expected[key] = (len(first), len(late), len(first) + len(late), pytest.approx(fmean(known)) if known else None)
    got = streams_q.late_window_corrections(spark, odd_dir).collect()
    assert expected and len(got) == len(expected)
    assert {(r.window_start, r.type, r.statut): (r.published_count, r.late_count, r["count"], r.avg_masse)
            for r in got} == expected


def test_lists_and_statistics_of_the_feed(spark, odd_dir, envelopes):
    records = ingest.recognised_records(envelopes).collect()
    wanted = [r for r in records if r.Water_Presence == 1 and r.Colonisable == 1]
    got = ingest_q.water_colonisable_list(spark, odd_dir).collect()
    assert Counter(r.name for r in got) == Counter(r.Name for r in wanted) and got
    bands = ingest_q.feed_temperature_bands(spark, odd_dir).collect()
    assert bands and sum(r["count"] for r in bands) <= len(records)
    lines = ingest.accepted_csv_records(spark.read.parquet(f"{odd_dir}/planet_csv.parquet")).collect()
    stats = ingest_q.dataset_stats(spark, odd_dir).first()
    assert (stats.total_planets, stats.planets_with_water, stats.max_moons, stats.total_Minerals) == (
        len(lines), sum(r.Water_Presence == 1 for r in lines), max(r.Num_Moons for r in lines),
        sum(r.Minerals for r in lines))
    summary = summaries.feed_summary(spark.createDataFrame(records, ingest.recognised_records(envelopes).schema)).first()
    assert summary[0] == len(records)
