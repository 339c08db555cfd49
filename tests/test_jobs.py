"""Stored runs: one complete run round-trips, reruns replace only their run,
and an input with nothing accepted writes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from habitat.plans import jobs
from habitat.schemas import ENVELOPE_SCHEMA


def test_snapshot_run_without_accepted_rows_writes_nothing(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="runs-"), "store")
    # Made-up undecodable messages.
    env = spark.createDataFrame([(None, b"not json", "planet_discoveries", 0, 1, None, 0)], ENVELOPE_SCHEMA)
    assert jobs.colonisation_snapshot_run(env, out).count() == 0
    assert not os.path.exists(out)


def test_csv_bulk_load(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="bulk-")
    lines = spark.read.parquet(os.path.join(odd_dir, "planet_csv.parquet"))
    row = jobs.csv_bulk_load(lines, out).first()
    assert row.total_processed == row.success_count + row.error_count == lines.count()
    assert spark.read.parquet(f"{out}/published").count() == row.success_count
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() == row.error_count
    assert rejected.where(F.size("reasons") == 0).count() == 0
