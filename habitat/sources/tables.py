"""Stored tables: one Parquet dataset per table name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table; a missing table fails the job (no fallback rows)."""
    return spark.read.parquet(table_path(folder, name))


def latest_complete_run_id(manifest: DataFrame) -> str | None:
    """Greatest run_id that has a completion row in the run manifest.

    The manifest holds one row per finished run, so this is a single bounded
    aggregate; the value is used as a literal so the snapshot scan can skip
    row groups and partitions of other runs.
    """
    row = manifest.agg(F.max("run_id").alias("run_id")).first()
    return None if row is None else row["run_id"]


def latest_two_runs(manifest: DataFrame) -> tuple[str | None, str | None]:
    """The greatest and the second greatest complete run_id, null where there are fewer."""
    ids = manifest.select("run_id").distinct().orderBy(F.col("run_id").desc_nulls_last()).limit(2).collect()
    later, earlier = ([r["run_id"] for r in ids] + [None, None])[:2]
    return later, earlier


def run_rows(snapshots: DataFrame, run_id: str | None) -> DataFrame:
    """Rows of one stored run (none when there is no complete run)."""
    if run_id is None:
        return snapshots.where(F.lit(False))
    return snapshots.where(F.col("run_id") == F.lit(run_id))


def latest_run_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows of the latest complete run, repeats and all-null rows kept.

    Runs without a manifest row never finished and are ignored.
    """
    manifest = read_table(spark, folder, "run_manifest")
    snapshots = read_table(spark, folder, "snapshot_planets")
    return run_rows(snapshots, latest_complete_run_id(manifest))
