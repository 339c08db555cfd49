"""Parquet and JSON writers, and datasets that streams store batch by batch.

Every batch has a folder of its own, so a dataset grows by small files.  Merging
writes the rows of a range of batches to few large files, in a folder named for
the range.  It counts once it is complete, and readers then take it in place of
what it covers.  The batches' own folders stay for readers that have begun."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL = 64 << 20  # bytes; merged files below this size on average are merged again
LARGE = 256 << 20  # bytes of small files that go into one merged file


def write_parquet(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append or overwrite rows of a Parquet dataset."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it
    contains (dynamic overwrite), so rerunning one run never touches others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(column).parquet(path))


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON lines (nulls kept), for reports read by people and tools."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's rows as the partition ``batch_id`` of a dataset.  A batch
    that is run again replaces its own rows, so it neither loses nor repeats any."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def find_paths(spark: SparkSession, pattern: str, name: str) -> list[re.Match]:
    """Matches of ``name`` in the paths that ``pattern`` finds."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [m for status in found if (m := re.search(name, status.getPath().toString()))]


def stored_batches(spark: SparkSession, path: str) -> list[int]:
    """The batches that have been stored completely, in order."""
    return sorted(int(m[1]) for m in find_paths(spark, f"{path}/batch_id=*/_SUCCESS", r"batch_id=(\d+)/_SUCCESS"))


def merged_ranges(spark: SparkSession, path: str) -> list[tuple[int, int, int]]:
    """First batch, last batch and version of the merged files in use, latest first."""
    complete = [tuple(map(int, m.groups())) for m in find_paths(
        spark, f"{path}_merged/*/_SUCCESS", r"batches_(\d+)_(\d+)_v(\d+)/_SUCCESS")]
    ranges: list[tuple[int, int, int]] = []
    for merged in sorted(complete, key=lambda r: (-r[1], r[0], -r[2])):
        if not ranges or merged[1] < ranges[-1][0]:
            ranges.append(merged)
    return ranges


def _merged_path(path: str, merged: tuple[int, int, int]) -> str:
    return "{}_merged/batches_{}_{}_v{}".format(path, *merged)


def _batch_rows(spark: SparkSession, path: str, batches: list[int], schema: str | None = None) -> DataFrame:
    reader = spark.read.option("basePath", path)
    reader = reader.schema(schema) if schema else reader.option("mergeSchema", "true")
    return reader.parquet(*[f"{path}/batch_id={b}" for b in batches])


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What batches have stored under ``path``, with ``batch_id``; no rows if there was none yet.

    Merged files are read in place of the batches they cover, each row once."""
    schema = f"{schema}, batch_id bigint"
    ranges = merged_ranges(spark, path)
    recent = [b for b in stored_batches(spark, path) if not ranges or b > ranges[0][1]]
    parts = []
    if recent:
        parts.append(_batch_rows(spark, path, recent, schema))
    if ranges:
        parts.append(spark.read.schema(schema).parquet(*[_merged_path(path, r) for r in ranges]))
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def merge_batches(spark: SparkSession, path: str, upto: int) -> None:
    """Merge the small files of all batches up to ``upto``, the last one that can't be run again.

    Files merged earlier are taken in again while they are small.  A merge that fails
    counts for nothing and is written anew by the next.  Run one merge at a time."""
    hadoop = spark._jvm.org.apache.hadoop.fs

    def measure(folder: str) -> tuple[int, int]:
        """Bytes and data files."""
        place = hadoop.Path(folder)
        size = place.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(place).getLength()
        return size, len(find_paths(spark, f"{folder}/part-*", r"/part-"))

    ranges = merged_ranges(spark, path)
    after = ranges[0][1] if ranges else -1
    new = {b: measure(f"{path}/batch_id={b}") for b in stored_batches(spark, path) if after < b <= upto}
    new = {b: size for b, (size, files) in new.items() if files}  # batches without rows may have no file
    sizes = [measure(_merged_path(path, r)) for r in ranges]
    again = next((k for k, (size, files) in enumerate(sizes) if size >= files * SMALL), len(ranges))
    if not new and sum(files for _, files in sizes[:again]) < 2:
        return
    parts = []
    if again:
        parts.append(spark.read.option("mergeSchema", "true").parquet(*[_merged_path(path, r) for r in ranges[:again]]))
    if new:
        parts.append(_batch_rows(spark, path, list(new)).withColumn("batch_id", F.col("batch_id").cast("bigint")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    first, last = ranges[again - 1][0] if again else min(new), max(new, default=after)
    version = 1 + max((r[2] for r in ranges if r[:2] == (first, last)), default=0)
    size = sum(size for size, _ in sizes[:again]) + sum(new.values())
    rows.coalesce(max(1, size // LARGE)).write.mode("overwrite").parquet(_merged_path(path, (first, last, version)))
    merge_batches(spark, path, upto)  # small files can shrink so much that their merged ones are small too
