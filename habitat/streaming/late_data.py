"""Which late legacy messages an event-time watermark drops, per output mode.

The windowed discovery stream is run once per output mode over the same
source; each micro-batch's output is stored under its batch id.  The final
stream count of every window is then set against the batch count of the same
window over all rows, showing the rows dropped as late (update and append
modes) and the windows append mode has not yet emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitat.operators import ingest
from habitat.operators.windows import window_stats
from habitat.streaming import jobs

MODES = ("update", "append", "complete")
KEY = ("window_start", "window_end", "type", "statut")
STORED = ("window_start timestamp, window_end timestamp, type string, statut string, count bigint, "
          "avg_masse double, avg_rayon double, avg_distance double, avg_temperature double, batch_id int")


def start_mode(envelopes: DataFrame, out: str, mode: str) -> StreamingQuery:
    """Run the windowed stream in one output mode over what has arrived since its last run."""
    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/{mode}/batches"))

    return (jobs.discovery_windows(ingest.decode_legacy_messages(envelopes)).writeStream.outputMode(mode)
            .option("checkpointLocation", f"{out}/{mode}/_checkpoint")
            .trigger(availableNow=True).foreachBatch(store).start())


def final_rows(spark: SparkSession, out: str, mode: str) -> DataFrame:
    """The windows as the stream last gave them out; none if it had nothing to read."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{out}/{mode}/batches")
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    rows = spark.read.schema(STORED).parquet(f"{out}/{mode}/batches")
    if mode == "complete":
        # Complete mode re-emits every window each batch: keep the last batch.
        last = rows.select(F.max("batch_id")).scalar()
        return rows.where(F.col("batch_id") == last).select(*KEY, "count")
    return jobs.final_window_versions(rows).select(*KEY, "count")


def late_data_report(make_stream: Callable[[], DataFrame], batch_legacy: DataFrame,
                     out_root: str, modes=MODES, arrivals: Iterable = (None,)) -> DataFrame:
    """Per mode and window: the batch count over all rows, the final stream
    count and the rows dropped as late.  In append mode a window that was never
    emitted may still be open, so its stream count and drop are null.

    ``arrivals`` adds a batch of messages to the source each time it is advanced;
    the streams then go on from where they stopped."""
    spark, out = batch_legacy.sparkSession, out_root.rstrip("/")
    for _ in arrivals:
        jobs.await_all([start_mode(make_stream(), out, mode) for mode in modes])
    batch = window_stats(batch_legacy).select(*KEY, F.col("count").alias("batch_count"))
    parts = []
    for mode in modes:
        final = final_rows(spark, out, mode)
        emitted = final.toDF(*(f"_{c}" for c in KEY), "stream_count")
        same = [batch[c].eqNullSafe(emitted[f"_{c}"]) for c in KEY]
        joined = batch.join(emitted, same, "left").withColumn("mode", F.lit(mode))
        if mode != "append":
            # Update and complete modes emit every window that received a row,
            # so a window that never appears lost all its rows as late.
            joined = joined.withColumn("stream_count", F.coalesce("stream_count", F.lit(0)))
        parts.append(joined)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "mode", *KEY, "batch_count", "stream_count",
        F.when(F.col("stream_count").isNotNull(), F.col("batch_count") - F.col("stream_count"))
        .alias("late_dropped"))
