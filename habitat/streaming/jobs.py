"""Streaming jobs.  Each sink has its own checkpoint, so a restart resumes
from the last committed offsets: file sinks add no duplicate, aggregate state
is restored, and no accepted message is lost."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitat.operators import ingest, models, scoring, summaries
from habitat.operators.windows import WATERMARK, WINDOW, window_aggregates
from habitat.functions.rules import FEATURE_FLAGS
from habitat.schemas import PLANET_FIELDS, TOPIC_SINGLE
from habitat.sinks.files import find_paths, merge_batches, read_batches, write_batch
from habitat.streaming import current_planets

CLASSIFIED_COLUMNS = (("topic", "partition", "offset") + PLANET_FIELDS + FEATURE_FLAGS
                      + ("habitability_score", "planet_class", "priority",
                         "requires_further_study", "processing_time"))
ALERT_COLUMNS = ("Name", "partition", "offset", "kafka_timestamp", "habitability_score",
                 "Temperature", "Gravity")
SCORED_COLUMNS = ("topic", "partition", "offset", "Name", "Colonisable", "prediction", "probability")
SERVICE_DATASETS = {"classified": "classified", "quarantine": "quarantine", "raw_discoveries": "raw"}  # with their folders
WINDOW_KEY = ("window_start", "type", "statut")
WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, type string, statut string, count bigint, "
                 "avg_masse double, avg_rayon double, avg_distance double, avg_temperature double")


def _start(df: DataFrame, fmt: str, path: str | None, checkpoint: str, mode: str = "append",
           available_now: bool = True, processing_time: str | None = None, name: str | None = None,
           foreach_batch=None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if fmt == "console":
        writer = writer.option("truncate", "false")
    return writer.format(fmt).start(path)


def await_all(queries: list[StreamingQuery], stop: Callable[[], bool] = lambda: False) -> None:
    """Watch a job's own queries until all have ended or ``stop`` says so.  The first
    failure is raised as it is, and the others are stopped; other jobs go on."""
    try:
        while not all([q.awaitTermination(1) for q in queries]) and not stop():
            pass
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def classify_records(records: DataFrame) -> DataFrame:
    """Accepted records with their class, stamped with the time of processing."""
    classified = scoring.classify(records).withColumn("processing_time", F.current_timestamp())
    return classified.select(*CLASSIFIED_COLUMNS)


def classify_stream(envelopes: DataFrame, topic: str = TOPIC_SINGLE) -> tuple[DataFrame, DataFrame]:
    """(classified accepted records, rejected messages with reasons)."""
    inspected = ingest.inspect_messages(envelopes.where(F.col("topic") == topic))
    return classify_records(ingest.normalize_inspected(inspected)), ingest.rejected_messages(inspected)


def start_classifier(envelopes: DataFrame, out_root: str, available_now: bool = True,
                     console_preview: bool = False) -> list[StreamingQuery]:
    """Start classifying a message stream into ``<out>/classified``, with the
    rejected messages in ``<out>/quarantine``."""
    out = out_root.rstrip("/")
    classified, rejected = classify_stream(envelopes)
    queries = [
        _start(classified, "parquet", f"{out}/classified", f"{out}/_checkpoints/classified",
               available_now=available_now, processing_time="30 seconds"),
        _start(rejected, "parquet", f"{out}/quarantine", f"{out}/_checkpoints/quarantine",
               available_now=available_now, processing_time="30 seconds"),
    ]
    if console_preview:
        queries.append(_start(classified, "console", None, f"{out}/_checkpoints/console",
                              available_now=available_now, processing_time="10 seconds"))
    return queries


def run_classifier(envelopes: DataFrame, out_root: str, available_now: bool = True,
                   console_preview: bool = False) -> str:
    """Run the classifier until its streams end.  Returns the classified folder."""
    await_all(start_classifier(envelopes, out_root, available_now, console_preview))
    return f"{out_root.rstrip('/')}/classified"


def discovery_windows(legacy: DataFrame, watermark: str = WATERMARK, duration: str = WINDOW) -> DataFrame:
    """Windowed statistics of a legacy-discovery stream with an event-time watermark."""
    grouped = (legacy.withWatermark("kafka_timestamp", watermark)
               .groupBy(F.window("kafka_timestamp", duration).alias("w"), "type", "statut")
               .agg(*window_aggregates()))
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "type", "statut", "count", "avg_masse", "avg_rayon", "avg_distance",
                          "avg_temperature")


def start_discovery_windows(envelopes: DataFrame, out_root: str, topic: str = TOPIC_SINGLE,
                            available_now: bool = True,
                            console_preview: bool = False) -> list[StreamingQuery]:
    """Start storing raw legacy rows and every window update (update mode).

    Each micro-batch of updates is written under its batch id, so a retried batch
    replaces itself."""
    out = out_root.rstrip("/")
    legacy = ingest.decode_legacy_messages(envelopes.where(F.col("topic") == topic))
    return [
        _start(legacy, "parquet", f"{out}/raw", f"{out}/_checkpoints/raw",
               available_now=available_now, processing_time="60 seconds"),
        *start_window_updates(legacy, out, available_now, console_preview),
    ]


def start_window_updates(legacy: DataFrame, out: str, available_now: bool = True,
                         console_preview: bool = False) -> list[StreamingQuery]:
    """Start storing every window update of a legacy-discovery stream."""
    queries = [
        _start(discovery_windows(legacy), "", None, f"{out}/_checkpoints/windows", mode="update",
               available_now=available_now, processing_time="60 seconds",
               foreach_batch=lambda batch, batch_id: write_batch(batch, f"{out}/window_updates", batch_id)),
    ]
    if console_preview:
        queries.append(_start(discovery_windows(legacy), "console", None,
                              f"{out}/_checkpoints/windows_console", mode="update",
                              available_now=available_now, processing_time="60 seconds"))
    return queries


def window_updates(spark: SparkSession, path: str) -> DataFrame:
    """The window updates stored under ``path``; none where no legacy message has come yet."""
    return read_batches(spark, path, WINDOW_SCHEMA)


def run_discovery_windows(envelopes: DataFrame, out_root: str, topic: str = TOPIC_SINGLE,
                          available_now: bool = True, console_preview: bool = False) -> str:
    """Run the discovery streams until they end.  Returns the window updates' folder."""
    await_all(start_discovery_windows(envelopes, out_root, topic, available_now, console_preview))
    return f"{out_root.rstrip('/')}/window_updates"


def start_fanout(envelopes: DataFrame, out: str, topic: str = TOPIC_SINGLE, available_now: bool = True,
                 console_preview: bool = False) -> StreamingQuery:
    """Start storing classified records, rejected messages and raw legacy discoveries from one read.

    Every micro-batch is decoded once and kept while its datasets are written.
    Each write replaces the batch's own partition.  A restart between two writes
    runs the same batch again, so no dataset loses or repeats a row."""
    def store(batch: DataFrame, batch_id: int) -> None:
        legacy = F.when(ingest.may_be_legacy(F.col("value")), F.col("value"))
        decoded = ingest.inspect_messages(batch.withColumn("legacy", legacy), keep=("legacy",)).persist()
        try:
            classified = classify_records(ingest.normalize_inspected(decoded))
            write_batch(classified, f"{out}/classified", batch_id)
            write_batch(ingest.rejected_messages(decoded), f"{out}/quarantine", batch_id)
            write_batch(ingest.decode_legacy_messages(decoded.where("legacy IS NOT NULL").select(
                *ingest.ENVELOPE_KEYS, F.col("kafka_timestamp").alias("timestamp"), F.col("legacy").alias("value"))),
                f"{out}/raw", batch_id)
            if console_preview:
                classified.show(truncate=False)
        finally:
            decoded.unpersist()

    return _start(envelopes.where(F.col("topic") == topic), "", None, f"{out}/_checkpoints/fanout",
                  available_now=available_now, processing_time="30 seconds", foreach_batch=store)


def run_service(envelopes: DataFrame, out_root: str, available_now: bool = False,
                console_preview: bool = False, stop: Callable[[], bool] = lambda: False) -> DataFrame:
    """Classify messages and keep discovery windows side by side, as one service.

    It reads new messages until ``stop`` says so (or, with ``available_now``, until
    it has read what is there).  One stream decodes each message for all stored
    datasets; the windows, which need a watermark, are a second one that parses
    legacy messages only.  A failing stream stops the other and is raised; a
    service started again goes on from its checkpoints.  Returns the number of
    rows in each stored dataset."""
    spark, out = envelopes.sparkSession, out_root.rstrip("/")
    queries: list[StreamingQuery] = []
    try:
        queries.append(start_fanout(envelopes, out, available_now=available_now, console_preview=console_preview))
        legacy = ingest.decode_legacy_messages(envelopes.where(F.col("topic") == TOPIC_SINGLE))
        queries += start_window_updates(legacy, out, available_now, console_preview)
        await_all(queries, stop)
    finally:
        for q in queries:
            q.stop()
    return stored_rows(spark, out)


def stored_rows(spark: SparkSession, out: str) -> DataFrame:
    """How many rows each dataset of the service has; nothing but a key is read."""
    return reduce(DataFrame.unionAll, [
        read_batches(spark, f"{out}/{folder}", "topic string").agg(
            F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("stored_rows"))
        for name, folder in SERVICE_DATASETS.items()])


def compact_service(spark: SparkSession, out_root: str) -> DataFrame:
    """Merge the small files that the service has stored, while its streams and readers go on.

    Only batches that the stream has committed are merged, as it may write others
    again.  Returns each dataset's rows, the data files that the stream wrote and
    those that a reader opens now.  Run it on a schedule, one run at a time."""
    out = out_root.rstrip("/")
    committed = [int(m[1]) for m in find_paths(spark, f"{out}/_checkpoints/fanout/commits/*", r"/commits/(\d+)")]
    files = []
    for name, folder in SERVICE_DATASETS.items():
        path = f"{out}/{folder}"
        if committed:
            merge_batches(spark, path, max(committed))
        written = len(find_paths(spark, f"{path}/batch_id=*/part-*", r"/part-"))
        files.append((name, written, len(read_batches(spark, path, "topic string").inputFiles())))
    counts = spark.createDataFrame(files, "dataset string, files_written bigint, files_left bigint")
    return stored_rows(spark, out).join(counts, "dataset").select("dataset", "stored_rows", "files_written", "files_left")


def run_current_planets(envelopes: DataFrame, out_root: str, available_now: bool = True) -> str:
    """Keep the table of current planets up to date with all topics.  Returns its folder."""
    out = out_root.rstrip("/")
    root = f"{out}/current"
    await_all([_start(envelopes, "", None, f"{out}/_checkpoints/current", available_now=available_now,
                      processing_time="30 seconds", foreach_batch=lambda batch, batch_id: current_planets.take_in(
                          ingest.normalize_records(batch), root, batch_id))])
    return root


def run_priority_alerts(envelopes: DataFrame, out_root: str, topic: str = TOPIC_SINGLE,
                        available_now: bool = True) -> str:
    """Store one alert for every planet with a record of high priority.

    The names alerted so far are the stream's state, kept for good, so that no
    later record raises a second alert.  Returns the alerts' folder."""
    out = out_root.rstrip("/")
    records = ingest.normalize_records(envelopes.where(F.col("topic") == topic))
    alerts = (scoring.classify(records).where(F.col("priority") == "HIGH").select(*ALERT_COLUMNS)
              .dropDuplicates(["Name"]))
    await_all([_start(alerts, "parquet", f"{out}/alerts", f"{out}/_checkpoints/alerts",
                      available_now=available_now, processing_time="10 seconds")])
    return f"{out}/alerts"


def run_model_scoring(envelopes: DataFrame, model: PipelineModel, out_root: str,
                      topic: str = TOPIC_SINGLE, available_now: bool = True) -> str:
    """Score accepted messages with a fitted model as they arrive.  Returns the scores' folder."""
    out = out_root.rstrip("/")
    records = ingest.normalize_records(envelopes.where(F.col("topic") == topic))
    scored = models.predict(model, records).select(*SCORED_COLUMNS)
    await_all([_start(scored, "parquet", f"{out}/scored", f"{out}/_checkpoints/scored",
                      available_now=available_now, processing_time="10 seconds")])
    return f"{out}/scored"


def final_window_versions(updates: DataFrame) -> DataFrame:
    """The last emitted update of each window key (counts only grow)."""
    latest = updates.groupBy(*WINDOW_KEY).agg(
        F.max_by(F.struct("window_end", "count", "avg_masse", "avg_rayon", "avg_distance",
                          "avg_temperature"), F.struct("batch_id", "count")).alias("v"))
    return latest.select("window_start", "v.window_end", "type", "statut", "v.count", "v.avg_masse",
                         "v.avg_rayon", "v.avg_distance", "v.avg_temperature")


def run_feed_summary(envelopes: DataFrame, out_root: str, available_now: bool = True) -> str:
    """Maintain the feed summary over everything read so far (complete mode);
    each trigger replaces the stored row.  Returns the summary folder."""
    out = out_root.rstrip("/")
    records = ingest.recognised_records(envelopes)
    agg = records.agg(*summaries.feed_summary_aggregates())

    def replace_row(batch: DataFrame, batch_id: int) -> None:
        summaries.feed_summary_finish(batch).write.mode("overwrite").parquet(f"{out}/summary")

    q = _start(agg, "", None, f"{out}/_checkpoints/summary", mode="complete",
               available_now=available_now, processing_time="30 seconds", foreach_batch=replace_row)
    await_all([q])
    return f"{out}/summary"
