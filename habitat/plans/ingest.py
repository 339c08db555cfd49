"""Queries over the message topics and the bulk CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitat.operators import backlog, filters, history, ingest, similar, summaries
from habitat.operators.windows import window_stats
from habitat.schemas import PLANET_FIELDS, TOPIC_BULK
from habitat.session import ensure_checkpoint_dir, job_dir
from habitat.sinks.files import write_parquet
from habitat.sources.csv import read_csv_text, read_damaged_csv
from habitat.sources.tables import read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "planet_messages")


def _csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "planet_csv")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.decode_messages(_messages(spark, folder))


def decode_legacy_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.decode_legacy_messages(_messages(spark, folder))


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per message; accepted records and rejected messages are stored apart."""
    ensure_checkpoint_dir(spark)
    out = job_dir(spark, "validate_records", folder)
    inspected = ingest.inspect_messages(_messages(spark, folder)).checkpoint()
    write_parquet(ingest.normalize_inspected(inspected), f"{out}/accepted", "overwrite")
    write_parquet(ingest.rejected_messages(inspected), f"{out}/quarantine", "overwrite")
    return inspected.select(*ingest.ENVELOPE_KEYS, "accepted", "reasons")


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.normalize_records(_messages(spark, folder))


def recognised_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.recognised_messages(_messages(spark, folder))


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rejection_reasons(_messages(spark, folder))


def topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.topic_counts(_messages(spark, folder))


def latest_record_per_name(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.latest_record_per_name(ingest.normalize_records(_messages(spark, folder)))


def name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The closest known planet name for every requested name that finds no planet."""
    ensure_checkpoint_dir(spark)
    return similar.suggest_names(read_table(spark, folder, "planet_watchlist"), latest_record_per_name(spark, folder))


def similar_planets(spark: SparkSession, folder: str) -> DataFrame:
    """The five known planets most like each candidate."""
    ensure_checkpoint_dir(spark)
    return similar.similar_planets(read_table(spark, folder, "candidate_planets"), latest_record_per_name(spark, folder))


def unread_messages(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages of each partition were still unread after every read batch."""
    ensure_checkpoint_dir(spark)
    return backlog.unread_messages(_messages(spark, folder), read_table(spark, folder, "message_arrivals"))


def water_colonisable_list(spark: SparkSession, folder: str) -> DataFrame:
    return filters.water_colonisable_list(ingest.recognised_records(_messages(spark, folder)))


def feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.feed_summary(ingest.recognised_records(_messages(spark, folder)))


def feed_temperature_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor temperature bands over the decoded recognised feed."""
    return summaries.temperature_bands(ingest.recognised_records(_messages(spark, folder)))


def tumbling_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    return window_stats(ingest.decode_legacy_messages(_messages(spark, folder)))


def type_means(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.type_means(ingest.decode_legacy_messages(_messages(spark, folder)))


def planet_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every planet's measured values with the period in which they were the newest known."""
    ensure_checkpoint_dir(spark)
    return history.planet_history(ingest.normalize_records(_messages(spark, folder)))


def bulk_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per planet of the bulk CSV file, how many of its lines are missing in the bulk topic."""
    arrived = ingest.normalize_records(_messages(spark, folder).where(F.col("topic") == TOPIC_BULK))
    return history.bulk_load_reconciliation(ingest.accepted_csv_records(_csv(spark, folder)), arrived)


def csv_file_load(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files at ``path`` with its line number and whether it can be loaded."""
    ensure_checkpoint_dir(spark)
    return ingest.csv_loadable(read_csv_text(spark, path, PLANET_FIELDS))


def damaged_csv_load(spark: SparkSession, path: str) -> DataFrame:
    """Every sound record of the CSV files at ``path``, and every damaged line, which is also stored apart."""
    ensure_checkpoint_dir(spark)
    found = read_damaged_csv(spark, path, PLANET_FIELDS).checkpoint()
    damaged = found.where("raw_line IS NOT NULL")
    write_parquet(damaged.select("file_name", "line_no", "raw_line"), job_dir(spark, "damaged_csv_lines", path), "overwrite")
    sound = ingest.csv_loadable(found.where("raw_line IS NULL")).withColumns(
        {"raw_line": F.lit(None).cast("string"), "damaged": F.lit(False)})
    return sound.unionByName(damaged.withColumns({"loadable": F.lit(False), "damaged": F.lit(True)})).select(
        "file_name", F.col("line_no").alias("first_line"), "damaged", *PLANET_FIELDS, "raw_line", "loadable")


def csv_typed_read(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.csv_typed_read(_csv(spark, folder))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_counts(_csv(spark, folder))


def publish_records(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.publish_records(_csv(spark, folder))


def dataset_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.dataset_stats(ingest.accepted_csv_records(_csv(spark, folder)))
