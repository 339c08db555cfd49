"""Streaming queries over the topic dump, run to completion (available-now
triggers), and the batch reports over what they stored."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitat.operators import filters, ingest, profiles, ranking, summaries
from habitat.plans import models
from habitat.schemas import TOPIC_SINGLE
from habitat.session import ensure_checkpoint_dir, job_dir
from habitat.sinks import runs
from habitat.sinks.files import write_parquet
from habitat.sources.messages import envelope_file_stream
from habitat.sources.tables import read_table
from habitat.streaming import arrivals, current_planets, jobs, reports


def _classified_folder(spark: SparkSession, folder: str) -> str:
    out = job_dir(spark, "stream_habitability_classifier", folder)
    return jobs.run_classifier(envelope_file_stream(spark, folder), out)


def stream_habitability_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(_classified_folder(spark, folder)).select(*jobs.CLASSIFIED_COLUMNS)


def stored_classified(spark: SparkSession, classified_folder: str) -> DataFrame:
    """Rows the classifier stored; a missing folder fails instead of substituting rows."""
    return spark.read.parquet(classified_folder)


def classified_output_report(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts over the stored classified rows, with the further-study
    list, hourly counts, top rows and an appended summary row stored beside them."""
    path = _classified_folder(spark, folder)
    rows = stored_classified(spark, path)
    report = path.rsplit("/", 1)[0] + "/report"
    study = filters.further_study_list(rows)
    write_parquet(study, f"{report}/further_study", "overwrite")
    write_parquet(study.agg(F.count(F.lit(1)).alias("requires_study")), f"{report}/further_study_count", "overwrite")
    write_parquet(summaries.hourly_counts(rows), f"{report}/hourly_counts", "overwrite")
    write_parquet(ranking.top_habitable(rows), f"{report}/top_habitable", "overwrite")
    write_parquet(summaries.classified_summary(rows), f"{report}/classified_summary", "append")
    return summaries.class_counts(rows)


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.hourly_counts(stored_classified(spark, _classified_folder(spark, folder)))


def classified_summary(spark: SparkSession, folder: str) -> DataFrame:
    rows = stored_classified(spark, _classified_folder(spark, folder))
    summary = summaries.classified_summary(rows)
    target = job_dir(spark, "classified_summary", folder)
    write_parquet(summary, target, "append")
    return summary


def stream_discovery_windows(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "stream_discovery_windows", folder)
    updates = jobs.run_discovery_windows(envelope_file_stream(spark, folder), out)
    return jobs.final_window_versions(jobs.window_updates(spark, updates))


def stream_feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "stream_feed_summary", folder)
    return spark.read.parquet(jobs.run_feed_summary(envelope_file_stream(spark, folder), out))


def stream_service_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored by the classifier and discovery streams, run together over all messages."""
    out = job_dir(spark, "stream_service_run", folder)
    return jobs.run_service(envelope_file_stream(spark, folder), out, available_now=True)


def stream_priority_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per planet that the messages show to be highly habitable."""
    out = job_dir(spark, "stream_priority_alerts", folder)
    return spark.read.parquet(jobs.run_priority_alerts(envelope_file_stream(spark, folder), out))


def stream_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Messages scored by the stored model, which is fitted only where none is stored yet."""
    model = PipelineModel.load(models.stored_model(spark, folder))
    out = job_dir(spark, "stream_model_scoring", folder)
    return spark.read.parquet(jobs.run_model_scoring(envelope_file_stream(spark, folder), model, out))


def live_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best colonisation candidates after every batch of arrived messages."""
    records = ingest.normalize_records(read_table(spark, folder, "planet_messages"))
    out = f"{job_dir(spark, 'live_leaderboard', folder)}/{uuid.uuid4().hex}"
    return arrivals.replay_board(records, read_table(spark, folder, "message_arrivals"), out)


def current_planets_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """What every batch of arrived messages changed in the stored table of current planets."""
    records = ingest.normalize_records(read_table(spark, folder, "planet_messages"))
    out = f"{job_dir(spark, 'current_planets_refresh', folder)}/{uuid.uuid4().hex}"
    return arrivals.replay_changes(records, read_table(spark, folder, "message_arrivals"), out)


def class_totals_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's running totals after every batch of arrived messages."""
    envelopes = read_table(spark, folder, "planet_messages").where(F.col("topic") == TOPIC_SINGLE)
    classified = jobs.classify_records(ingest.normalize_records(envelopes))
    out = f"{job_dir(spark, 'class_totals_by_batch', folder)}/{uuid.uuid4().hex}"
    return reports.replay_totals(classified, read_table(spark, folder, "message_arrivals"), out)


def late_window_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Discovery windows that late messages had left incomplete, corrected."""
    ensure_checkpoint_dir(spark)
    envelopes = read_table(spark, folder, "planet_messages").where(F.col("topic") == TOPIC_SINGLE)
    out = f"{job_dir(spark, 'late_window_corrections', folder)}/{uuid.uuid4().hex}"
    return reports.correct_windows(ingest.decode_legacy_messages(envelopes), read_table(spark, folder, "message_arrivals"), out)


def planet_profile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the requested planets from the table of current planets, which first takes in new messages only."""
    root = jobs.run_current_planets(envelope_file_stream(spark, folder), job_dir(spark, "current_planets", folder))
    requests = read_table(spark, folder, "planet_watchlist")
    return profiles.planet_profile(current_planets.find_planets(requests, root), requests,
                                   ranked=current_planets.read_current(spark, root))


def type_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per-type means over the raw legacy rows the windowed stream stored,
    also written to a folder stamped with the run time."""
    out = job_dir(spark, "stream_discovery_windows", folder)
    jobs.run_discovery_windows(envelope_file_stream(spark, folder), out)
    means = summaries.type_means(spark.read.parquet(f"{out}/raw"))
    stamp = runs.new_run_id()
    write_parquet(means, job_dir(spark, "type_means", folder) + f"/{stamp}", "overwrite")
    return means
