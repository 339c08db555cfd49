"""Reports kept up to date with what batches of messages bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitat.operators.windows import WATERMARK, WINDOW
from habitat.sinks.files import write_partitioned
from habitat.streaming.arrivals import store_arrivals

TOTALS = ("batch bigint, new_rows bigint, total_planets bigint, highly_habitable bigint, requires_study bigint, "
          "scored bigint, score_sum double")
SUMS = ("total_planets", "highly_habitable", "requires_study", "scored", "score_sum")
MEANS = {"avg_masse": "masse", "avg_rayon": "rayon", "avg_distance": "distance", "avg_temperature": "temperature_moyenne"}


def stored_totals(spark: SparkSession, reports: str) -> DataFrame:
    """The classifier's totals after each batch reported so far."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(reports)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.read.schema(TOTALS).parquet(reports).drop("upto")


def add_totals(classified: DataFrame, reports: str) -> None:
    """Append the running totals of all batches of classified rows that have no report yet.

    ``classified`` is partitioned by ``batch``, so only the new batches' files are
    read.  Each report has a folder named for its last batch; one that is repeated
    finds nothing new, and one that failed is written anew."""
    spark = classified.sparkSession
    last = stored_totals(spark, reports).orderBy(F.desc("batch")).first()
    fresh = classified if last is None else classified.where(F.col("batch") > last["batch"])
    counted = fresh.groupBy("batch").agg(
        F.count("*").alias("total_planets"),
        F.count_if(F.col("planet_class") == "Highly Habitable").alias("highly_habitable"),
        F.count_if("requires_further_study").alias("requires_study"),
        F.count("habitability_score").alias("scored"),
        F.coalesce(F.sum("habitability_score"), F.lit(0)).cast("double").alias("score_sum")).persist()
    try:
        newest = counted.agg(F.max("batch")).first()[0]
        if newest is not None:
            so_far = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            sums = [(F.sum(c).over(so_far) + (last[c] if last else 0)).alias(c) for c in SUMS]
            counted.select("batch", F.col("total_planets").alias("new_rows"), *sums).coalesce(1).write.mode(
                "overwrite").parquet(f"{reports}/upto={newest}")
    finally:
        counted.unpersist()


def replay_totals(classified: DataFrame, arrivals: DataFrame, out: str) -> DataFrame:
    """The classifier's running totals after every batch, reported as the batches arrive under ``out``."""
    arrived, batches = store_arrivals(classified, arrivals, out)
    for batch in batches:
        add_totals(arrived.where(F.col("batch") <= batch), f"{out}/totals")
    return stored_totals(classified.sparkSession, f"{out}/totals").select(
        "batch", "new_rows", "total_planets", "highly_habitable", "requires_study",
        F.try_divide("score_sum", "scored").alias("avg_habitability"))


def _lateness(arrived: DataFrame) -> DataFrame:
    """Per batch, the time up to which windows had been published before it came."""
    lower = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return arrived.groupBy("batch").agg(F.max("kafka_timestamp").alias("newest")).select(
        "batch", (F.max("newest").over(lower) - F.expr(f"INTERVAL {WATERMARK}")).alias("limit"))


def correct_windows(legacy: DataFrame, arrivals: DataFrame, out: str) -> DataFrame:
    """Windows of legacy discoveries that messages arriving too late had left incomplete, with their right values.

    A window is published once a message ``WATERMARK`` newer than its end has come
    with an earlier batch.  The windows are stored by day under ``out``/windows, first
    as published; then the days with late messages are replaced by corrected ones.
    Both come from one aggregation, so running again gives the same table."""
    arrived, _ = store_arrivals(legacy, arrivals, out)
    slot = F.window("kafka_timestamp", WINDOW)
    rows = arrived.join(F.broadcast(_lateness(arrived)), "batch").withColumn("w", slot)  # one row a batch
    late = F.coalesce(F.col("w.end") <= F.col("limit"), F.lit(False))

    def means(wanted: Column, prefix: str = "") -> list[Column]:
        return [F.avg(F.when(wanted, F.col(c))).alias(prefix + name) for name, c in MEANS.items()]

    windows = rows.groupBy("w", "type", "statut").agg(
        F.count_if(~late).alias("published_count"), F.count_if(late).alias("late_count"), F.count("*").alias("count"),
        *means(F.lit(True)), *means(~late, "first_")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*",
        F.to_date("w.start").alias("day")).drop("w").checkpoint()
    key = ["window_start", "window_end", "type", "statut"]
    published = windows.where("published_count > 0").select(
        *key, F.col("published_count").alias("count"), *(F.col(f"first_{m}").alias(m) for m in MEANS), "day")
    write_partitioned(published, f"{out}/windows", "day")
    corrected = windows.where("late_count > 0")
    days = corrected.select("day").distinct()
    write_partitioned(windows.join(days, "day", "left_semi").select(*key, "count", *MEANS, "day"), f"{out}/windows", "day")
    return corrected.select(*key, "published_count", "late_count", "count", *MEANS)
