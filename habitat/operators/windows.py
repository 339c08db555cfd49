"""Event-time windows over legacy discovery messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = "5 minutes"
WATERMARK = "10 minutes"


def window_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("count"),
        F.avg("masse").alias("avg_masse"),
        F.avg("rayon").alias("avg_rayon"),
        F.avg("distance").alias("avg_distance"),
        F.avg("temperature_moyenne").alias("avg_temperature"),
    ]


def window_stats(legacy: DataFrame, duration: str = WINDOW, time_col: str = "kafka_timestamp") -> DataFrame:
    """Per tumbling window (epoch-aligned, start inclusive), type and status:
    row count and mean mass, radius, distance and temperature."""
    grouped = legacy.groupBy(F.window(time_col, duration).alias("w"), "type", "statut").agg(
        *window_aggregates())
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "type", "statut", "count", "avg_masse", "avg_rayon", "avg_distance", "avg_temperature")
