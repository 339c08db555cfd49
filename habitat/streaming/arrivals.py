"""Jobs that take in batches of messages in the order in which they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.operators import ranking, scoring
from habitat.streaming import current_planets

BOARD_COLUMNS = ("Name", "score_colonisation", "potentiel_colonisation", "kafka_timestamp")


def board(planets: DataFrame, size: int = 10) -> DataFrame:
    """The best planets by colonisation score, ties by name."""
    order = [F.col("score_colonisation").desc(), F.col("Name").asc()]
    top = ranking.top_k(scoring.with_colonisation_score(planets), order, size, BOARD_COLUMNS)
    return top.withColumnRenamed("position", "rang")


def store_arrivals(records: DataFrame, arrivals: DataFrame, out: str) -> tuple[DataFrame, list[int]]:
    """Store records by the batch in which they arrived; returns them with ``batch``, and all batches in order.

    ``arrivals`` gives the batch of a topic, partition and offset.  Records without one come last."""
    last = arrivals.agg(F.coalesce(F.max("batch") + 1, F.lit(0)).alias("n")).first()["n"]
    placed = records.join(arrivals, ["topic", "partition", "offset"], "left").withColumn(
        "batch", F.coalesce("batch", F.lit(last)).cast("bigint"))
    placed.write.partitionBy("batch").parquet(f"{out}/arrived")
    arrived = records.sparkSession.read.schema(placed.schema).parquet(f"{out}/arrived")
    return arrived, sorted(r["batch"] for r in arrived.select("batch").distinct().collect())


def replay_changes(records: DataFrame, arrivals: DataFrame, out: str) -> DataFrame:
    """What every batch of normalised records changed in the table of current planets under ``out``."""
    arrived, batches = store_arrivals(records, arrivals, out)
    for batch in batches:
        current_planets.take_in(arrived.where(F.col("batch") == batch), f"{out}/current", batch)
    return current_planets.changes(records.sparkSession, f"{out}/current")


def replay_board(records: DataFrame, arrivals: DataFrame, out: str, size: int = 10) -> DataFrame:
    """The board after every batch of normalised records.

    Each batch brings the table of current planets under ``out`` up to date, so its
    cost depends on the planets it touches, not on all earlier messages."""
    spark = records.sparkSession
    arrived, batches = store_arrivals(records, arrivals, out)
    for batch in batches:
        current_planets.take_in(arrived.where(F.col("batch") == batch), f"{out}/current", batch)
        board(current_planets.read_current(spark, f"{out}/current"), size).write.parquet(f"{out}/boards/batch={batch}")
    columns = "rang int, Name string, score_colonisation int, potentiel_colonisation string, kafka_timestamp timestamp"
    if not batches:
        return spark.createDataFrame([], f"batch bigint, {columns}")
    boards = spark.read.schema(f"{columns}, batch bigint").parquet(f"{out}/boards")
    return boards.select("batch", "rang", *BOARD_COLUMNS)
