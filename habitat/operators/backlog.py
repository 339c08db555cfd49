"""How far a reader of topics is behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART = ("topic", "partition")
MESSAGE = (*PART, "offset")


def unread_messages(envelopes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per read batch, topic and partition: messages read, and those still unread with the oldest one's time.

    A batch's clock is the newest time of all messages read up to it.  A message counts
    as unread from the first clock that has reached its time until it is read, or for
    good if ``arrivals`` doesn't have it.  Messages are reduced to one row per partition
    and batch before any running total is taken."""
    # Repeated envelopes and arrivals count once.
    messages = envelopes.groupBy(*MESSAGE).agg(F.min("timestamp").alias("timestamp"))
    read_in = arrivals.groupBy(*MESSAGE).agg(F.min("batch").cast("bigint").alias("batch"))
    placed = messages.join(read_in, [*MESSAGE], "left").checkpoint()

    upto = Window.orderBy("batch")  # one row per batch
    clocks = placed.where("batch IS NOT NULL").groupBy("batch").agg(F.max("timestamp").alias("newest")).select(
        "batch", F.max("newest").over(upto).alias("clock"))
    # Each clock reaches the times since the one before.  Hours make that an equality join.
    hour = lambda c: F.floor(F.unix_micros(c) / 3_600_000_000)
    oldest = placed.select(F.min("timestamp")).scalar()
    since = clocks.select("batch", "clock", F.lag("clock").over(upto).alias("before"))
    hours = since.where("before IS NULL OR clock > before").select(
        F.col("batch").alias("due"), "clock", "before",
        F.explode(F.sequence(hour(F.coalesce("before", F.least(oldest, "clock"))), hour(F.col("clock")))).alias("hour"))
    due = placed.select(*PART, "timestamp", hour(F.col("timestamp")).alias("hour")).groupBy(*PART, "timestamp", "hour").agg(
        F.count("*").alias("n")).join(hours, "hour").where(
        (F.col("timestamp") <= F.col("clock")) & (F.col("before").isNull() | (F.col("timestamp") > F.col("before")))
    ).groupBy(*PART, F.col("due").alias("batch")).agg(F.sum("n").alias("came"))

    read = placed.groupBy(*PART, "batch").agg(F.count("*").alias("read_count"), F.min("timestamp").alias("first"))
    never = read.where("batch IS NULL").select(*PART, F.col("first").alias("never"))
    batches = clocks.agg(F.collect_list(F.struct("batch", "clock")).alias("all"))
    grid = placed.select(*PART).distinct().withColumn("b", F.explode(batches.scalar())).select(*PART, "b.*")
    rows = grid.join(read, [*PART, "batch"], "left").join(due, [*PART, "batch"], "left").join(never, [*PART], "left")
    so_far = Window.partitionBy(*PART).orderBy("batch")
    later = so_far.rowsBetween(1, Window.unboundedFollowing)
    # What was read by now had also come by now, so the rest of what had come is unread.
    unread = F.sum(F.coalesce("came", F.lit(0)) - F.coalesce("read_count", F.lit(0))).over(so_far)
    waiting = F.least(F.min("first").over(later), "never")
    return rows.select(
        "batch", *PART, F.coalesce("read_count", F.lit(0)).alias("read_count"), unread.alias("unread"),
        F.when(waiting <= F.col("clock"), waiting).alias("oldest_unread"))
