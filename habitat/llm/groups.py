"""Joins and linked groups that survive keys shared by a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.llm.arrow import free_name

# A key with more than one in so many rows is large.  There are fewer such keys
# than this number, whatever the size of the tables, so they can be broadcast.
SHARE = 200


def join_to_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, spread: str) -> DataFrame:
    """Left join of many rows to one row per key, without sending a large key to one task.

    ``groups`` has a row per value of the column ``key``, with its number of
    rows in ``size``; ``total`` is their sum.  Large keys are broadcast.  Their
    rows take part in the shuffled join under a hash of ``spread``, where they
    match nothing.
    """
    kind = groups.schema[key].dataType
    values = [c for c in groups.columns if c not in (key, size)]
    large = F.broadcast(groups.where(F.col(size) * SHARE > total).select(
        F.col(key), F.lit(True).alias("_large"), *(F.col(c).alias(f"_large_{c}") for c in values)))
    place = free_name(rows, "_place")
    rest = groups.where(F.col(size) * SHARE <= total).select(
        F.col(key).alias(place), *(F.col(c).alias(f"_small_{c}") for c in values))
    found = rows.join(large, key, "left").withColumn(
        place, F.when(F.col("_large"), F.xxhash64(F.lit("spread"), F.col(spread)).cast(kind)).otherwise(F.col(key)))
    return found.join(rest, place, "left").select(
        *rows.columns,
        *(F.when(F.col("_large"), F.col(f"_large_{c}")).otherwise(F.col(f"_small_{c}")).alias(c) for c in values),
    )


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id`` and ``root``.

    ``links`` has long columns ``a`` and ``b``.  Every round ties the larger
    neighbours of an id to its smallest neighbour, then does the same among the
    smaller ones; it ends when the links have become stars.  Each round is
    checkpointed, so a lost executor repeats one round at most.
    """
    links = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        summary = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(summary) == state or summary[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        state, total = tuple(summary), 2 * summary[0]
        both = links.union(links.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count("*").alias("n"))
        links = join_to_groups(both.where(F.col("v") > F.col("u")), least, "u", "n", total, "v").select(
            F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        tied = join_to_groups(links, least, "a", "n", total, "b")
        links = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b")).union(
            least.select("a", "m")).distinct().checkpoint()
