"""Many-name profiles: newest record with its scores and board rank, and the
presence audit of stored runs.  Both reduce each side to one row per name
before joining, so a popular name never multiplies rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.operators import ranking, scoring
from habitat.schemas import PLANET_FIELDS


def requested_names(requests: DataFrame) -> DataFrame:
    """Distinct non-null requested names."""
    return requests.where(F.col("requested_name").isNotNull()).select("requested_name").distinct()


def planet_profile(records: DataFrame, requests: DataFrame, board_size: int = 10,
                   ranked: DataFrame | None = None) -> DataFrame:
    """Profile of every requested name that has a record.

    ``records``: one row per Name (for example the newest record per name).
    ``ranked``: the records of all planets on the board, where ``records`` has
    only some of them.  The board is the top ``board_size`` records by colonisation score (ties by
    name); off-board names get a null ``rang``."""
    scored = scoring.with_colonisation_score(scoring.with_habitability_label(records))
    every = scored if ranked is None else scoring.with_colonisation_score(ranked)
    order = [F.col("score_colonisation").desc(), F.col("Name").asc_nulls_last()]
    board = ranking.top_k(every, order, board_size, ("Name",)).select(
        "Name", F.col("position").alias("rang"))
    names = requested_names(requests)
    found = names.join(scored, names["requested_name"] == scored["Name"])
    # At most board_size rows: a bounded broadcast.
    placed = found.join(F.broadcast(board), "Name", "left")
    return placed.select(
        "requested_name", *PLANET_FIELDS[1:], "conditions_habitables", "score_colonisation",
        "potentiel_colonisation", F.col("rang").cast("int").alias("rang"))


def presence_audit(requests: DataFrame, raw: DataFrame, habitability: DataFrame,
                   colonisation: DataFrame) -> DataFrame:
    """Rows per requested name in the raw, habitability and colonisation
    datasets of a run; passes with a raw row and at least one result row."""
    names = requested_names(requests)
    labels = ("raw_count", "habitability_count", "colonisation_count")
    rows = [ds.select("Name", F.lit(label).alias("part")) for label, ds in zip(labels, (raw, habitability, colonisation))]
    counted = reduce(DataFrame.unionAll, rows).groupBy("Name").agg(
        *(F.count_if(F.col("part") == label).alias(label) for label in labels))
    out = names.join(counted, names["requested_name"] == counted["Name"], "left").drop("Name")
    out = out.fillna(0, ["raw_count", "habitability_count", "colonisation_count"])
    return out.withColumn(
        "passed",
        (F.col("raw_count") > 0)
        & ((F.col("habitability_count") > 0) | (F.col("colonisation_count") > 0)),
    )
