"""How planets change: dated versions from the topics, differences between two
stored runs, and what a bulk load left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitat.operators import scoring
from habitat.schemas import PLANET_FIELDS

MEASURES = PLANET_FIELDS[1:]


def _with_neighbour(rows: DataFrame, value: str, out: str, following: bool) -> DataFrame:
    """Add each row's previous (or following) ``value`` of the same Name by ``valid_from``.

    A name may hold a large share of all rows, so rows are compared within
    hours, and only the outermost row of each hour meets the other hours."""
    near, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    hourly = rows.withColumn("_hour", F.date_trunc("hour", "valid_from"))
    edges = hourly.groupBy("Name", "_hour").agg(edge(value, "valid_from").alias("_edge"))
    beyond = edges.select("Name", "_hour", near("_edge").over(
        Window.partitionBy("Name").orderBy("_hour")).alias("_beyond"))
    within = Window.partitionBy("Name", "_hour").orderBy("valid_from")
    return (hourly.withColumn("_near", near(value).over(within))
            .join(beyond, ["Name", "_hour"])
            .withColumn(out, F.coalesce("_near", "_beyond"))
            .drop("_hour", "_near", "_beyond"))


def planet_history(records: DataFrame) -> DataFrame:
    """Every planet's measured values with the period in which they were the newest known.

    ``records`` are normalised.  Of records with equal Name and time one counts,
    chosen as for the newest record per name.  Neighbours with equal measures
    (NaN equals NaN) form one version; a Name's last version has no ``valid_to``.
    The session needs a checkpoint folder: the records are stored once."""
    moments = records.groupBy("Name", F.col("kafka_timestamp").alias("valid_from")).agg(
        F.max_by(F.struct(*MEASURES), F.struct("offset", "partition", "topic")).alias("measures"))
    moments = _with_neighbour(moments.checkpoint(), "measures", "before", following=False)
    versions = moments.where(~F.col("measures").eqNullSafe(F.col("before"))).drop("before")
    dated = _with_neighbour(versions.checkpoint(), "valid_from", "valid_to", following=True)
    return dated.select("Name", "measures.*", "valid_from", "valid_to",
                        F.col("valid_to").isNull().alias("is_current"))


def run_changes(snapshots: DataFrame, earlier: str | None, later: str | None) -> DataFrame:
    """Planets new or gone, and colonisation scores that rose or fell, from one run to a later one.

    One row per name in either run, with its rows and mean score on each side.
    A run that is None has no rows."""
    before = F.col("run_id").eqNullSafe(F.lit(earlier))
    after = F.col("run_id").eqNullSafe(F.lit(later))
    runs = [r for r in (earlier, later) if r is not None]
    rows = scoring.with_colonisation_score(
        snapshots.where(F.col("run_id").isin(runs) & F.col("Name").isNotNull()))
    sides = rows.groupBy("Name").agg(
        F.count_if(before).alias("rows_before"), F.count_if(after).alias("rows_after"),
        F.avg(F.when(before, F.col("score_colonisation"))).alias("score_before"),
        F.avg(F.when(after, F.col("score_colonisation"))).alias("score_after"))
    change = (F.when(F.col("rows_before") == 0, "new").when(F.col("rows_after") == 0, "gone")
              .when(F.col("score_after") > F.col("score_before"), "up")
              .when(F.col("score_after") < F.col("score_before"), "down").otherwise("same"))
    return sides.select("Name", change.alias("change"), "rows_before", "rows_after",
                        "score_before", "score_after")


def bulk_load_reconciliation(sent: DataFrame, arrived: DataFrame) -> DataFrame:
    """Per name, the loadable lines sent, the messages that arrived and how many are missing.

    ``arrived`` are normalised records of the bulk topic; a replayed message
    (equal partition and offset) counts once."""
    lines = sent.select("Name", F.lit(1).alias("line"), F.lit(0).alias("message"))
    messages = arrived.select("Name", "partition", "offset").distinct().select(
        "Name", F.lit(0).alias("line"), F.lit(1).alias("message"))
    counts = lines.unionAll(messages).groupBy("Name").agg(
        F.sum("line").alias("csv_lines"), F.sum("message").alias("topic_messages"))
    missing = F.greatest(F.col("csv_lines") - F.col("topic_messages"), F.lit(0).cast("bigint"))
    return counts.withColumn("missing", missing)
