"""Planets that resemble others: by their names, or by their measures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitat.functions.text import strip_unicode
from habitat.schemas import RAW_FEATURES

MOST_EDITS = 2
KNOWN_BLOCK, ASKED_BLOCK = 4_000, 4_000  # planets compared with each other in one task, about
SAMPLE = 100_000  # known planets by which the cells are cut


def _fold_case(names: pd.Series) -> pd.Series:
    """Full Unicode case folding, which SQL functions don't offer."""
    return names.str.casefold()


def _plain_names(names: DataFrame, name: str) -> DataFrame:
    """Names with their plain form, its digits and its length."""
    plain = names.withColumn("plain", F.pandas_udf(_fold_case, "string")(strip_unicode(F.col(name))))
    return plain.withColumns({"digits": F.regexp_replace("plain", "[^0-9]", ""), "size": F.length("plain")})


def _cut(size: Column, k: int) -> Column:
    """Where the k-th of three even pieces of a text begins, from 0."""
    return F.floor(size * k / (MOST_EDITS + 1)).cast("int")


def suggest_names(requested: DataFrame, known: DataFrame) -> DataFrame:
    """The closest known ``Name`` for each distinct ``requested_name`` that isn't known, or null.

    Names are compared without case and outer white space; they may differ in two
    characters at most, and in no digit.  A known name is cut into three pieces, of
    which two edits leave one whole: only names that share a piece, about in the
    same place, are compared."""
    missing = requested.select("requested_name").where("requested_name IS NOT NULL").distinct().join(
        known, F.col("requested_name") == F.col("Name"), "left_anti")
    asked = _plain_names(missing, "requested_name").checkpoint()
    choices = _plain_names(known.select("Name").where("Name IS NOT NULL"), "Name").groupBy("plain", "digits", "size").agg(
        F.min("Name").alias("Name"))

    pieces = range(MOST_EDITS + 1)
    filed = choices.select("*", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.substring("plain", _cut(F.col("size"), k) + 1, _cut(F.col("size"), k + 1) - _cut(
            F.col("size"), k)).alias("piece")) for k in pieces])).alias("p")).select(
        "plain", "Name", "digits", "size", "p.*")
    shifts = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    wanted = asked.withColumn("other", F.explode(F.transform(shifts, lambda d: F.col("size") + d))).where("other >= 0")
    wanted = wanted.withColumn("k", F.explode(F.array(*map(F.lit, pieces)))).withColumn("shift", F.explode(shifts))
    start = F.floor(F.col("other") * F.col("k") / len(pieces)).cast("int")
    end = F.floor(F.col("other") * (F.col("k") + 1) / len(pieces)).cast("int")
    wanted = wanted.where(start + F.col("shift") >= 0).select(
        "requested_name", F.col("plain").alias("wanted"), "digits", F.col("other").alias("size"), "k",
        F.substring("plain", start + F.col("shift") + 1, end - start).alias("piece")).distinct()
    near = wanted.join(filed, ["digits", "size", "k", "piece"]).withColumn(
        "distance", F.levenshtein("wanted", "plain", MOST_EDITS)).where("distance >= 0")
    best = near.groupBy("requested_name").agg(F.min(F.struct("distance", "Name")).alias("best"))
    return asked.select("requested_name").join(best, "requested_name", "left").select(
        "requested_name", F.col("best.Name").alias("suggestion"), F.col("best.distance").alias("distance"))


def _cuts(points: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Halve the points again and again: the measure and value at which each node of a binary tree is cut.

    Node i leads to 2i + 1, or to 2i + 2 where the measure is greater than the value."""
    measure, value = np.zeros(2**levels - 1, int), np.full(2**levels - 1, np.inf)
    waiting = [(0, points)]
    while waiting:
        node, own = waiting.pop()
        if node >= len(measure) or len(own) < 2 or not np.ptp(own, axis=0).any():
            continue
        # The bulk's spread counts, not that of a few planets far off.
        low, high = np.quantile(own, [0.1, 0.9], axis=0)
        column = int(np.argmax(high - low if (high > low).any() else np.ptp(own, axis=0)))
        values = own[:, column]
        middle = np.sort(values)[(len(values) - 1) // 2]
        measure[node], value[node] = column, middle if middle < values.max() else values[values < middle].max()
        beyond = values > value[node]
        waiting += [(2 * node + 1, own[~beyond]), (2 * node + 2, own[beyond])]
    return measure, value


def _cell(points: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The leaf of the tree of cuts in which each point lies, from 0."""
    measure, value = cuts
    node, rows = np.zeros(len(points), int), np.arange(len(points))
    for _ in range(len(measure).bit_length()):
        node = 2 * node + 1 + (points[rows, measure[node]] > value[node])
    return node - len(measure)


def _nearest(asked: pd.DataFrame, known: pd.DataFrame, columns: list[str], places: int) -> pd.DataFrame:
    """The nearest known planets of one cell, within its ``reach``, for every planet asked about."""
    known = known.sort_values("Name", key=lambda names: names.str.encode("utf-8"), ignore_index=True)
    points, names = np.ascontiguousarray(known[columns].to_numpy().T), known["Name"].to_numpy()
    found, distances = [np.zeros(0, int)], [np.zeros(0)]
    for name, reach, point in zip(asked["Name"], asked["reach"], asked[columns].to_numpy()):
        distance = np.sqrt(((points - point[:, None]) ** 2).sum(axis=0))
        at = np.flatnonzero((distance <= reach) & np.isfinite(distance))
        if len(at) > places + 1:  # one may be the namesake
            at = at[distance[at] <= np.partition(distance[at], places)[places]]
        at = at[names[at] != name]
        found.append(at[np.argsort(distance[at], kind="stable")][:places])
        distances.append(distance[found[-1]])
    at = np.concatenate(found)
    return pd.DataFrame({"asked": np.repeat(asked["asked"].to_numpy(), [len(f) for f in found[1:]]), "Name": names[at],
                         "Colonisable": known["Colonisable"].to_numpy()[at], "distance": np.concatenate(distances)})


def _search(asked: DataFrame, known: DataFrame, columns: list[str], places: int) -> DataFrame:
    """Compare planets with the known ones of their ``cell``, a block of them in each task."""
    asked = asked.checkpoint()
    blocks = F.broadcast(asked.groupBy("cell").agg(F.ceil(F.count("*") / ASKED_BLOCK).alias("blocks")))
    left = asked.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("asked"), "blocks")).drop("blocks")
    right = known.join(blocks, "cell").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).drop("blocks")
    return left.groupBy("cell", "block").cogroup(right.groupBy("cell", "block")).applyInPandas(
        lambda some, others: _nearest(some, others, columns, places),
        "asked bigint, Name string, Colonisable int, distance double")


def similar_planets(candidates: DataFrame, known: DataFrame, places: int = 5) -> DataFrame:
    """The known planets nearest to each candidate, each measure in standard deviations of the known ones.

    ``known`` has one row per Name.  Rows without all measures take no part, nor does
    a planet of the candidate's own name.  Repeated candidates are compared once.

    Known planets are filed in cells of similar measures, cut by a sample of at most
    about ``SAMPLE`` of them.  A candidate is compared with its own cell, and then with
    every other cell that has a corner nearer than the places found, so none is missed."""
    def measured(rows: DataFrame) -> DataFrame:
        return rows.where(" AND ".join(f"abs({c}) < double('Infinity')" for c in RAW_FEATURES))

    known = measured(known).checkpoint()
    asked = measured(candidates).groupBy("candidate_id", "Name", *RAW_FEATURES).agg(F.count("*").alias("copies")).withColumn(
        "asked", F.xxhash64("candidate_id", "Name", *RAW_FEATURES)).checkpoint()
    spread = known.agg(F.count("*").alias("n"), *[F.stddev_samp(c).alias(c) for c in RAW_FEATURES]).first()
    scaled = [F.col(c) / F.lit(spread[c]) for c in RAW_FEATURES if spread[c] and np.isfinite(spread[c])] or [F.lit(0.0)]
    columns = [f"m{i}" for i in range(len(scaled))]
    point = [c.cast("double").alias(m) for c, m in zip(scaled, columns)]

    sample = known.where(F.pmod(F.xxhash64("Name"), F.lit(spread["n"] // SAMPLE + 1)) == 0).select(*point).toPandas()
    cuts = _cuts(sample.to_numpy(float), (spread["n"] // KNOWN_BLOCK).bit_length())

    @F.pandas_udf("bigint")
    def cell(*measures: pd.Series) -> pd.Series:
        return pd.Series(_cell(np.column_stack(measures), cuts))

    # Of planets with equal measures only the first names can take a place.
    alike = Window.partitionBy(*columns).orderBy("Name")
    filed = known.select("Name", "Colonisable", *point).withColumn("nth", F.row_number().over(alike)).where(
        F.col("nth") <= places + 1).drop("nth").withColumn("cell", cell(*columns)).checkpoint()
    boxes = filed.groupBy("cell").agg(*[F.min(m) for m in columns], *[F.max(m) for m in columns]).toPandas().to_numpy(float)
    low, high = boxes[:, 1:len(columns) + 1], boxes[:, len(columns) + 1:]

    def other_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start:start + 500]
                at = part[columns].to_numpy()[:, None]
                gap = np.sqrt((np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=2))
                near = gap <= part["reach"].to_numpy()[:, None] * (1 + 1e-9)
                row, box = np.nonzero(near & (boxes[:, 0] != part["cell"].to_numpy()[:, None]))
                yield part.iloc[row].assign(cell=boxes[box, 0].astype(int))

    own = asked.select("asked", "Name", *point).withColumns({"cell": cell(*columns), "reach": F.lit(float("inf"))})
    near = _search(own, filed, columns, places).checkpoint()
    reach = near.groupBy("asked").agg(F.when(F.count("*") == places, F.max("distance")).alias("found"))
    wider = own.join(reach, "asked", "left").withColumn("reach", F.coalesce("found", "reach")).drop("found")
    far = _search(wider.mapInPandas(other_cells, wider.schema), filed, columns, places)

    order = Window.partitionBy("asked").orderBy("distance", "Name")
    best = near.union(far).withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
    repeated = asked.select("asked", "candidate_id", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return repeated.join(best, "asked").select("candidate_id", "place", "Name", "Colonisable", "distance")
