"""Habitability classifiers with MLlib.

A fitted :class:`PipelineModel` holds every step from raw planet fields to a
prediction: the derived features (a ``SQLTransformer`` built from the scoring
rules), assembly, scaling by the sample standard deviation without centring,
and the classifier.  Stored models therefore score raw rows directly.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitat.functions import rules as R
from habitat.operators.scoring import habitability_score_column
from habitat.schemas import PLANET_FIELDS, RAW_FEATURES
from habitat.session import checkpoint_dir

LABEL = "Colonisable"
SEED = 42
DERIVED = R.FEATURE_FLAGS + ("temperature_squared", "gravity_sunlight_interaction",
                             "habitability_score")
FEATURES: tuple[str, ...] = RAW_FEATURES + DERIVED
MODEL_NAMES = ("RandomForest", "GradientBoosting", "LogisticRegression")
TEST_SHARE = 0.2
ROWS_PER_TASK = 5_000  # from which training in one more task pays


def _range_sql(c: str, lo: float, hi: float | None) -> str:
    if hi is None:
        return f"coalesce({c} > {lo} AND NOT isnan({c}), false)"
    return f"coalesce({c} BETWEEN {lo} AND {hi} AND NOT isnan({c}), false)"


def derived_feature_sql() -> str:
    """SQL adding the six flags, two nonlinear terms and the habitability score."""
    flags = {name: f"CASE WHEN {_range_sql(c, lo, hi)} THEN 1 ELSE 0 END"
             for name, c, lo, hi in R.FEATURE_FLAG_RULES}
    score = ("CAST((temperature_zone + earth_like_gravity + optimal_sunlight + Water_Presence "
             "+ moderate_rotation) / 5.0 AS DOUBLE)")
    inner = ", ".join(f"{v} AS {k}" for k, v in flags.items())
    return (f"SELECT *, {score} AS habitability_score FROM (SELECT *, {inner}, "
            "Temperature * Temperature AS temperature_squared, "
            "Gravity * Sunlight_Hours AS gravity_sunlight_interaction FROM __THIS__)")


def training_rows(rows: DataFrame) -> DataFrame:
    """Rows usable for training: nine planet fields present and not NaN, label 0 or 1."""
    cond = F.col(LABEL).isin(0, 1)
    for c in PLANET_FIELDS:
        cond = cond & F.col(c).isNotNull()
        if c != "Name":
            cond = cond & ~F.isnan(F.col(c))
    return rows.where(cond)


def with_derived_features(rows: DataFrame) -> DataFrame:
    return SQLTransformer(statement=derived_feature_sql()).transform(rows)


def scaled_features(rows: DataFrame) -> DataFrame:
    """(Name, features array<double>, Colonisable): the sixteen features divided
    by their sample standard deviation over the rows (0.0 where it is zero).

    The deviations come from one aggregation used as a scalar subquery."""
    derived = with_derived_features(rows)
    stds = derived.select(F.array(*[F.stddev_samp(F.col(c).cast("double")) for c in FEATURES])).scalar()
    raw = F.array(*[F.col(c).cast("double") for c in FEATURES])
    with_stds = derived.select("Name", LABEL, raw.alias("_raw"), stds.alias("_std"))
    scaled = F.transform("_raw", lambda x, i: F.when(F.col("_std")[i] > 0, x / F.col("_std")[i])
                         .otherwise(F.lit(0.0)))
    return with_stds.select("Name", scaled.alias("features"), LABEL)


def split_column(name: Column, test_share: float = TEST_SHARE) -> Column:
    """'test' or 'train' from a hash of the name alone (Spark's xxhash64, seed
    42), so a planet's rows stay on one side whatever the partitioning."""
    bucket = F.pmod(F.xxhash64(name), F.lit(10_000))
    return F.when(bucket < int(test_share * 10_000), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(rows: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    return rows.select(*PLANET_FIELDS, split_column(F.col("Name"), test_share).alias("split"))


def _classifier(model: str, **overrides):
    if model == "RandomForest":
        params = {"numTrees": 100, "maxDepth": 10, "seed": SEED, **overrides}
        return RandomForestClassifier(labelCol="label", featuresCol="features", **params)
    if model == "GradientBoosting":
        # Depth-8 boosted trees with single-row leaves overfit; leaves keep ten rows.
        params = {"maxIter": 50, "maxDepth": 8, "seed": SEED, "minInstancesPerNode": 10, **overrides}
        return GBTClassifier(labelCol="label", featuresCol="features", **params)
    if model == "LogisticRegression":
        params = {"maxIter": 200, "regParam": 0.01, **overrides}
        return LogisticRegression(labelCol="label", featuresCol="features", **params)
    raise ValueError(f"unknown model {model!r}")


def model_stages(classifier) -> Pipeline:
    """Raw planet fields -> derived features -> assembled -> scaled -> classifier."""
    return Pipeline(stages=[
        SQLTransformer(statement=derived_feature_sql()),
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withStd=True, withMean=False),
        classifier,
    ])


def labelled(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.col(LABEL).cast("double"))


def spread(rows: DataFrame) -> DataFrame:
    """The same rows, dealt to all cores if there are enough of them.

    Planets are narrow: a million fit one part of a file, which one task reads.
    Training passes over its rows hundreds of times, each time in as many tasks."""
    sizes = rows.groupBy(F.spark_partition_id()).count()
    total, largest = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.max("count")).first()
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, total // ROWS_PER_TASK)
    return rows.repartition(tasks) if tasks > 1 and largest > 2 * total / tasks else rows


def fit(model: str, train: DataFrame, **overrides) -> PipelineModel:
    """Fit one named classifier, with its feature stages, on training rows."""
    return model_stages(_classifier(model, **overrides)).fit(labelled(spread(train)))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (of class 1) and ``prediction`` (1.0 exactly when the
    probability exceeds 0.5)."""
    out = model.transform(rows)
    p1 = vector_to_array(F.col("probability"))[1]
    return out.withColumn("p1", p1).drop("probability", "prediction", "rawPrediction").withColumns({
        "probability": F.col("p1"),
        "prediction": F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0),
    }).drop("p1")


def test_predictions(model: PipelineModel, test: DataFrame) -> DataFrame:
    return score(model, test).select("Name", LABEL, "prediction", "probability")


def metrics(predictions: DataFrame, model_name: str) -> DataFrame:
    """ROC AUC (exact, ties counting half), accuracy, and class-weighted F1 and
    precision from one confusion-count aggregation."""
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0,
    ).evaluate(predictions.withColumn("label", F.col(LABEL).cast("double")))
    y, p = F.col(LABEL).cast("double"), F.col("prediction")
    counts = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    prec1, rec1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    prec0, rec0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1 = ratio(2 * prec1 * rec1, prec1 + rec1)
    f1_0 = ratio(2 * prec0 * rec0, prec0 + rec0)
    w1, w0 = ratio(tp + fn, n), ratio(tn + fp, n)
    return counts.select(
        F.lit(model_name).alias("model"),
        F.lit(float(auc)).alias("auc"),
        ratio(tp + tn, n).alias("accuracy"),
        (w1 * f1_1 + w0 * f1_0).alias("f1"),
        (w1 * prec1 + w0 * prec0).alias("precision"),
        F.col("n").cast("bigint").alias("n_test"),
    )


def select_best(metrics_rows: DataFrame, order: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """Highest AUC; ties keep the earlier model in ``order``; always one row."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    # One row per model reaches this window.
    w = Window.orderBy(F.col("auc").desc_nulls_last(), pos)
    return metrics_rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        F.col("model").alias("best_model"), "auc")


def feature_importances(model: PipelineModel, model_name: str) -> list[tuple]:
    """(model, feature, importance, rank) for a tree model; empty otherwise."""
    last = model.stages[-1]
    if not hasattr(last, "featureImportances"):
        return []
    values = last.featureImportances.toArray().tolist()
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(model_name, FEATURES[i], float(values[i]), rank[i]) for i in range(len(values))]


def _votes(forest: RandomForestClassificationModel, depths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """For every depth and every leaf of a forest: the share of class 1 that the leaf's
    rows are given if trees end at that depth.  Also where each tree's leaves begin.

    Like a fitted tree, a shorter one has no two sibling leaves of the same class."""
    folder = f"{checkpoint_dir(SparkSession.active())}/forest-{uuid.uuid4().hex}"
    forest.write().save(folder)
    nodes = SparkSession.active().read.parquet(f"{folder}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "leftChild", "rightChild", "prediction", F.coalesce(F.try_divide(
            F.get("impurityStats", F.lit(1)), F.aggregate("impurityStats", F.lit(0.0), lambda a, x: a + x)),
            F.lit(0.0)).alias("share")).toPandas().sort_values(["treeID", "id"], ignore_index=True)
    roots = np.flatnonzero(nodes["id"] == 0)
    start = roots[nodes["treeID"]]
    left, right = (np.where(nodes[c] < 0, -1, nodes[c] + start) for c in ("leftChild", "rightChild"))
    leaf, label = left < 0, nodes["prediction"].to_numpy()
    levels = [roots]
    while (inner := levels[-1][~leaf[levels[-1]]]).size:
        levels.append(np.concatenate([left[inner], right[inner]]))
    votes = []
    for depth in depths:
        ends, share = leaf.copy(), nodes["share"].to_numpy(copy=True)
        for level in reversed(range(len(levels))):
            inner = levels[level][~leaf[levels[level]]]
            a, b = left[inner], right[inner]
            ends[inner] = (level >= depth) | (ends[a] & ends[b] & (label[a] == label[b]))
        for level in levels:  # what lies below an end is given the end's share
            inner = level[~leaf[level] & ends[level]]
            for child in (left[inner], right[inner]):
                ends[child], share[child] = True, share[inner]
        votes.append(share[leaf])
    return np.array(votes), np.cumsum(leaf)[roots] - leaf[roots]


class ForestSearch(CrossValidator):
    """Cross-validation of random forests that differ in their number of trees and depth only.

    Trees grow level by level, so a deep forest cut at a lower depth is the forest that a
    fit of that depth gives.  Each fold therefore fits one forest for each number of
    trees, whose leaves give the scores of every depth."""

    def _fit(self, dataset: DataFrame) -> CrossValidatorModel:
        pipeline, grid = self.getEstimator(), self.getEstimatorParamMaps()
        forest = pipeline.getStages()[-1]
        depths: dict[int, list[int]] = {}
        for point in grid:
            depths.setdefault(point[forest.numTrees], []).append(point[forest.maxDepth])
        # Folds are drawn row by row, so all of them must see the rows in the same order.
        dataset = dataset.persist(StorageLevel.MEMORY_AND_DISK)

        def metrics(fold: tuple[DataFrame, DataFrame], trees: int) -> dict[tuple[int, int], float]:
            train, validation = fold
            deepest = pipeline.fit(train, {forest.numTrees: trees, forest.maxDepth: max(depths[trees])})
            found = self._depth_metrics(deepest, validation, depths[trees])
            return {(trees, depth): metric for depth, metric in zip(depths[trees], found)}

        with ThreadPoolExecutor(max_workers=self.getParallelism()) as pool:
            fits = [[pool.submit(metrics, fold, trees) for trees in depths] for fold in self._kFold(dataset)]
            by_fold = [{size: metric for fit in fold for size, metric in fit.result().items()} for fold in fits]
        table = [[fold[point[forest.numTrees], point[forest.maxDepth]] for point in grid] for fold in by_fold]
        means, deviations = np.mean(table, axis=0), np.std(table, axis=0)
        best = pipeline.fit(dataset, grid[int(np.argmax(means))])
        dataset.unpersist()
        return self._copyValues(CrossValidatorModel(best, means.tolist(), None, deviations.tolist()))

    def _depth_metrics(self, fitted: PipelineModel, validation: DataFrame, depths: list[int]) -> list[float]:
        """The metric of a forest cut at each of ``depths``, on rows that it has not seen."""
        forest, evaluator = fitted.stages[-1], self.getEvaluator()
        votes, first = _votes(forest, depths)

        @F.pandas_udf("array<double>")
        def scores(leaves: pd.Series) -> pd.Series:
            at = np.stack(leaves.to_numpy()).astype(np.int64) + first
            return pd.Series(list(np.stack([v[at].sum(axis=1) for v in votes], axis=1)))

        forest.setLeafCol("leaves").setPredictionCol("").setProbabilityCol("").setRawPredictionCol("")
        scored = fitted.transform(validation).select(
            "label", scores(vector_to_array("leaves")).alias("scores")).persist(StorageLevel.MEMORY_AND_DISK)
        metrics = [evaluator.evaluate(scored.select("label", F.col("scores")[i].alias(evaluator.getRawPredictionCol())))
                   for i in range(len(depths))]
        scored.unpersist()
        return metrics


def cross_validate(rows: DataFrame, trees: Sequence[int] = (30, 50, 100),
                   depths: Sequence[int] = (5, 8, 10), folds: int = 3, seed: int = SEED,
                   parallelism: int = 4):
    """Grid search of the forest by k-fold ROC AUC; returns the fitted
    CrossValidatorModel and the grid points in (trees, depth) order."""
    forest = _classifier("RandomForest")
    grid_points = [(t, d) for t in trees for d in depths]
    grid = ParamGridBuilder().addGrid(forest.numTrees, list(trees)).addGrid(
        forest.maxDepth, list(depths)).build()
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    cv = ForestSearch(estimator=model_stages(forest), estimatorParamMaps=grid, evaluator=evaluator,
                      numFolds=folds, seed=seed, parallelism=parallelism)
    fitted = cv.fit(labelled(spread(rows)))
    by_point = {}
    for params, metric in zip(grid, fitted.avgMetrics):
        key = (params[forest.numTrees], params[forest.maxDepth])
        by_point[key] = float(metric)
    return fitted, [(t, d, by_point[(t, d)]) for t, d in grid_points]


def predict(model: PipelineModel, candidates: DataFrame) -> DataFrame:
    """Score candidate rows.  Rows with a missing or NaN measure keep null
    prediction and probability; the rule-based habitability score is added.
    Measures beyond any planet's, infinite ones included, count as +-1e100, so
    that the features derived from them stay finite."""
    valid = F.lit(True)
    for c in RAW_FEATURES:
        valid = valid & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    keep = [c for c in candidates.columns]
    base = candidates.withColumn("_valid", valid).withColumn(
        "_rule_score", habitability_score_column())
    originals = base.select(*[F.col(c).alias(f"_o_{c}") for c in keep], "_valid", "_rule_score",
                            *[F.when(F.col("_valid"), F.greatest(
                                F.lit(-1e100), F.least(F.lit(1e100), F.col(c)))).otherwise(F.lit(0)).cast(
                                "double" if c not in ("Num_Moons", "Minerals", "Water_Presence")
                                else "int").alias(c) for c in RAW_FEATURES])
    scored = score(model, originals)
    return scored.select(
        *[F.col(f"_o_{c}").alias(c) for c in keep], F.col("_rule_score").alias("habitability_score"),
        F.when(F.col("_valid"), F.col("prediction")).alias("prediction"),
        F.when(F.col("_valid"), F.col("probability")).alias("probability"),
    )
