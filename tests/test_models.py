"""Classifier and clustering laws (no exact oracle exists for fitted models)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F
from habitat.operators import models as M
from habitat.plans import models
from habitat.sources.tables import latest_run_rows


@pytest.fixture(scope="module")
def metrics(spark, small_dir):
    return {r.model: r for r in models.classifier_metrics(spark, small_dir).collect()}


def test_split_is_by_name_and_repeatable(spark, small_dir):
    split = models.train_test_split(spark, small_dir)
    per_name = split.groupBy("Name").agg(F.countDistinct("split")).collect()
    assert all(r[1] == 1 for r in per_name)
    again = models.train_test_split(spark, small_dir).repartition(3)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_predictions_follow_probability(spark, small_dir):
    for name in ("random_forest", "gradient_boosting", "logistic_regression"):
        rows = getattr(models, name)(spark, small_dir).collect()
        assert rows
        for r in rows:
            assert 0.0 <= r.probability <= 1.0
            assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_selection_and_importances(spark, small_dir, metrics):
    best = models.select_best_model(spark, small_dir).first()
    assert best.auc == max(m.auc for m in metrics.values())
    imp = models.feature_importance(spark, small_dir).collect()
    assert len(imp) == 32
    for model in ("RandomForest", "GradientBoosting"):
        vals = [r.importance for r in imp if r.model == model]
        assert sum(vals) == pytest.approx(1.0, abs=1e-6)
        assert sorted(r.rank for r in imp if r.model == model) == list(range(1, 17))


def test_reloaded_model_predicts_identically(spark, small_dir):
    rows = models.model_persistence(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r.prediction == r.reloaded_prediction
        assert r.probability == r.reloaded_probability


def test_training_rows_of_one_file_are_dealt_to_all_cores(spark, monkeypatch):
    rows = spark.range(0, 4_000, 1, 1)
    assert M.spread(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(M, "ROWS_PER_TASK", 100)
    dealt = M.spread(rows)
    sizes = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(r["count"] for r in sizes) < 1_500
    assert sorted(r.id for r in dealt.collect()) == list(range(4_000))


def test_forest_depths_are_scored_as_if_fitted_alone(spark, small_dir, monkeypatch):
    rows = M.training_rows(latest_run_rows(spark, small_dir)).repartition(2, "Name").cache()
    fits, fit = [], RandomForestClassifier._fit
    with monkeypatch.context() as patch:
        patch.setattr(RandomForestClassifier, "_fit",
                      lambda self, data: fits.append((self.getNumTrees(), self.getMaxDepth())) or fit(self, data))
        fitted, points = M.cross_validate(rows, trees=(2, 4), depths=(2, 5))
    best = max(points, key=lambda p: p[2])[:2]
    assert sorted(fits[:-1]) == 3 * [(2, 5)] + 3 * [(4, 5)] and fits[-1] == best
    assert len(fitted.bestModel.stages[-1].trees) == best[0]
    forest = M._classifier("RandomForest")
    grid = ParamGridBuilder().addGrid(forest.numTrees, [2, 4]).addGrid(forest.maxDepth, [2, 5]).build()
    alone = CrossValidator(estimator=M.model_stages(forest), numFolds=3, seed=M.SEED, estimatorParamMaps=grid,
                           evaluator=BinaryClassificationEvaluator(), parallelism=4).fit(M.labelled(rows))
    expected = {(p[forest.numTrees], p[forest.maxDepth]): auc for p, auc in zip(grid, alone.avgMetrics)}
    assert {p[:2]: p[2] for p in points} == pytest.approx(expected, abs=1e-9)
