"""The better of two runs' models is taken into use; the whole analysis runs as one job."""

from __future__ import annotations

from pyspark.sql import functions as F

from habitat.operators import models as M
from habitat.plans import jobs, models
from habitat.schemas import RAW_FEATURES
from habitat.sources.tables import latest_two_runs


def test_the_better_model_is_promoted(spark, small_dir, tmp_path):
    root, small = f"{tmp_path}/models", {"numTrees": 5, "maxDepth": 4}
    later, earlier = latest_two_runs(spark.read.parquet(f"{small_dir}/run_manifest.parquet"))
    snapshots = spark.read.parquet(f"{small_dir}/snapshot_planets.parquet").where(F.col("run_id").isin(later, earlier)).cache()
    assert models.promoted_model(spark, root) is None
    first = models.promote_better(snapshots, None, later, root, **small).collect()
    assert [(r.model, r.trained_on, r.selected) for r in first] == [("new", later, True)]
    # Labels turned round teach the earlier run's model the opposite, so it must lose.
    label = F.when(F.col("run_id") == earlier, 1 - F.col(M.LABEL)).otherwise(F.col(M.LABEL))
    wrong = {r.model: r for r in models.promote_better(snapshots.withColumn(M.LABEL, label), earlier, later, root, **small).collect()}
    assert wrong["new"].auc > wrong["current"].auc and wrong["new"].selected and not wrong["current"].selected
    assert wrong["new"].n_test == wrong["current"].n_test > 0
    # With equal models the current one stays.
    same = {r.model: r.selected for r in models.promote_better(snapshots, later, later, root, **small).collect()}
    assert same == {"current": True, "new": False}
    used = models.promoted_model(spark, root)
    # A promotion that was lost before its report leaves the model in use.
    used.write().save(f"{root}/promotion_9/model")
    assert models.promoted_model(spark, root).uid == used.uid
    assert models.promote_better(snapshots, None, None, root).collect() == []


def test_whole_analysis(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/planet_messages.parquet")
    candidates = spark.read.parquet(f"{small_dir}/candidate_planets.parquet")
    assert jobs.full_analysis_run(messages.limit(0), candidates, str(tmp_path)).collect() == []
    got = dict(jobs.full_analysis_run(messages, candidates, str(tmp_path), "20260101_000000",
                                      cv_trees=(3,), cv_depths=(2,)).collect())
    whole = [c for c in candidates.collect() if all(c[f] is not None and c[f] == c[f] for f in RAW_FEATURES)]
    assert got["snapshot"] == got["statistics"] >= got["model"] > 0
    assert got["predictions"] == len(whole) and set(got) == {"snapshot", "statistics", "model", "predictions"}
