"""Classifier queries over the training rows of the latest complete run.

Fitted models are kept per (session, folder, run) for the life of the
process, so the queries that share a model (metrics, selection, importances,
prediction) do not refit it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitat.operators import models as M
from habitat.operators import summaries
from habitat.session import job_dir
from habitat.sinks.files import find_paths, write_json, write_parquet
from habitat.sources.tables import latest_complete_run_id, latest_two_runs, read_table, run_rows

_FITTED: dict[tuple, dict[str, PipelineModel]] = {}


def _training(spark: SparkSession, folder: str) -> tuple[DataFrame, str | None]:
    run_id = latest_complete_run_id(read_table(spark, folder, "run_manifest"))
    rows = run_rows(read_table(spark, folder, "snapshot_planets"), run_id)
    return M.training_rows(rows), run_id


def _split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, str | None]:
    rows, run_id = _training(spark, folder)
    split = rows.withColumn("split", M.split_column(F.col("Name")))
    return split.where("split = 'train'"), split.where("split = 'test'"), run_id


class _LazyModels(dict):
    """Fits each classifier the first time it is asked for."""

    def __init__(self, train: DataFrame):
        super().__init__()
        self.train = train

    def __missing__(self, name: str) -> PipelineModel:
        self[name] = M.fit(name, self.train)
        return self[name]

    def fit_all(self, names=M.MODEL_NAMES) -> None:
        """Fit every missing model, as concurrent Spark jobs."""
        missing = [n for n in names if n not in self]
        with ThreadPoolExecutor(max_workers=max(1, len(missing))) as pool:
            for name, model in zip(missing, pool.map(lambda n: M.fit(n, self.train), missing)):
                self[name] = model


def fitted_models(spark: SparkSession, folder: str) -> tuple[dict[str, PipelineModel], DataFrame]:
    train, test, run_id = _split(spark, folder)
    key = (spark.sparkContext.applicationId, folder, run_id)
    if key not in _FITTED:
        _FITTED[key] = _LazyModels(train)
    return _FITTED[key], test


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    return M.scaled_features(_training(spark, folder)[0])


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return M.train_test_split(_training(spark, folder)[0])


def _model_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    fitted, test = fitted_models(spark, folder)
    return M.test_predictions(fitted[name], test)


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _model_output(spark, folder, "RandomForest")


def gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _model_output(spark, folder, "GradientBoosting")


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _model_output(spark, folder, "LogisticRegression")


def classifier_metrics(spark: SparkSession, folder: str) -> DataFrame:
    fitted, test = fitted_models(spark, folder)
    fitted.fit_all()
    parts = [M.metrics(M.test_predictions(fitted[n], test), n) for n in M.MODEL_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.select_best(classifier_metrics(spark, folder))


def best_model(spark: SparkSession, folder: str) -> tuple[str, PipelineModel]:
    fitted, _ = fitted_models(spark, folder)
    name = select_best_model(spark, folder).first()["best_model"]
    return name, fitted[name]


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    fitted, _ = fitted_models(spark, folder)
    rows = [r for n in M.MODEL_NAMES for r in M.feature_importances(fitted[n], n)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """The mean AUC of every grid point; the forest fitted at the best one is stored."""
    forest, points = M.cross_validate(_training(spark, folder)[0])
    forest.write().overwrite().save(tuned_forest(spark, folder))
    best = max(range(len(points)), key=lambda i: (points[i][2], -i))
    return spark.createDataFrame(
        [(t, d, auc, i == best) for i, (t, d, auc) in enumerate(points)],
        "num_trees int, max_depth int, mean_auc double, best boolean")


def predict_habitability(spark: SparkSession, folder: str) -> DataFrame:
    _, model = best_model(spark, folder)
    scored = M.predict(model, read_table(spark, folder, "candidate_planets"))
    return scored.select("candidate_id", "Name", "Temperature", "Gravity", "Water_Presence",
                         "habitability_score", "prediction", "probability")


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.prediction_summary(predict_habitability(spark, folder))


def _model_path(spark: SparkSession, folder: str) -> str:
    return job_dir(spark, "model", folder) + "/selected_model"


def tuned_forest(spark: SparkSession, folder: str) -> str:
    """The folder of the forest that cross-validation chose."""
    return job_dir(spark, "model", folder) + "/tuned_forest"


def stored_model(spark: SparkSession, folder: str) -> str:
    """The folder of the selected model, which is fitted and stored first if it is missing."""
    target = _model_path(spark, folder)
    # A model's stages are written after its metadata.
    path = spark._jvm.org.apache.hadoop.fs.Path(target + "/stages")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        best_model(spark, folder)[1].write().overwrite().save(target)
    return target


def _promotions(spark: SparkSession, root: str, pattern: str) -> int:
    """The number of the last promotion under ``root`` of which ``pattern`` is there, 0 if none."""
    return max((int(m[1]) for m in find_paths(spark, f"{root}/promotion_*{pattern}", r"/promotion_(\d+)")), default=0)


def promoted_model(spark: SparkSession, root: str) -> PipelineModel | None:
    """The model in use: that of the last promotion which has its report."""
    number = _promotions(spark, root, "/report/_SUCCESS")
    return PipelineModel.load(f"{root}/promotion_{number}/model") if number else None


def promote_better(snapshots: DataFrame, earlier: str | None, later: str | None, root: str, **settings) -> DataFrame:
    """Fit a forest on each of two runs and store the one that predicts the later run's test planets better.

    A planet's side of the split depends on its name alone, so neither forest has seen
    a test planet.  The chosen model is stored beside earlier ones and counts once its
    report, which is returned, is written; until then the model before stays in use.
    The earlier run's forest stays unless the new one is better."""
    spark = snapshots.sparkSession

    def side(run_id: str, name: str) -> DataFrame:
        return M.training_rows(run_rows(snapshots, run_id)).where(M.split_column(F.col("Name")) == name)

    fitted = {name: (run_id, M.fit("RandomForest", side(run_id, "train"), **settings))
              for name, run_id in (("current", earlier), ("new", later))
              if run_id is not None and not side(run_id, "train").isEmpty()}
    schema = "model string, trained_on string, n_test bigint, auc double, selected boolean"
    if not fitted:
        return spark.createDataFrame([], schema)
    test = side(later, "test").persist()
    n_test, classes = test.agg(F.count("*"), F.count_distinct(M.LABEL)).first()
    aucs = {name: M.metrics(M.test_predictions(model, test), name).first()["auc"] if classes == 2 else None
            for name, (_, model) in fitted.items()}
    test.unpersist()
    chosen = "new" if "current" not in fitted or "new" in fitted and classes == 2 and aucs["new"] > aucs["current"] else "current"
    target = f"{root}/promotion_{_promotions(spark, root, '') + 1}"
    fitted[chosen][1].write().save(f"{target}/model")
    write_parquet(spark.createDataFrame([(name, run_id, n_test, aucs[name], name == chosen)
                                         for name, (run_id, _) in fitted.items()], schema), f"{target}/report")
    return spark.read.schema(schema).parquet(f"{target}/report")


def model_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """The forests of the two latest complete runs compared; the better one is stored for use."""
    later, earlier = latest_two_runs(read_table(spark, folder, "run_manifest"))
    return promote_better(read_table(spark, folder, "snapshot_planets"), earlier, later, job_dir(spark, "model_promotion", folder))


def model_persistence(spark: SparkSession, folder: str) -> DataFrame:
    name, model = best_model(spark, folder)
    root = job_dir(spark, "model", folder)
    target = _model_path(spark, folder)
    model.write().overwrite().save(target)
    write_json(classifier_metrics(spark, folder).withColumn("selected", F.col("model") == name),
               root + "/metrics")
    reloaded = PipelineModel.load(target)
    candidates = read_table(spark, folder, "candidate_planets")
    before = M.predict(model, candidates).select("candidate_id", "prediction", "probability")
    after = M.predict(reloaded, candidates).select(
        "candidate_id", F.col("prediction").alias("reloaded_prediction"),
        F.col("probability").alias("reloaded_probability"))
    return before.join(after, "candidate_id")
