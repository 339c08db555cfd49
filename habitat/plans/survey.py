"""Queries over the labelled survey table (demo layout)."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitat.operators import clustering, statistics
from habitat.operators.models import split_column
from habitat.schemas import SURVEY_MEASURES
from habitat.session import job_dir
from habitat.sinks.files import write_json
from habitat.sources.tables import read_table

TARGET_FEATURES = ("masse", "rayon", "distance", "temperature", "eau")
FOREST_FEATURES = ("masse", "rayon", "distance", "temperature", "eau")


def _survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_planets")


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.target_correlations(_survey(spark, folder), TARGET_FEATURES, "habitable")


def outlier_entities(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.outlier_entities(_survey(spark, folder), SURVEY_MEASURES, "nom")


def quartile_summary(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.quartile_summary(_survey(spark, folder), SURVEY_MEASURES, "habitable")


def kmeans_fixed_k(spark: SparkSession, folder: str) -> DataFrame:
    assigned, _ = clustering.survey_clusters(_survey(spark, folder), SURVEY_MEASURES, k=3)
    return clustering.survey_cluster_profile(assigned)


def forest_split(rows: DataFrame) -> DataFrame:
    """70/30 split by name hash, so all rows of a name fall on one side."""
    return rows.withColumn("split", split_column(F.col("nom"), test_share=0.3))


def raw_feature_forest_model(spark: SparkSession, folder: str):
    rows = clustering.complete_rows(_survey(spark, folder), FOREST_FEATURES)
    rows = forest_split(rows).withColumn("label", F.col("habitable").cast("double"))
    assembled = VectorAssembler(inputCols=list(FOREST_FEATURES), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=100, maxDepth=5, seed=42, labelCol="label",
                                    featuresCol="features")
    model = forest.fit(assembled.where("split = 'train'"))
    return model, assembled.where("split = 'test'")


def raw_feature_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out survey planets labelled HABITABLE or NON HABITABLE with the
    class-1 probability, from a 100-tree forest on unscaled features.  The
    test accuracy and the five feature importances are stored as a JSON report."""
    model, test = raw_feature_forest_model(spark, folder)
    p1 = vector_to_array(F.col("probability"))[1]
    scored = model.transform(test).select(
        "nom", "habitable",
        F.when(p1 > 0.5, "HABITABLE").otherwise("NON HABITABLE").alias("label"),
        p1.alias("probability_habitable"))
    out = job_dir(spark, "raw_feature_forest", folder)
    accuracy = scored.agg(F.avg(((F.col("label") == "HABITABLE") == (F.col("habitable") == 1))
                                .cast("double")).alias("test_accuracy"))
    write_json(accuracy, f"{out}/accuracy")
    importances = [(f, float(v)) for f, v in zip(FOREST_FEATURES, model.featureImportances.toArray())]
    write_json(spark.createDataFrame(importances, "feature string, importance double"),
               f"{out}/importances")
    return scored


def survey_report_row(spark: SparkSession, folder: str) -> DataFrame:
    """One-row report: totals, type counts, means, habitable share, three
    correlations, cluster sizes and the number of outlier names."""
    rows = _survey(spark, folder)
    types = rows.where(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    type_counts = types.select(F.map_from_entries(F.collect_list(F.struct("type", "n")))).scalar()
    assigned, _ = clustering.survey_clusters(rows, SURVEY_MEASURES, k=3)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    cluster_sizes = sizes.select(F.map_from_entries(F.collect_list(F.struct("cluster", "n")))).scalar()
    n_clusters = sizes.select(F.count(F.lit(1)).cast("int")).scalar()
    anomalies = statistics.outlier_entities(rows, SURVEY_MEASURES, "nom").select(F.count(F.lit(1))).scalar()
    return rows.agg(
        F.count(F.lit(1)).alias("total_planets"),
        F.avg("masse").alias("mean_masse"), F.avg("rayon").alias("mean_rayon"),
        F.avg("temperature").alias("mean_temperature"),
        (F.lit(100.0) * F.count_if(F.col("habitable") == 1) / F.count(F.lit(1))).alias("habitable_pct"),
        statistics.pearson(F.col("eau"), F.col("temperature")).alias("corr_eau_temperature"),
        statistics.pearson(F.col("masse"), F.col("rayon")).alias("corr_masse_rayon"),
        statistics.pearson(F.col("habitable"), F.col("temperature")).alias("corr_habitable_temperature"),
    ).select(
        "total_planets", type_counts.alias("type_counts"), "mean_masse", "mean_rayon",
        "mean_temperature", F.col("habitable_pct").cast("double").alias("habitable_pct"),
        "corr_eau_temperature", "corr_masse_rayon", "corr_habitable_temperature",
        n_clusters.alias("n_clusters"), cluster_sizes.alias("cluster_sizes"),
        anomalies.alias("n_anomalies"))


def survey_report(spark: SparkSession, folder: str) -> DataFrame:
    """The survey report, also stored as JSON."""
    report = survey_report_row(spark, folder)
    path = job_dir(spark, "survey_report", folder)
    write_json(report, path)
    # JSON object keys are text: read cluster ids back as text, then as ints.
    fields = [T.StructField(f.name, T.MapType(T.StringType(), T.LongType()))
              if f.name == "cluster_sizes" else f for f in report.schema.fields]
    stored = spark.read.schema(T.StructType(fields)).json(path)
    return stored.withColumn("cluster_sizes",
                             F.transform_keys("cluster_sizes", lambda k, v: k.cast("int")))
