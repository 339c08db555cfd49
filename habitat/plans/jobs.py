"""End-to-end jobs: each reads its inputs once, writes its datasets and
returns the row(s) it reports.

Jobs take explicit output folders.  The ``*_query`` forms of (spark, folder)
write under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitat.operators import clustering, filters, ingest, ranking, scoring, statistics, summaries
from habitat.operators import models as M
from habitat.plans import models as model_q
from habitat.schemas import PLANET_FIELDS, TOPIC_BULK, TOPIC_SINGLE
from habitat.session import ensure_checkpoint_dir, job_dir
from habitat.sinks import catalog, runs
from habitat.sinks.files import write_json, write_parquet
from habitat.sinks.topics import publish
from habitat.sources.tables import latest_complete_run_id, read_table, run_rows

RAW_COLUMNS = PLANET_FIELDS + ("timestamp_reception", "source")


# ----------------------------------------------------------- snapshot run

def colonisation_snapshot_run(messages: DataFrame, out_root: str, run_id: str | None = None,
                              topic: str = TOPIC_SINGLE) -> DataFrame:
    """Score and rank one bounded read of a topic and store it as a run.

    The read is validated once and checkpointed, so the quarantine, the raw
    rows and every result see the same messages.  Results are computed from
    the stored raw rows; the manifest row is written last.  Returns the
    manifest row, or no row when nothing was accepted (nothing is written)."""
    spark = messages.sparkSession
    ensure_checkpoint_dir(spark)
    run_id = run_id or runs.new_run_id()
    inspected = ingest.inspect_messages(messages.where(F.col("topic") == topic)).checkpoint(eager=True)
    accepted = ingest.normalize_inspected(inspected)
    if accepted.isEmpty():
        return spark.createDataFrame([], "run_id string, timestamp string, nb_planetes bigint, "
                                         "type_analyse string, description string")
    runs.reopen_run(out_root, run_id, accepted)
    runs.write_run_dataset(ingest.rejected_messages(inspected), out_root, "quarantine/planets", run_id)
    runs.write_run_dataset(accepted.select(*RAW_COLUMNS), out_root, "raw_data/planets", run_id)
    raw = runs.read_run_dataset(spark, out_root, "raw_data/planets", run_id).drop("run_id")
    outputs = {
        "stats/basic_stats": summaries.basic_stats(raw),
        "results/habitability": scoring.with_habitability_label(raw).select(
            "Name", "Temperature", "Gravity", "Water_Presence", "Sunlight_Hours",
            "conditions_habitables"),
        "results/colonisation": scoring.with_colonisation_score(raw).select(
            "Name", "Temperature", "Gravity", "Water_Presence", "Sunlight_Hours", "Minerals",
            "score_colonisation", "potentiel_colonisation"),
        "results/top10_colonisation": ranking.top_colonisation(raw),
    }
    for name, df in outputs.items():
        runs.write_run_dataset(df, out_root, name, run_id)
    runs.complete_run(out_root, run_id, runs.manifest_row(spark, run_id, raw))
    stored = runs.read_run_dataset(spark, out_root, runs.MANIFEST, run_id)
    return stored.select("run_id", "timestamp", "nb_planetes", "type_analyse", "description")


def colonisation_snapshot_run_query(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "colonisation_snapshot_run", folder)
    return colonisation_snapshot_run(read_table(spark, folder, "planet_messages"), out)


# -------------------------------------------------------- statistics run

def planet_statistics_run(rows: DataFrame, out_root: str, write_tables: bool = True,
                          tables_root: str | None = None) -> DataFrame:
    """Profile, correlate, cluster and find outliers in one run's rows; store
    every result, the summary row and the catalog tables.  Outliers use the
    sketch fences so the job scales to inputs too large for exact ranks."""
    spark = rows.sparkSession
    out = out_root.rstrip("/")
    rows = rows.persist()
    fences = statistics.iqr_bounds_approx(rows)
    outliers = statistics.iqr_outliers(rows, fences)
    matrix = statistics.correlation_matrix(rows)
    selection = clustering.select_k(rows)
    assigned = clustering.assign(selection)
    side = {
        "describe_columns": summaries.describe_columns(rows),
        "value_counts": summaries.value_counts(rows),
        "temperature_zones": summaries.temperature_zones(rows),
        "correlation_matrix": matrix,
        "significant_pairs": statistics.significant_pairs(matrix),
        "water_group_means": summaries.water_group_means(rows),
        "water_temperature": summaries.water_temperature(rows),
        "temperate_zone": filters.temperate_zone(rows),
        "water_minerals": summaries.water_minerals(rows),
        "kmeans_select_k": selection.scores,
        "kmeans_assign": assigned.select("Name", "Minerals", "Gravity", "Temperature",
                                         "Water_Presence", "Colonisable", "cluster"),
        "cluster_profile": clustering.cluster_profile(assigned),
        "iqr_bounds_approx": fences,
        "iqr_outliers": outliers,
        "colonisable_cohorts": summaries.colonisable_cohorts(rows),
        "water_crosstab": summaries.water_crosstab(rows),
    }
    for name, df in side.items():
        write_parquet(df, f"{out}/{name}", mode="overwrite")
    summary = summaries.analytics_summary(rows, spark.read.parquet(f"{out}/iqr_outliers"))
    write_parquet(summary, f"{out}/analytics_summary", mode="overwrite")
    if write_tables:
        where = (lambda t: f"{tables_root.rstrip('/')}/{t}") if tables_root else (lambda t: None)
        catalog.overwrite_table(spark, rows.select(*PLANET_FIELDS), "raw_data",
                                location=where("raw_data"))
        clustered = assigned.select(*PLANET_FIELDS, "cluster")
        catalog.overwrite_table(spark, clustered, "clustered_data", location=where("clustered_data"))
    selection.features.unpersist()
    rows.unpersist()
    return summary


def planet_statistics_run_query(spark: SparkSession, folder: str) -> DataFrame:
    run_id = latest_complete_run_id(read_table(spark, folder, "run_manifest"))
    if run_id is None:
        raise RuntimeError("no complete run to analyse")
    rows = run_rows(read_table(spark, folder, "snapshot_planets"), run_id)
    out = job_dir(spark, "planet_statistics_run", folder) + f"/{run_id}"
    summary = planet_statistics_run(rows, out, tables_root=job_dir(spark, "catalog", folder))
    return spark.read.parquet(f"{out}/analytics_summary").select(*summary.columns)


# ------------------------------------------------------------ bulk load

def csv_bulk_load(lines: DataFrame, out_root: str, bootstrap_servers: str | None = None,
                  topic: str = TOPIC_BULK) -> DataFrame:
    """Cast and validate every CSV line, publish the loadable ones to the bulk
    topic and keep rejected lines with their reasons.  Without a broker the
    messages are stored as a Parquet topic dump in the output folder."""
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    out = out_root.rstrip("/")
    verdicts = ingest.csv_verdicts(lines).checkpoint(eager=True)
    good = verdicts.where("accepted").withColumn("Name", ingest.strip_unicode(F.col("Name")))
    messages = ingest.encode_records(good, topic)
    if bootstrap_servers:
        publish(messages, bootstrap_servers, topic)
    else:
        write_parquet(messages, f"{out}/published", mode="overwrite")
    keys = [c for c in ("file_name", "line_no") if c in verdicts.columns]
    write_parquet(verdicts.where(~F.col("accepted")).select(*keys, "reasons"),
                  f"{out}/rejected", mode="overwrite")
    return verdicts.agg(
        F.count(F.lit(1)).alias("total_processed"),
        F.count_if(F.col("accepted")).alias("success_count"),
        F.count_if(~F.col("accepted")).alias("error_count"),
    )


def csv_bulk_load_query(spark: SparkSession, folder: str) -> DataFrame:
    return csv_bulk_load(read_table(spark, folder, "planet_csv"),
                         job_dir(spark, "csv_bulk_load", folder))


# ------------------------------------------------------ feed monitor

def ingest_monitor_report(messages: DataFrame, out_root: str) -> DataFrame:
    """Recognised messages, feed summary, temperature bands, planets with water
    that are colonisable, and per-topic counts; the report is stored as JSON."""
    out = out_root.rstrip("/")
    ensure_checkpoint_dir(messages.sparkSession)
    records = ingest.recognised_records(messages).checkpoint()
    summary = summaries.feed_summary(records)
    write_parquet(ingest.recognised_messages(messages), f"{out}/recognised_messages", "overwrite")
    write_json(summary, f"{out}/report/feed_summary")
    write_json(summaries.temperature_bands(records), f"{out}/report/temperature_bands")
    write_json(filters.water_colonisable_list(records), f"{out}/report/water_colonisable")
    write_json(ingest.topic_counts(messages), f"{out}/report/topic_counts")
    return messages.sparkSession.read.schema(summary.schema).json(f"{out}/report/feed_summary")


def ingest_monitor_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_monitor_report(read_table(spark, folder, "planet_messages"),
                                 job_dir(spark, "ingest_monitor_report", folder))


# --------------------------------------------------------- model training

def habitability_model_training(rows: DataFrame, candidates: DataFrame, out_root: str,
                                cv_trees=(30, 50, 100), cv_depths=(5, 8, 10)) -> DataFrame:
    """Train the three classifiers on a repeatable split, compare them, explain
    and tune the forest, score candidates, and store model, metrics and
    predictions.  Returns the metrics with the selected model flagged."""
    spark = rows.sparkSession
    out = out_root.rstrip("/")
    training = M.spread(M.training_rows(rows))
    split = training.withColumn("split", M.split_column(F.col("Name")))
    write_parquet(split, f"{out}/train_test_split", "overwrite")
    split = spark.read.parquet(f"{out}/train_test_split")
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    # The three fits and the grid search are independent: run them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(M.MODEL_NAMES) + 1) as pool:
        models = pool.map(lambda n: M.fit(n, train), M.MODEL_NAMES)
        search = pool.submit(M.cross_validate, split, trees=cv_trees, depths=cv_depths)
        fitted = dict(zip(M.MODEL_NAMES, models))
        tuned, points = search.result()
    parts = [M.metrics(M.test_predictions(fitted[n], test), n) for n in M.MODEL_NAMES]
    metrics = parts[0].unionByName(parts[1]).unionByName(parts[2])
    write_parquet(metrics, f"{out}/metrics", "overwrite")
    metrics = spark.read.parquet(f"{out}/metrics")
    best = M.select_best(metrics).first()["best_model"]
    flagged = metrics.withColumn("selected", F.col("model") == best)
    write_json(flagged, f"{out}/metrics_json")
    importances = [r for n in M.MODEL_NAMES for r in M.feature_importances(fitted[n], n)]
    write_json(spark.createDataFrame(importances, "model string, feature string, importance double, "
                                                  "rank int"), f"{out}/importances_json")
    tuned.bestModel.write().overwrite().save(f"{out}/tuned_model")
    best_i = max(range(len(points)), key=lambda i: (points[i][2], -i))
    write_parquet(spark.createDataFrame(
        [(t, d, a, i == best_i) for i, (t, d, a) in enumerate(points)],
        "num_trees int, max_depth int, mean_auc double, best boolean"), f"{out}/cross_validate",
        "overwrite")
    model = fitted[best]
    model.write().overwrite().save(f"{out}/model")
    predictions = M.predict(model, candidates)
    write_parquet(predictions, f"{out}/predictions", "overwrite")
    write_parquet(summaries.prediction_summary(spark.read.parquet(f"{out}/predictions")),
                  f"{out}/prediction_summary", "overwrite")
    return flagged.select("model", "auc", "accuracy", "f1", "precision", "n_test", "selected")


def habitability_model_training_query(spark: SparkSession, folder: str) -> DataFrame:
    run_id = latest_complete_run_id(read_table(spark, folder, "run_manifest"))
    rows = run_rows(read_table(spark, folder, "snapshot_planets"), run_id)
    return habitability_model_training(rows, read_table(spark, folder, "candidate_planets"),
                                       job_dir(spark, "habitability_model_training", folder))


# ----------------------------------------------------------- whole analysis

def full_analysis_run(messages: DataFrame, candidates: DataFrame, out_root: str, run_id: str | None = None,
                      **grid) -> DataFrame:
    """Store a snapshot of the messages, profile it, train the model on it and score the candidates.

    All stages after the first read the stored snapshot, so messages that arrive
    meanwhile change nothing.  A stage that fails ends the job.  Returns the rows that
    each stage dealt with, or no row when no message was accepted.  ``grid`` holds
    the forest sizes to try, as for the model training."""
    spark, out = messages.sparkSession, out_root.rstrip("/")
    counts = "stage string, row_count bigint"
    manifest = colonisation_snapshot_run(messages, f"{out}/snapshots", run_id).first()
    if manifest is None:
        return spark.createDataFrame([], counts)
    run_id = manifest["run_id"]
    rows = runs.read_run_dataset(spark, f"{out}/snapshots", "raw_data/planets", run_id)
    summary = planet_statistics_run(rows, f"{out}/statistics/{run_id}", tables_root=f"{out}/catalog").first()
    habitability_model_training(rows, candidates, f"{out}/model/{run_id}", **grid)
    trained = spark.read.parquet(f"{out}/model/{run_id}/train_test_split").count()
    predicted = spark.read.parquet(f"{out}/model/{run_id}/predictions").where("prediction IS NOT NULL").count()
    return spark.createDataFrame([("snapshot", manifest["nb_planetes"]), ("statistics", summary["total_planets"]),
                                  ("model", trained), ("predictions", predicted)], counts)


def full_analysis_run_query(spark: SparkSession, folder: str) -> DataFrame:
    return full_analysis_run(read_table(spark, folder, "planet_messages"), read_table(spark, folder, "candidate_planets"),
                             job_dir(spark, "full_analysis_run", folder))


# --------------------------------------------------------- catalog tables

def catalog_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """Create the discovery database and fill its three tables: raw rows of the
    latest complete run, their clusters, and candidate predictions."""
    run_id = latest_complete_run_id(read_table(spark, folder, "run_manifest"))
    rows = run_rows(read_table(spark, folder, "snapshot_planets"), run_id)
    tables = job_dir(spark, "catalog", folder)
    catalog.ensure_database(spark)
    catalog.overwrite_table(spark, rows.select(*PLANET_FIELDS), "raw_data", location=f"{tables}/raw_data")
    assigned = clustering.assign(clustering.select_k(rows))
    catalog.overwrite_table(spark, assigned.select(*PLANET_FIELDS, "cluster"), "clustered_data",
                            location=f"{tables}/clustered_data")
    catalog.overwrite_table(spark, model_q.predict_habitability(spark, folder), "habitability_predictions",
                            location=f"{tables}/habitability_predictions")
    return catalog.table_counts(spark, ["raw_data", "clustered_data", "habitability_predictions"])
