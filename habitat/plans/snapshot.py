"""Queries over the latest complete stored run (snapshot rows whose run_id is
the greatest run in the run manifest)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitat.functions.rules import FEATURE_FLAGS
from habitat.operators import clustering, filters, history, profiles, ranking, scoring, statistics, summaries
from habitat.sinks import runs
from habitat.sources.tables import latest_complete_run_id, latest_run_rows, latest_two_runs, read_table

MEASURE_COLS = ("Name", "Num_Moons", "Minerals", "Gravity", "Sunlight_Hours", "Temperature",
                "Rotation_Time")


def feature_flags(spark: SparkSession, folder: str) -> DataFrame:
    rows = latest_run_rows(spark, folder)
    out = scoring.with_feature_flags(rows)
    return out.select(*MEASURE_COLS, *FEATURE_FLAGS)


def nonlinear_features(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.with_nonlinear_features(latest_run_rows(spark, folder)).select(
        "Name", "Temperature", "Gravity", "Sunlight_Hours", "temperature_squared",
        "gravity_sunlight_interaction")


def habitability_score(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.with_habitability_score(latest_run_rows(spark, folder)).select(
        "Name", "Temperature", "Gravity", "Sunlight_Hours", "Rotation_Time", "Water_Presence",
        "habitability_score")


def classify_priority(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.classify(latest_run_rows(spark, folder)).select(
        "Name", "Temperature", "Water_Presence", "habitability_score", "planet_class", "priority",
        "requires_further_study")


def habitability_label(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.with_habitability_label(latest_run_rows(spark, folder)).select(
        "Name", "Temperature", "Gravity", "Water_Presence", "Sunlight_Hours",
        "conditions_habitables")


def colonisation_score(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.with_colonisation_score(latest_run_rows(spark, folder)).select(
        "Name", "Temperature", "Gravity", "Water_Presence", "Sunlight_Hours", "Minerals",
        "score_colonisation", "potentiel_colonisation")


def score_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.with_score_breakdown(latest_run_rows(spark, folder)).select(
        "Name", "points_temperature", "points_gravity", "points_water", "points_sunlight",
        "points_minerals", "points_total", "recommandation")


def temperate_zone(spark: SparkSession, folder: str) -> DataFrame:
    return filters.temperate_zone(latest_run_rows(spark, folder))


def habitable_list(spark: SparkSession, folder: str) -> DataFrame:
    return filters.habitable_list(latest_run_rows(spark, folder))


def further_study_list(spark: SparkSession, folder: str) -> DataFrame:
    return filters.further_study_list(latest_run_rows(spark, folder))


def top_colonisation(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_colonisation(latest_run_rows(spark, folder))


def top_habitable(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_habitable(latest_run_rows(spark, folder))


def leaderboard_rank(spark: SparkSession, folder: str) -> DataFrame:
    board = ranking.top_colonisation(latest_run_rows(spark, folder))
    return ranking.leaderboard_rank(board, read_table(spark, folder, "planet_watchlist"))


def lookup_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return filters.lookup_by_name(latest_run_rows(spark, folder),
                                  read_table(spark, folder, "planet_watchlist"))


def snapshot_presence_audit(spark: SparkSession, folder: str) -> DataFrame:
    rows = latest_run_rows(spark, folder)
    return profiles.presence_audit(
        read_table(spark, folder, "planet_watchlist"), rows,
        scoring.with_habitability_label(rows), scoring.with_colonisation_score(rows))


def basic_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.basic_stats(latest_run_rows(spark, folder))


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.describe_columns(latest_run_rows(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.value_counts(latest_run_rows(spark, folder))


def flag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.flag_distribution(latest_run_rows(spark, folder))


def temperature_zones(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.temperature_zones(latest_run_rows(spark, folder))


def temperature_bands(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.temperature_bands(latest_run_rows(spark, folder))


def water_group_means(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.water_group_means(latest_run_rows(spark, folder))


def water_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.water_temperature(latest_run_rows(spark, folder))


def water_minerals(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.water_minerals(latest_run_rows(spark, folder))


def colonisable_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.colonisable_cohorts(latest_run_rows(spark, folder))


def water_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.water_crosstab(latest_run_rows(spark, folder))


def habitability_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.habitability_stats(latest_run_rows(spark, folder))


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.tier_distribution(latest_run_rows(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.correlation_matrix(latest_run_rows(spark, folder))


def significant_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.significant_pairs(correlation_matrix(spark, folder))


def iqr_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.iqr_bounds(latest_run_rows(spark, folder))


def iqr_bounds_approx(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.iqr_bounds_approx(latest_run_rows(spark, folder))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    rows = latest_run_rows(spark, folder)
    return statistics.iqr_outliers(rows, statistics.iqr_bounds(rows))


def analytics_summary(spark: SparkSession, folder: str) -> DataFrame:
    rows = latest_run_rows(spark, folder)
    return summaries.analytics_summary(rows, statistics.iqr_outliers(rows, statistics.iqr_bounds(rows)))


_SELECTIONS: dict[tuple, clustering.KSelection] = {}


def k_selection(spark: SparkSession, folder: str) -> clustering.KSelection:
    """The k-means selection of the latest complete run, fitted once per
    (session, folder, run) so the queries that share it do not refit."""
    run_id = latest_complete_run_id(read_table(spark, folder, "run_manifest"))
    key = (spark.sparkContext.applicationId, folder, run_id)
    if key not in _SELECTIONS:
        _SELECTIONS[key] = clustering.select_k(latest_run_rows(spark, folder))
    return _SELECTIONS[key]


def kmeans_select_k(spark: SparkSession, folder: str) -> DataFrame:
    return k_selection(spark, folder).scores


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    assigned = clustering.assign(k_selection(spark, folder))
    return assigned.select("Name", "Minerals", "Gravity", "Temperature", "Water_Presence",
                           "Colonisable", "cluster")


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.cluster_profile(clustering.assign(k_selection(spark, folder)))


def run_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_inventory(read_table(spark, folder, "snapshot_planets"),
                              read_table(spark, folder, "run_manifest"))


def run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between the two latest complete runs, planet by planet."""
    later, earlier = latest_two_runs(read_table(spark, folder, "run_manifest"))
    return history.run_changes(read_table(spark, folder, "snapshot_planets"), earlier, later)
