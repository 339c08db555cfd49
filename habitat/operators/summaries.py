"""Aggregations: one-row summaries, per-group profiles and value counts.

Each summary is a single ``agg`` (partial aggregation on every partition, one
small final merge) or a ``groupBy`` over a low-cardinality label, so no raw
rows move to one task and no result is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitat.functions import rules as R
from habitat.operators import scoring


def _finite(c: str) -> Column:
    """The column with NaN turned into null (so aggregates skip it)."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def basic_stats(rows: DataFrame) -> DataFrame:
    """Count, mean measures, total minerals and temperature extremes."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_planetes"),
        F.avg("Gravity").alias("gravite_moyenne"),
        F.avg("Temperature").alias("temperature_moyenne"),
        F.avg("Sunlight_Hours").alias("heures_soleil_moyenne"),
        F.avg("Rotation_Time").alias("rotation_moyenne"),
        F.avg("Num_Moons").cast("double").alias("lunes_moyenne"),
        F.sum("Minerals").cast("bigint").alias("mineraux_total"),
        F.min("Temperature").alias("temp_min"),
        F.max("Temperature").alias("temp_max"),
    )


DESCRIBED = ("Minerals", "Gravity", "Sunlight_Hours", "Temperature", "Rotation_Time", "Num_Moons",
             "temperature_zone", "earth_like_gravity", "optimal_sunlight", "moderate_rotation",
             "habitability_score")


def describe_columns(rows: DataFrame, columns: Sequence[str] = DESCRIBED) -> DataFrame:
    """count, mean, sample stddev, min and max per column, as typed doubles
    (``DataFrame.describe`` returns strings), from one aggregation."""
    scored = scoring.with_habitability_score(scoring.with_feature_flags(rows))
    stats = [
        F.struct(
            F.lit(c).alias("column"),
            F.count(c).cast("bigint").alias("count"),
            F.avg(c).cast("double").alias("mean"),
            F.stddev_samp(c).cast("double").alias("stddev"),
            F.min(c).cast("double").alias("min"),
            F.max(c).cast("double").alias("max"),
        )
        for c in columns
    ]
    return scored.agg(F.array(*stats).alias("s")).select(F.inline("s"))


def _labelled(rows: DataFrame) -> DataFrame:
    return scoring.with_colonisation_score(
        scoring.with_habitability_label(scoring.classify(rows))
    )


VALUE_COUNT_COLUMNS = ("Water_Presence", "Colonisable", "conditions_habitables",
                       "potentiel_colonisation", "planet_class", "priority")


def value_counts(rows: DataFrame, columns: Sequence[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Rows per distinct value of the flags and the scoring labels (null is a value)."""
    labelled = _labelled(rows)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])
    return (
        labelled.select(F.inline(pairs))
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def flag_distribution(rows: DataFrame) -> DataFrame:
    """Rows per stored flag value, labelled Oui (1) or Non (anything else).

    Labels are applied after grouping, so 0 and null stay separate rows."""
    flags = (("Water_Presence", "presence_eau"), ("Colonisable", "colonisable_label"))
    pairs = F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f).cast("int").alias("value"),
                 F.lit(lbl).alias("label_column"))
        for f, lbl in flags
    ])
    counted = rows.select(F.inline(pairs)).groupBy("flag", "value", "label_column").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(
        "flag", "value", "label_column",
        F.when(F.col("value") == 1, "Oui").otherwise("Non").alias("label"),
        "count",
    )


def temperature_zones(rows: DataFrame) -> DataFrame:
    """Rows per temperature zone; null and NaN temperatures count as the hottest."""
    return rows.groupBy(R.temperature_zone().alias("Temperature_Zone")).agg(
        F.count(F.lit(1)).alias("count")
    )


def temperature_bands(rows: DataFrame) -> DataFrame:
    """Rows per monitor band with the band's share of all rows.

    Rows outside every band stay in the denominator; the grouped result has at
    most six rows, so the window that totals it is tiny."""
    counted = rows.groupBy(R.temperature_band().alias("band")).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy())
    return counted.withColumn(
        "percentage", (F.lit(100.0) * F.col("count") / total).cast("double")
    ).where(F.col("band").isNotNull())


def water_group_means(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Water_Presence").agg(
        F.count(F.lit(1)).alias("nombre_planetes"),
        F.avg("Temperature").alias("temperature_moyenne"),
        F.avg("Gravity").alias("gravite_moyenne"),
        F.avg("Minerals").cast("double").alias("mineraux_moyenne"),
        F.avg("Sunlight_Hours").alias("soleil_moyen"),
        F.avg("Num_Moons").cast("double").alias("lunes_moyenne"),
    )


def water_temperature(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Water_Presence").agg(
        F.avg("Temperature").alias("temp_moyenne"),
        F.min("Temperature").alias("temp_min"),
        F.max("Temperature").alias("temp_max"),
        F.stddev_samp("Temperature").alias("temp_stddev"),
    )


def water_minerals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Water_Presence").agg(
        F.avg("Minerals").cast("double").alias("mineraux_moyenne"),
        F.min("Minerals").alias("mineraux_min"),
        F.max("Minerals").alias("mineraux_max"),
    )


def colonisable_cohorts(rows: DataFrame) -> DataFrame:
    """Exactly two rows (label 1, then 0), from one conditional aggregation, so
    an empty cohort still gets its row."""
    measures = (("temp_moyenne", "Temperature"), ("gravite_moyenne", "Gravity"),
                ("mineraux_moyenne", "Minerals"), ("soleil_moyen", "Sunlight_Hours"),
                ("eau_moyenne", "Water_Presence"), ("lunes_moyenne", "Num_Moons"))
    cohorts = []
    for label in (1, 0):
        member = F.col("Colonisable") == label
        cohorts.append(F.struct(
            F.lit(label).alias("Colonisable"),
            F.count_if(member).cast("bigint").alias("count"),
            *[F.avg(F.when(member, F.col(c))).cast("double").alias(a) for a, c in measures],
        ))
    return rows.agg(F.array(*cohorts).alias("c")).select(F.inline("c"))


def water_crosstab(rows: DataFrame) -> DataFrame:
    """Water flag against the colonisable label, zero-filled."""
    return rows.groupBy("Water_Presence").agg(
        F.count_if(F.col("Colonisable") == 0).cast("bigint").alias("0"),
        F.count_if(F.col("Colonisable") == 1).cast("bigint").alias("1"),
    ).select(
        F.coalesce(F.col("Water_Presence").cast("string"), F.lit("null")).alias(
            "Water_Presence_Colonisable"
        ),
        "0", "1",
    )


def habitability_stats(rows: DataFrame) -> DataFrame:
    return scoring.with_habitability_label(rows).groupBy("conditions_habitables").agg(
        F.count(F.lit(1)).alias("nombre_planetes"),
        F.avg("Gravity").alias("gravite_moyenne"),
        F.avg("Temperature").alias("temperature_moyenne"),
        F.avg("Sunlight_Hours").alias("heures_soleil_moyenne"),
    )


def tier_distribution(rows: DataFrame) -> DataFrame:
    return scoring.with_colonisation_score(rows).groupBy("potentiel_colonisation").agg(
        F.count(F.lit(1)).alias("nombre_planetes"),
        F.avg("score_colonisation").cast("double").alias("score_moyen"),
    )


def utc_hour(ts: Column) -> Column:
    """Timestamp formatted 'yyyy-MM-dd HH' in UTC, whatever the session zone."""
    session_zone = F.current_timezone()
    return F.date_format(F.to_utc_timestamp(ts, session_zone), "yyyy-MM-dd HH")


def hourly_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy(utc_hour(F.col("processing_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("count")
    )


def class_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("planet_class").agg(F.count(F.lit(1)).alias("count"))


def classified_summary(classified: DataFrame, now: Column | None = None) -> DataFrame:
    """One summary row over classified rows; no row for empty input."""
    clock = F.current_timestamp() if now is None else now
    summary = classified.agg(
        F.count(F.lit(1)).alias("total_planets"),
        F.count_if(F.col("planet_class") == "Highly Habitable").cast("bigint").alias("highly_habitable"),
        F.count_if(F.col("requires_further_study")).cast("bigint").alias("requires_study"),
        F.avg("habitability_score").alias("avg_habitability"),
    )
    return summary.where(F.col("total_planets") > 0).withColumn("analysis_time", clock)


def analytics_summary(rows: DataFrame, outliers: DataFrame) -> DataFrame:
    """Totals, flag counts, completion flags and the number of outlier findings.

    The outlier count is a scalar subquery, so both inputs stay distributed."""
    anomalies = outliers.select(F.count(F.lit(1))).scalar()
    return rows.agg(
        F.count(F.lit(1)).cast("int").alias("total_planets"),
        F.count_if(F.col("Water_Presence") == 1).cast("int").alias("water_bearing_planets"),
        F.count_if(F.col("Colonisable") == 1).cast("int").alias("colonizable_planets"),
    ).select(
        "*",
        F.lit("completed").alias("correlation_analysis"),
        F.lit(True).alias("clustering_completed"),
        anomalies.cast("int").alias("anomalies_detected"),
    )


def type_means(legacy: DataFrame) -> DataFrame:
    return legacy.groupBy("type").agg(
        F.avg("masse").alias("avg_masse"),
        F.avg("rayon").alias("avg_rayon"),
        F.count(F.lit(1)).alias("count"),
    )


def dataset_stats(records: DataFrame) -> DataFrame:
    """Headline statistics of loadable records; all zeros for no record."""
    agg = records.agg(
        F.count(F.lit(1)).alias("total_planets"),
        F.count_if(F.col("Water_Presence") == 1).cast("bigint").alias("planets_with_water"),
        F.count_if(F.col("Colonisable") == 1).cast("bigint").alias("Colonisable_planets"),
        F.round(F.avg("Temperature"), 2).alias("average_Temperature"),
        F.round(F.avg("Gravity"), 2).alias("average_Gravity"),
        F.max("Num_Moons").alias("max_moons"),
        F.sum("Minerals").cast("bigint").alias("total_Minerals"),
    )
    return agg.select(
        "total_planets", "planets_with_water", "Colonisable_planets",
        F.coalesce("average_Temperature", F.lit(0.0)).alias("average_Temperature"),
        F.coalesce("average_Gravity", F.lit(0.0)).alias("average_Gravity"),
        F.coalesce("max_moons", F.lit(0)).cast("int").alias("max_moons"),
        F.coalesce("total_Minerals", F.lit(0)).cast("bigint").alias("total_Minerals"),
    )


def _pct(count: str) -> Column:
    return F.when(F.col("total_planets") > 0,
                  F.lit(100.0) * F.col(count) / F.col("total_planets")).cast("double")


FEED_SUMMARY_COLUMNS = (
    "total_planets", "water_planets", "water_pct", "colonizable_planets", "colonizable_pct",
    "habitable_planets", "habitable_pct", "temp_min", "temp_max", "temp_mean",
    "gravity_min", "gravity_max", "gravity_mean", "moons_min", "moons_max", "moons_mean",
)


def feed_summary_aggregates() -> list[Column]:
    water = F.col("Water_Presence") == 1
    colon = F.col("Colonisable") == 1
    t, g = _finite("Temperature"), _finite("Gravity")
    return [
        F.count(F.lit(1)).alias("total_planets"),
        F.count_if(water).cast("bigint").alias("water_planets"),
        F.count_if(colon).cast("bigint").alias("colonizable_planets"),
        F.count_if(water & colon).cast("bigint").alias("habitable_planets"),
        F.min(t).alias("temp_min"), F.max(t).alias("temp_max"), F.avg(t).alias("temp_mean"),
        F.min(g).alias("gravity_min"), F.max(g).alias("gravity_max"), F.avg(g).alias("gravity_mean"),
        F.min("Num_Moons").alias("moons_min"), F.max("Num_Moons").alias("moons_max"),
        F.avg("Num_Moons").cast("double").alias("moons_mean"),
    ]


def feed_summary_finish(agg: DataFrame) -> DataFrame:
    return agg.withColumns({
        "water_pct": _pct("water_planets"),
        "colonizable_pct": _pct("colonizable_planets"),
        "habitable_pct": _pct("habitable_planets"),
    }).select(*FEED_SUMMARY_COLUMNS)


def feed_summary(records: DataFrame) -> DataFrame:
    """Totals with percentages and the ranges of temperature, gravity and moons
    (NaN left out of the temperature and gravity statistics)."""
    return feed_summary_finish(records.agg(*feed_summary_aggregates()))


def prediction_summary(predictions: DataFrame) -> DataFrame:
    agg = predictions.agg(
        F.count(F.lit(1)).alias("total_candidates"),
        F.count("prediction").alias("scored"),
        F.count_if(F.col("prediction") == 1.0).cast("bigint").alias("predicted_habitable"),
    )
    return agg.withColumn(
        "percentage",
        F.when(F.col("scored") > 0,
               F.lit(100.0) * F.col("predicted_habitable") / F.col("scored")).cast("double"),
    )
