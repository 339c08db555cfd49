"""Per-row scoring: feature flags, habitability score and class, the
four-condition label, and the colonisation score with its tier.

All functions are narrow projections (no shuffle) and work on batch and
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.functions import rules as R


def with_feature_flags(df: DataFrame) -> DataFrame:
    """Add the six 0/1 habitability flags."""
    return df.withColumns(R.feature_flag_columns())


def with_nonlinear_features(df: DataFrame) -> DataFrame:
    """Add temperature squared and the gravity-sunlight product; nulls propagate."""
    return df.withColumns(
        {
            "temperature_squared": F.col("Temperature") * F.col("Temperature"),
            "gravity_sunlight_interaction": F.col("Gravity") * F.col("Sunlight_Hours"),
        }
    )


def habitability_score_column() -> F.Column:
    """Mean of the five parts; null exactly when Water_Presence is null."""
    parts = [R.flag(R.rule_test(c, lo, hi)) for name, c, lo, hi in R.FEATURE_FLAG_RULES
             if name in R.HABITABILITY_PARTS]
    total = parts[0] + parts[1] + parts[2] + F.col("Water_Presence") + parts[3]
    return (total / F.lit(5.0)).cast("double")


def with_habitability_score(df: DataFrame) -> DataFrame:
    return df.withColumn("habitability_score", habitability_score_column())


def with_priority_class(df: DataFrame, score: str = "habitability_score") -> DataFrame:
    """Add planet_class, priority and requires_further_study.

    A null score falls into the lowest class; the study flag is never null.
    """
    s = F.col(score)
    classes = [(m, c) for m, c, _ in R.HABITABILITY_CLASSES]
    priorities = [(m, p) for m, _, p in R.HABITABILITY_CLASSES]
    return df.withColumns(
        {
            "planet_class": R.threshold_label(s, classes, R.HABITABILITY_DEFAULT[0]),
            "priority": R.threshold_label(s, priorities, R.HABITABILITY_DEFAULT[1]),
            "requires_further_study": F.coalesce(
                (F.col("Water_Presence") == 1) & R.finite_between("Temperature", -50.0, 50.0),
                F.lit(False),
            ),
        }
    )


def classify(df: DataFrame) -> DataFrame:
    """Flags, habitability score and class in one projection."""
    return with_priority_class(with_habitability_score(with_feature_flags(df)))


def habitable_condition() -> F.Column:
    test = F.coalesce(F.col("Water_Presence") == 1, F.lit(False))
    for c, lo, hi in R.HABITABLE_CONDITIONS:
        test = test & R.finite_between(c, lo, hi)
    return test


def with_habitability_label(df: DataFrame) -> DataFrame:
    """Add conditions_habitables by the four-condition rule (rotation plays no part)."""
    return df.withColumn(
        "conditions_habitables",
        F.when(habitable_condition(), R.HABITABLE_LABEL).otherwise(R.NOT_HABITABLE_LABEL),
    )


def colonisation_score_column() -> F.Column:
    terms = list(R.colonisation_term_columns().values())
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def with_colonisation_score(df: DataFrame) -> DataFrame:
    """Add score_colonisation (5 to 100) and potentiel_colonisation."""
    score = colonisation_score_column()
    return df.withColumn("score_colonisation", score).withColumn(
        "potentiel_colonisation",
        R.threshold_label(F.col("score_colonisation"), R.COLONISATION_TIERS,
                          R.COLONISATION_TIER_DEFAULT),
    )


def with_score_breakdown(df: DataFrame) -> DataFrame:
    """Each colonisation term as its own column, their total and a recommendation."""
    terms = R.colonisation_term_columns()
    out = df.withColumns({k: v.cast("int") for k, v in terms.items()})
    total = None
    for k in terms:
        total = F.col(k) if total is None else total + F.col(k)
    out = out.withColumn("points_total", total.cast("int"))
    return out.withColumn(
        "recommandation",
        R.threshold_label(F.col("points_total"), R.RECOMMENDATIONS, R.RECOMMENDATION_DEFAULT),
    )
