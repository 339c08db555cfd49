"""Scoring rules as plain data, turned into Spark column expressions.

Every rule here is a threshold table, so the feature flags, scores, tiers and
temperature bands share one mechanism and stay inside whole-stage codegen.
A null or NaN input fails every range test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_between(c: str | Column, low: float, high: float) -> Column:
    """``low <= c <= high``, false (never null) for null or NaN input."""
    x = col_of(c)
    return F.coalesce(x.between(low, high) & ~F.isnan(x), F.lit(False))


def finite_above(c: str | Column, bound: float) -> Column:
    """``c > bound``, false for null or NaN input (Spark orders NaN above all)."""
    x = col_of(c)
    return F.coalesce((x > bound) & ~F.isnan(x), F.lit(False))


def flag(test: Column) -> Column:
    """Boolean test as an int flag, 1 or 0."""
    return F.when(test, F.lit(1)).otherwise(F.lit(0))


# Six habitability feature flags: (name, input column, low, high) with both
# bounds inclusive, or (name, column, bound, None) for a strict lower bound.
FEATURE_FLAG_RULES: tuple[tuple[str, str, float, float | None], ...] = (
    ("temperature_zone", "Temperature", -50.0, 50.0),
    ("earth_like_gravity", "Gravity", 0.5, 2.0),
    ("optimal_sunlight", "Sunlight_Hours", 8.0, 16.0),
    ("moderate_rotation", "Rotation_Time", 12.0, 48.0),
    ("mineral_richness", "Minerals", 200.0, None),
    ("moon_stability", "Num_Moons", 1.0, 5.0),
)
FEATURE_FLAGS: tuple[str, ...] = tuple(r[0] for r in FEATURE_FLAG_RULES)

# The five parts of the habitability score; Water_Presence is added as stored.
HABITABILITY_PARTS: tuple[str, ...] = (
    "temperature_zone",
    "earth_like_gravity",
    "optimal_sunlight",
    "Water_Presence",
    "moderate_rotation",
)

# Habitability classes: (minimum score, planet_class, priority), best first.
HABITABILITY_CLASSES: tuple[tuple[float, str, str], ...] = (
    (0.8, "Highly Habitable", "HIGH"),
    (0.6, "Potentially Habitable", "MEDIUM"),
    (0.4, "Marginally Habitable", "LOW"),
)
HABITABILITY_DEFAULT: tuple[str, str] = ("Not Habitable", "NONE")

# Four-condition habitability label: inclusive ranges plus water = 1.
HABITABLE_CONDITIONS: tuple[tuple[str, float, float], ...] = (
    ("Temperature", -50.0, 50.0),
    ("Gravity", 0.5, 2.0),
    ("Sunlight_Hours", 8.0, 16.0),
)
HABITABLE_LABEL = "Potentiellement habitable"
NOT_HABITABLE_LABEL = "Non habitable"

# Colonisation points: (term column, input, low, high, points if met, else).
# The minerals term is a strict lower bound (high is None) and pays 5 otherwise.
COLONISATION_TERMS: tuple[tuple[str, str, float, float | None, int, int], ...] = (
    ("points_temperature", "Temperature", 0.0, 40.0, 20, 0),
    ("points_gravity", "Gravity", 0.8, 1.2, 25, 0),
    ("points_water", "Water_Presence", 1.0, 1.0, 30, 0),
    ("points_sunlight", "Sunlight_Hours", 10.0, 14.0, 15, 0),
    ("points_minerals", "Minerals", 500.0, None, 10, 5),
)

# Colonisation tiers and recommendations: (minimum score, label), best first.
COLONISATION_TIERS: tuple[tuple[int, str], ...] = ((80, "Excellent"), (60, "Bon"), (40, "Moyen"))
COLONISATION_TIER_DEFAULT = "Faible"
RECOMMENDATIONS: tuple[tuple[int, str], ...] = ((80, "EXCELLENTE"), (60, "BONNE"), (40, "POSSIBLE"))
RECOMMENDATION_DEFAULT = "DIFFICILE"

# Temperature zones of the statistics job: (upper bound, exclusive; label).
# Every other row, null and NaN included, falls into the last label.
TEMPERATURE_ZONES: tuple[tuple[float, str], ...] = (
    (-50.0, "Très froid"),
    (0.0, "Froid"),
    (50.0, "Tempéré"),
    (100.0, "Chaud"),
)
TEMPERATURE_ZONE_DEFAULT = "Très chaud"

# Temperature bands of the feed monitor: [low, high) and label.  Values outside
# every band, null and NaN get no band.
TEMPERATURE_BANDS: tuple[tuple[float, float, str], ...] = (
    (-100.0, 0.0, "Très froid"),
    (0.0, 20.0, "Froid"),
    (20.0, 40.0, "Tempéré"),
    (40.0, 80.0, "Chaud"),
    (80.0, 200.0, "Très chaud"),
)


def rule_test(c: str, low: float, high: float | None) -> Column:
    return finite_above(c, low) if high is None else finite_between(c, low, high)


def feature_flag_columns() -> dict[str, Column]:
    return {name: flag(rule_test(c, lo, hi)) for name, c, lo, hi in FEATURE_FLAG_RULES}


def threshold_label(score: Column, table: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose minimum the score reaches; ``default`` otherwise (null included)."""
    expr = None
    for minimum, label in table:
        expr = (F.when(score >= minimum, label) if expr is None
                else expr.when(score >= minimum, label))
    return expr.otherwise(default)


def colonisation_term_columns() -> dict[str, Column]:
    return {
        name: F.when(rule_test(c, lo, hi), F.lit(hit)).otherwise(F.lit(miss))
        for name, c, lo, hi, hit, miss in COLONISATION_TERMS
    }


def temperature_zone(c: str | Column = "Temperature") -> Column:
    x = col_of(c)
    ok = x.isNotNull() & ~F.isnan(x)
    expr = None
    for upper, label in TEMPERATURE_ZONES:
        cond = ok & (x < upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TEMPERATURE_ZONE_DEFAULT)


def temperature_band(c: str | Column = "Temperature") -> Column:
    x = col_of(c)
    expr = None
    for low, high, label in TEMPERATURE_BANDS:
        cond = (x >= low) & (x < high) & ~F.isnan(x)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
