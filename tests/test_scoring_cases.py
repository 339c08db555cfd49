"""Hand-worked scoring cases on, just inside and just outside each threshold."""

from __future__ import annotations

import pytest

from habitat.operators import scoring

SCHEMA = ("Name string, Minerals int, Gravity double, Sunlight_Hours double, Temperature double, "
          "Rotation_Time double, Water_Presence int, Num_Moons int")
# (case, minerals, gravity, sunlight, temperature, rotation, water) ->
# (score, priority, study, label is habitable, colonisation, tier)
CASES = [
    ("guide", 350, 1.2, 16.0, 18.5, 28.0, 1, 1.0, "HIGH", True, True, 80, "Excellent"),
    ("heavy", 450, 9.8, 12.5, 22.0, 24.0, 1, 0.8, "HIGH", True, False, 70, "Bon"),
    ("lower edges", 501, 0.8, 10.0, 0.0, 12.0, 1, 1.0, "HIGH", True, True, 100, "Excellent"),
    ("upper edges dry", 500, 1.2, 14.0, 40.0, 48.1, 0, 0.6, "MEDIUM", False, False, 65, "Bon"),
    ("upper label edges", 501, 2.0, 16.0, 50.0, 48.0, 1, 1.0, "HIGH", True, True, 40, "Moyen"),
    ("lower label edges", 200, 0.5, 8.0, -50.0, 11.9, 1, 0.8, "HIGH", True, True, 35, "Faible"),
    ("just outside", 200, 2.01, 16.1, 50.1, 24.0, 1, 0.4, "LOW", False, False, 35, "Faible"),
    ("null water", 501, 1.0, 12.0, 20.0, 24.0, None, None, "NONE", False, False, 70, "Bon"),
    ("all null", None, None, None, None, None, None, None, "NONE", False, False, 5, "Faible"),
    ("nan", 100, float("nan"), float("nan"), float("nan"), float("nan"), 1, 0.2, "NONE", False, False, 35, "Faible"),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(c[0], c[1], c[2], c[3], c[4], c[5], c[6], 2) for c in CASES]
    df = spark.createDataFrame(rows, SCHEMA)
    out = scoring.with_score_breakdown(scoring.with_colonisation_score(
        scoring.with_habitability_label(scoring.classify(df))))
    return {r.Name: r for r in out.collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_case(scored, case):
    r = scored[case[0]]
    score, priority, study, habitable, colon, tier = case[7:]
    assert r.habitability_score == (pytest.approx(score) if score is not None else None)
    assert r.priority == priority
    assert r.requires_further_study is study
    assert (r.conditions_habitables == "Potentiellement habitable") is habitable
    assert r.score_colonisation == colon == r.points_total
    assert r.potentiel_colonisation == tier
