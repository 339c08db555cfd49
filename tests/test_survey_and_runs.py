"""Survey statistics and the run inventory against their reference SQL."""

from __future__ import annotations

import pytest

from habitat.plans import snapshot, survey, survey_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["target_correlations", "outlier_entities", "quartile_summary"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_survey_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(survey, name)(spark, folder), folder,
                     getattr(survey_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_run_inventory(spark, request, which):
    folder = request.getfixturevalue(which)
    df = snapshot.run_inventory(spark, folder)
    assert_same_rows(df, folder, survey_sql.RUN_INVENTORY_SQL)
    assert df.where("latest_complete").count() == 1


def test_survey_report_consistent(spark, small_dir):
    report = survey.survey_report(spark, small_dir).first()
    clusters = survey.kmeans_fixed_k(spark, small_dir).collect()
    assert report.n_clusters == len(clusters) == 3
    assert report.cluster_sizes == {r.cluster: r.size for r in clusters}
    assert report.n_anomalies == survey.outlier_entities(spark, small_dir).count()
    assert sum(report.type_counts.values()) <= report.total_planets
    for r in clusters:
        assert r.members == sorted(set(r.members))
