"""Latest-run queries against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from habitat.plans import snapshot, snapshot_sql
from tests.oracle import assert_same_rows

QUERIES = [
    "feature_flags", "nonlinear_features", "habitability_score", "classify_priority",
    "habitability_label", "colonisation_score", "score_breakdown", "temperate_zone",
    "habitable_list", "further_study_list", "top_colonisation", "top_habitable",
    "leaderboard_rank", "lookup_by_name", "snapshot_presence_audit", "basic_stats",
    "describe_columns", "value_counts", "flag_distribution", "temperature_zones",
    "temperature_bands", "water_group_means", "water_temperature", "water_minerals",
    "colonisable_cohorts", "water_crosstab", "habitability_stats", "tier_distribution",
    "correlation_matrix", "significant_pairs", "iqr_bounds", "iqr_outliers", "analytics_summary",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(snapshot, name)(spark, folder)
    sql = getattr(snapshot_sql, f"{name.upper()}_SQL")
    assert_same_rows(df, folder, sql)
