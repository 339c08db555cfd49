"""Legacy decoding, window and type statistics, topic counts and CSV casting
against their reference SQL."""

from __future__ import annotations

import pytest

from habitat.plans import ingest as ingest_q
from habitat.plans import ingest_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["decode_legacy_messages", "tumbling_window_stats", "topic_counts",
                                  "csv_typed_read", "ingest_counts"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(ingest_q, name)(spark, folder), folder,
                     getattr(ingest_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_type_means(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(ingest_q.type_means(spark, folder), folder, ingest_sql.TYPE_MEANS_SQL)
