"""Plan shape: filters reach the scan, top-k avoids a full sort, and no
query evaluates Python per row."""

from __future__ import annotations

import pytest

from habitat.plans import ingest, snapshot, streams


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [snapshot.top_colonisation, snapshot.top_habitable])
def test_top_k_is_take_ordered_with_pushed_run_filter(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(run_id," in plan


@pytest.mark.parametrize("query", [snapshot.basic_stats, snapshot.correlation_matrix,
                                   snapshot.value_counts, ingest.validate_records,
                                   streams.planet_profile_lookup, ingest.feed_summary])
def test_no_python_evaluation(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(snapshot.basic_stats(spark, small_dir))
    assert "ReadSchema: struct<run_id:string,Num_Moons:int,Minerals:int,Gravity:double," in plan
    assert "Name:string" not in plan
