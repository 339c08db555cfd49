"""Merging the small files of datasets that streams store batch by batch."""

from __future__ import annotations

import pytest

from habitat.sinks import files


@pytest.fixture
def store(spark, tmp_path):
    path = f"{tmp_path}/rows"

    def write(batch: int, values: list[int]) -> None:
        files.write_batch(spark.createDataFrame([(v,) for v in values], "v int").repartition(3), path, batch)

    return path, write


def contents(spark, path):
    return sorted(map(tuple, files.read_batches(spark, path, "v int").collect()))


def test_merged_files_replace_their_batches_row_by_row(spark, store):
    path, write = store
    assert contents(spark, path) == []
    files.merge_batches(spark, path, 9)
    expected = []
    for batch in range(6):
        values = [batch, batch, batch + 1] if batch != 2 else []
        write(batch, values)
        expected += [(v, batch) for v in values]
        if batch in (3, 4):
            files.merge_batches(spark, path, batch - 1)
            # The last batch isn't committed yet, so it stays as it is and may be written again.
            assert files.merged_ranges(spark, path)[0][:2] == (0, batch - 1)
            write(batch, values)
        assert contents(spark, path) == sorted(expected)
    files.merge_batches(spark, path, 5)
    assert contents(spark, path) == sorted(expected)
    assert len(files.read_batches(spark, path, "v int").inputFiles()) == 1
    ranges = files.merged_ranges(spark, path)
    files.merge_batches(spark, path, 5)
    assert files.merged_ranges(spark, path) == ranges == [(0, 5, 1)]


def test_a_failed_merge_changes_nothing(spark, store):
    path, write = store
    for batch in range(3):
        write(batch, [batch])
    before = contents(spark, path)
    # What a merge leaves that was lost on the way: files without the mark of a complete one.
    spark.createDataFrame([(7, 0)], "v int, batch_id bigint").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}_merged/batches_0_2_v1")
    assert files.merged_ranges(spark, path) == [] and contents(spark, path) == before
    files.merge_batches(spark, path, 2)
    assert files.merged_ranges(spark, path) == [(0, 2, 1)] and contents(spark, path) == before


def test_large_files_are_left_alone(spark, store, monkeypatch):
    path, write = store
    monkeypatch.setattr(files, "SMALL", 100)
    monkeypatch.setattr(files, "LARGE", 1000)
    expected = []
    for batch in range(4):
        write(batch, list(range(batch, batch + 50)))
        expected += [(v, batch) for v in range(batch, batch + 50)]
        files.merge_batches(spark, path, batch)
    assert len(files.merged_ranges(spark, path)) == 4 and contents(spark, path) == sorted(expected)
