"""Tests that an additive merge is applied exactly once, regardless of where the run fails."""

import itertools
import json

import pytest
from pyspark.sql import functions as F

from darkhour.sources import files
from darkhour.sources.partitioned_table import PartitionedTable
from darkhour.sources.state_table import StateTable
from tests.builders import at, make_df, collect_sorted_rows


def add(table: PartitionedTable | StateTable, step: int, rows: list[tuple]) -> None:
    union_new = make_df(table.spark, table.schema, rows).unionByName
    buckets = {bucket for _, bucket in rows}
    table.merge(
        step,
        lambda: union_new(table.read(buckets))
        .groupBy("bucket")
        .agg(F.sum("amount").alias("amount")),
    )


FAILURE_POINTS = {
    "after staging": (PartitionedTable, 0),
    "before the commit": (PartitionedTable, 1),
    "after publishing": (PartitionedTable, 2),
    "after filling the idle slots": (StateTable, 0),
    "after switching slots": (StateTable, 1),
}


@pytest.mark.parametrize("kind, n_markers", FAILURE_POINTS.values(), ids=FAILURE_POINTS)
def test_interrupted_merge_is_applied_exactly_once_on_retry(
    spark, tmp_path, monkeypatch, kind, n_markers
):
    table = kind(spark, str(tmp_path / "sums"), "amount BIGINT", "bucket INT")
    add(table, 0, [(1, 0), (2, 1)])
    original_touch = files.touch
    call_counter = itertools.count()

    def touch_or_fail(*args):
        if next(call_counter) == n_markers:
            raise OSError("stopped")
        original_touch(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", touch_or_fail)
        add(table, 1, [(10, 1), (20, 2)])
    for _ in range(2):
        add(table, 1, [(10, 1), (20, 2)])
        assert collect_sorted_rows(table.read()) == [(1, 0), (12, 1), (20, 2)]


def test_last_commit_returns_latest_commit_number(spark, tmp_path):
    for n_commits in range(10):
        assert files.last_commit(spark, str(tmp_path)) == n_commits
        files.commit(spark, str(tmp_path), n_commits + 1)


def test_state_table_stores_many_dates_in_few_files_and_hides_stale_rows(
    spark, tmp_path
):
    table = StateTable(spark, str(tmp_path), "amount BIGINT")
    days = [at(days=day).date() for day in range(200)]
    table.merge(0, lambda: make_df(spark, table.schema, [(0, day) for day in days]))
    for step in range(1, 5):
        table.merge(
            step,
            lambda: make_df(spark, table.schema, [(step, days[1])]),
            replaced=days[:2],
        )
    assert collect_sorted_rows(table.read()) == [
        *((0, day) for day in days[2:]),
        (4, days[1]),
    ]
    assert collect_sorted_rows(table.read(days[:3])) == [(0, days[2]), (4, days[1])]
    data_files = list(tmp_path.rglob("*.parquet"))
    assert len(data_files) < 20 and len({path.parent for path in data_files}) == 3


def test_state_table_resumes_from_legacy_slot_layout(spark, tmp_path):
    legacy_df = make_df(
        spark, "amount BIGINT, bucket INT, slot INT", [(1, 0, 0), (99, 1, 0), (2, 1, 1)]
    )
    files.overwrite(legacy_df, f"{tmp_path}/sums", "slot", "bucket")
    commit_metadata = {
        "number": 1,
        "step": "0",
        "slots": {"0": 0, "1": 1},
        "filled": [],
    }
    files.commit(spark, f"{tmp_path}/sums", 1, json.dumps(commit_metadata))
    table = StateTable(spark, f"{tmp_path}/sums", "amount BIGINT", "bucket INT")
    add(table, 1, [(10, 1), (20, 2)])
    assert collect_sorted_rows(table.read()) == [(1, 0), (12, 1), (20, 2)]
