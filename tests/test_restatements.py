"""Tests for the live tables against pure-Python rebuilds, with batches that append to some dates and restate others."""

import random
from collections import defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from darkhour.concurrency import run_concurrently
from darkhour.errors import InputError
from darkhour.operators.spatial import CountyIndex
from darkhour.plans import streams
from darkhour.sources import files
from darkhour.sources.partitioned_table import PartitionedTable
from darkhour.sources.tables import Tables
from darkhour.streaming import labels
from darkhour.streaming.labels import FinalizedLabels, Restatement
from darkhour.streaming.outages import LiveOutages
from darkhour.streaming.status_board import StatusBoard
from tests.builders import (
    TWO_COUNTIES,
    at,
    record,
    collect_sorted_rows,
    snapshot_name,
    write_tables,
)


@pytest.fixture
def batch(spark, tmp_path_factory):
    """Return a factory for batches of (hour, customers, utility) observations that restate the given day offsets."""

    def make_batch(sightings: list[tuple], *restated_days: int) -> Restatement:
        rows = [record(at(hour), *rest) for hour, *rest in sightings]
        folder = write_tables(tmp_path_factory.mktemp("batch"), outage_records=rows)
        restated_dates = {at(24 * day).date() for day in restated_days}
        return Restatement(
            spark.read.parquet(f"{folder}/outage_records.parquet"), restated_dates
        )

    return make_batch


def board_of(sightings: list[tuple]) -> list[tuple]:
    last_hours = {utility: hour for hour, _, utility in sorted(sightings)}
    rows = []
    for utility, last_hour in sorted(last_hours.items()):
        counts = [
            customers
            for hour, customers, row_utility in sightings
            if (hour, row_utility) == (last_hour, utility)
        ]
        rows.append(
            (
                utility,
                at(last_hour),
                1,
                len(counts),
                sum(counts),
                max(last_hours.values()) - last_hour > 1.5,
            )
        )
    return rows


def outages_of(sightings: list[tuple]) -> list[tuple]:
    runs = defaultdict(list)
    max_gap = timedelta(hours=6)
    for hour, customers, utility in sorted(sightings):
        extends_run = runs[utility] and at(hour) - runs[utility][-1][1] <= max_gap
        first_seen, _, peak = (
            runs[utility].pop() if extends_run else (at(hour), None, customers)
        )
        runs[utility].append((first_seen, at(hour), max(peak, customers)))
    latest_time = at(max(sightings)[0])
    return sorted(
        (utility, "A", *run, latest_time - run[1] <= max_gap)
        for utility in runs
        for run in runs[utility]
    )


def test_random_appends_and_restatements_match_full_rebuild_and_are_idempotent(
    spark, tmp_path, batch
):
    rng, current_rows = random.Random(0), []
    tables = {
        StatusBoard(spark, str(tmp_path), n_buckets=3): board_of,
        LiveOutages(spark, str(tmp_path)): outages_of,
    }
    steps = []
    for n_rows, restated_days in [
        (150, []),
        (25, [1, 3]),
        (40, []),
        (0, [2, 3]),
        (60, [0]),
    ]:
        utilities = rng.choices("UVWXYZ", [40, 20, 8, 4, 2, 1], k=n_rows)
        new_rows = [
            (3 * rng.randrange(32), rng.randrange(-5, 500), utility)
            for utility in utilities
        ]
        current_rows = [
            row for row in current_rows if row[0] // 24 not in restated_days
        ] + new_rows
        steps.append((batch(new_rows, *restated_days), current_rows))

    def apply_and_verify_batches(table) -> None:
        for batch_id, (restatement, expected) in enumerate(steps):
            for _ in range(2 if restatement.whole_dates else 1):
                table(restatement, batch_id)
            assert collect_sorted_rows(table.read()) == tables[table](expected)

    run_concurrently(
        spark, *(partial(apply_and_verify_batches, table) for table in tables)
    )


def test_removing_middle_day_splits_outage_and_preserves_others_in_target_partition(
    spark, tmp_path, batch
):
    table = LiveOutages(spark, str(tmp_path))
    long_outage = [
        (hour, 900 if hour == 36 else hour, "U") for hour in range(18, 55, 6)
    ]
    table(batch([*long_outage, (1, 5, "V"), (-30, 7, "V")]), 0)
    unaffected_files = sorted((tmp_path / "outages/dt=2024-08-28").iterdir())
    table(batch([], 1), 1)
    assert collect_sorted_rows(
        table.read(), "utility_id", "first_seen", "last_seen", "peak_customers"
    ) == [
        ("U", at(18), at(18), 18),
        ("U", at(48), at(54), 54),
        ("V", at(-30), at(-30), 7),
        ("V", at(1), at(1), 5),
    ]
    assert sorted((tmp_path / "outages/dt=2024-08-28").iterdir()) == unaffected_files


def test_outage_stored_without_daily_state_is_extended(spark, tmp_path, batch):
    schema = "utility_id STRING, raw_id STRING, first_at TIMESTAMP, last_at TIMESTAMP, peak_customers BIGINT"
    spark.createDataFrame([("U", "A", at(-9), at(1), 50)], schema).write.parquet(
        f"{tmp_path}/outages/dt=2024-08-30"
    )
    table = LiveOutages(spark, str(tmp_path))
    table(batch([(-3, 1, "U"), (2, 1, "U")]), 0)
    assert collect_sorted_rows(table.read()) == [("U", "A", at(-9), at(2), 50, True)]


def test_status_board_reverts_or_drops_utilities_when_failed_restatement_is_retried(
    spark, tmp_path, batch, monkeypatch
):
    board = StatusBoard(spark, str(tmp_path))
    board(batch([(-50, 3, "U"), (30, 4, "U"), (30, 5, "V")]), 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionedTable, "clear", lambda *_: 1 / 0)
        board(batch([], 1), 1)
    board(batch([], 1), 1)
    assert collect_sorted_rows(board.read()) == [("U", at(-50), 1, 1, 3, False)]


def test_restatement_updates_finalized_labels_and_late_records(spark, tmp_path, batch):
    listing = [(1, snapshot_name(at(0)), at(0))]
    tables = Tables(
        spark, write_tables(tmp_path, counties=TWO_COUNTIES, snapshot_files=listing)
    )
    table = FinalizedLabels(
        spark, str(tmp_path), CountyIndex(tables.counties()), tables.snapshot_files
    )
    with pytest.raises(InputError, match="late records"):
        streams.late_records(spark, str(tmp_path))
    table(
        batch([(0, 500, "U"), (0.5, 7, "U"), (1, 8, "U"), (24, 9, "U"), (48, 10, "U")]),
        0,
    )
    for _ in range(2):
        table(batch([(0, 40, "U"), (0.5, 7, "U")], 0, 2), 1)
    assert collect_sorted_rows(table.read()) == [
        ("01001", at(0), 40, 0, 1),
        ("01001", at(24), None, None, 1),
    ]
    assert collect_sorted_rows(
        streams.late_records(spark, str(tmp_path)), "customers_out"
    ) == [(7,), (9,)]


def test_finalized_labels_do_not_checkpoint_on_time_records(spark, tmp_path):
    rng = random.Random(0)
    listing = [(1, snapshot_name(at(0)), at(0))]
    rows = [record(at(0), 1, raw_id=rng.randbytes(100).hex()) for _ in range(5000)]
    tables = Tables(
        spark,
        write_tables(
            tmp_path, counties=TWO_COUNTIES, snapshot_files=listing, outage_records=rows
        ),
    )
    table = FinalizedLabels(
        spark, str(tmp_path), CountyIndex(tables.counties()), tables.snapshot_files
    )
    checkpoint_dir = Path(
        files.resolve(spark, spark.sparkContext.getCheckpointDir())[1].toUri().getPath()
    )
    before = set(checkpoint_dir.iterdir())
    table(Restatement(tables.snapshots()), 0)
    sizes = [
        part.stat().st_size
        for folder in set(checkpoint_dir.iterdir()) - before
        for part in folder.glob("part-*")
    ]
    assert (
        collect_sorted_rows(table.read()) == [("01001", at(0), 1, 0, 0)]
        and sum(sizes) < 100_000
    )


@pytest.mark.parametrize("max_files", [0, 10], ids=["by shuffle", "by broadcast"])
def test_file_is_late_only_for_hours_whose_deadline_it_missed(
    spark, tmp_path, monkeypatch, max_files
):
    monkeypatch.setattr(labels, "MAX_BROADCAST_FILES", max_files)
    rows = [record(at(hour), 5 + hour, file_name="a") for hour in (0, 0, 1)]
    rows += [
        record(at(1), 70, file_name=None),
        record(at(1), 80, file_name="a", collector_id=None),
    ]
    folder = write_tables(
        tmp_path,
        counties=TWO_COUNTIES,
        snapshot_files=[(1, "a", at(4))],
        outage_records=rows,
    )
    tables = Tables(spark, folder)
    table = FinalizedLabels(
        spark, folder, CountyIndex(tables.counties()), tables.snapshot_files
    )
    table(Restatement(spark.read.parquet(tables.path("outage_records"))), 0)
    assert collect_sorted_rows(table.read()) == [
        ("01001", at(0), None, None, 2),
        ("01001", at(1), 6, 0, 2),
    ]
    late_rows = collect_sorted_rows(
        streams.late_records(spark, folder), "customers_out", "landed_at"
    )
    assert late_rows == [(5, at(4)), (5, at(4)), (70, None), (80, None)]
