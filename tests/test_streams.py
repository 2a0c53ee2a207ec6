"""Tests for streaming jobs with late-arriving files and failures between processing a batch and committing it."""

from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from darkhour.errors import InputError
from darkhour.plans import labels, streams
from darkhour.sources import schemas
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.streaming import runner
from darkhour.streaming.arrivals import Arrivals
from darkhour.streaming.registry_history import RegistryHistory
from tests.builders import (
    TWO_COUNTIES,
    serialize_payload,
    at,
    edit,
    entry,
    append_landing_files,
    make_poll,
    record,
    collect_sorted_rows,
    snapshot_name,
    write_snapshot,
    write_tables,
)


@dataclass
class StreamHarness:
    """Test harness that holds a streaming job's landing folder and output folder."""

    spark: SparkSession
    data: Path
    output: str

    def run(self, job, **tables):
        return job(self.spark, append_landing_files(self.data, **tables), self.output)

    def stop_and_restart(self, job, **tables):
        """Fail the job after it processes a batch but before the commit, then restart it to replay that batch."""
        original_run = runner.run

        def run_and_fail(sources, folder, handle_batch, *args, **kwargs):
            original_run(
                sources,
                folder,
                lambda *batch_args: [handle_batch(*batch_args), 1 / 0],
                *args,
                **kwargs,
            )

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="division by zero"
        ):
            patch.setattr(runner, "run", run_and_fail)
            self.run(job, **tables)
        return self.run(job)

    def data_files(self, table: str) -> set[Path]:
        return set(Path(self.output, table).rglob("*.parquet"))

    def side_table(self, name: str):
        return self.spark.read.parquet(f"{self.output}/{name}")


@pytest.fixture
def site(spark, tmp_path) -> StreamHarness:
    write_tables(
        tmp_path / "data",
        counties=TWO_COUNTIES,
        registry=[entry(1, "U", "countyjson", state_code="QA")],
    )
    return StreamHarness(spark, tmp_path / "data", str(tmp_path / "output"))


def test_polls_are_collected_exactly_once(site):
    feed = [{"County Name": "Brel", "Customers Out": 5}]
    site.run(
        streams.stream_collect,
        polls=[make_poll(1, "U", feed), make_poll(2, "U", None, http_status=None)],
    )
    stored = site.stop_and_restart(
        streams.stream_collect, polls=[make_poll(3, "U", feed)]
    )
    assert (
        collect_sorted_rows(stored, "area_name", "customers_out")
        == [("FIPS:01003", 5)] * 2
    )


def test_late_records_update_county_hour_label(site):
    site.run(
        streams.stream_county_hour,
        outage_records=[record(at(0), 60), record(at(72), 1)],
    )
    late_records = [
        record(at(0.5), 70),
        record(at(0.5), 30, "V"),
        record("never", 9),
        record(at(0), 9, latitude=50.0),
    ]
    result = site.stop_and_restart(
        streams.stream_county_hour, outage_records=late_records
    )
    assert collect_sorted_rows(result) == [
        ("01001", at(0), 100, 1),
        ("01001", at(72), 1, 0),
    ]
    assert collect_sorted_rows(
        site.side_table("counts"), "batch", "n_unreadable", "n_outside"
    ) == [(0, 0, 0), (1, 1, 1)]


def test_streams_from_collector_snapshot_folder(site):
    write_snapshot(site.data / "outage_records.parquet", at(0), [record(at(0), 5)])
    result = site.run(
        streams.stream_closed_hours, snapshot_files=[(0, snapshot_name(at(0)), at(0))]
    )
    assert collect_sorted_rows(result) == [("01001", at(0), 5, 0, 0)]


def test_records_past_deadline_are_quarantined_exactly_once(site):
    listing = [
        (1, snapshot_name(at(0)), at(3)),
        (1, snapshot_name(at(0.5)), at(3, microseconds=1)),
    ]
    first_batch = [record(at(0), 5), record(at(0.5), 200)]
    second_batch = [record(at(0.5), 300), record(at(1), 400)]
    site.run(
        streams.stream_closed_hours, snapshot_files=listing, outage_records=first_batch
    )
    result = site.stop_and_restart(
        streams.stream_closed_hours, outage_records=second_batch
    )
    assert collect_sorted_rows(result) == [
        ("01001", at(0), 5, 0, 2),
        ("01001", at(1), None, None, 1),
    ]
    assert collect_sorted_rows(site.side_table("late_records"), "customers_out") == [
        (200,),
        (300,),
        (400,),
    ]


def test_crosscheck_joins_records_and_reference_in_either_arrival_order(site):
    initial = site.run(
        streams.stream_crosscheck,
        outage_records=[record(at(0), 50)],
        reference_series=[("1001", at(48), 100.0)],
    )
    assert initial.isEmpty()
    metrics = site.stop_and_restart(
        streams.stream_crosscheck,
        outage_records=[record(at(48), 150)],
        reference_series=[("1001", at(0), 200.0)] * 2,
    )
    assert collect_sorted_rows(metrics, "n_pairs", "n_missed", "coverage_ratio") == [
        (3, 2, 0.5)
    ]
    revised = site.run(streams.stream_crosscheck, outage_records=[record(at(0), 175)])
    assert collect_sorted_rows(revised, "n_pairs", "n_missed", "coverage_ratio") == [
        (3, 0, 1.0)
    ]


def test_late_files_split_and_retract_gap_alerts(site):
    def make_listing(*hours):
        return [(1, snapshot_name(at(hour)), at(99)) for hour in hours]

    assert collect_sorted_rows(
        site.run(streams.stream_gap_alerts, snapshot_files=make_listing(0, 6)),
        "n_missed",
    ) == [(5,)]
    split_alerts = site.stop_and_restart(
        streams.stream_gap_alerts, snapshot_files=make_listing(3)
    )
    assert collect_sorted_rows(split_alerts, "gap_start", "gap_end") == [
        (at(0), at(3)),
        (at(3), at(6)),
    ]
    assert site.run(
        streams.stream_gap_alerts, snapshot_files=make_listing(1.5, 4.5)
    ).isEmpty()


def test_utility_status_merges_late_records_of_latest_poll_and_ignores_older_ones(site):
    site.run(
        streams.stream_utility_status,
        outage_records=[record(at(2), 5), record(at(0), 1, "V")],
    )
    late_records = [
        record("2024-08-29T21:00:00-05:00", 6),
        record(at(1), 900),
        record(at(0.5), 2, "W"),
    ]
    assert collect_sorted_rows(
        site.stop_and_restart(
            streams.stream_utility_status, outage_records=late_records
        )
    ) == [
        ("U", at(2), 1, 2, 11, False),
        ("V", at(0), 1, 1, 1, True),
        ("W", at(0.5), 1, 1, 2, False),
    ]


def test_late_observation_merges_two_outages_across_midnight(site):
    observations = [record(at(-30), 1), record(at(18), 5), record(at(30), 7)]
    assert (
        site.run(streams.stream_outage_lifecycles, outage_records=observations).count()
        == 3
    )
    merged = site.stop_and_restart(
        streams.stream_outage_lifecycles, outage_records=[record(at(24), 6)]
    )
    assert collect_sorted_rows(merged) == [
        ("U", "A", at(-30), at(-30), 1, False),
        ("U", "A", at(18), at(30), 7, True),
    ]


def test_late_edits_are_inserted_into_history_in_event_time_order(site):
    latest_edit = edit(1, at(10), "U", platform="newest")
    site.run(streams.stream_registry_history, registry_edits=[latest_edit])
    late_edits = [latest_edit, edit(2, at(5), "U", platform="between")]
    history = site.stop_and_restart(
        streams.stream_registry_history, registry_edits=late_edits
    )
    assert collect_sorted_rows(
        history, "version_no", "valid_from", "valid_to", "platform"
    ) == [
        (1, None, at(5), "countyjson"),
        (2, at(5), at(10), "between"),
        (3, at(10), None, "newest"),
    ]
    assert collect_sorted_rows(site.side_table("registry"), "platform") == [("newest",)]
    assert collect_sorted_rows(
        RegistryHistory(site.spark, site.output).as_of(at(5)), "platform"
    ) == [("between",)]


def test_late_observation_rewrites_only_affected_date_partition(site):
    site.run(
        streams.stream_outage_lifecycles,
        outage_records=[record(at(12 + 24 * day), 1) for day in range(3)],
    )
    before = site.data_files("outages")
    assert (
        site.run(
            streams.stream_outage_lifecycles, outage_records=[record(at(13), 2)]
        ).count()
        == 3
    )
    assert {path.parent.name for path in before - site.data_files("outages")} == {
        "dt=2024-08-30"
    }


def test_late_file_rewrites_only_one_alert_bucket(site):
    listing = [
        (collector_id, snapshot_name(at(hour)), at(9))
        for collector_id in range(20)
        for hour in (0, 6)
    ]
    site.run(streams.stream_gap_alerts, snapshot_files=listing)
    before = site.data_files("alerts")
    assert (
        site.run(
            streams.stream_gap_alerts, snapshot_files=[(3, snapshot_name(at(3)), at(9))]
        ).count()
        == 21
    )
    assert len(before - site.data_files("alerts")) == 1 < len(before)
    with pytest.raises(InputError, match="has 16 buckets"):
        streams.stream_gap_alerts(site.spark, str(site.data), site.output, n_buckets=4)


def test_late_edit_rewrites_only_one_history_bucket(site):
    site.run(
        streams.stream_registry_history,
        registry_edits=[edit(n, at(5), f"U{n}") for n in range(20)],
    )
    before = site.data_files("history")
    assert (
        site.run(
            streams.stream_registry_history, registry_edits=[edit(99, at(1), "U3")]
        ).count()
        == 22
    )
    assert len(before - site.data_files("history")) == 1 < len(before)


def test_late_and_retried_pages_update_store_and_labels(site):
    def make_page(response_id: int, poll_id: int, *outages: tuple) -> tuple:
        features = [
            {"attributes": {"CustomersAffected": n}, "geometry": {"x": x, "y": 0.5}}
            for n, x in outages
        ]
        return response_id, poll_id, 0, 200, serialize_payload({"features": features})

    job = streams.stream_payloads_to_labels
    write_tables(site.data, registry=[entry(1, "L", "arcgis")])
    assert site.run(job, polls=[make_poll(1, "L")]).isEmpty()
    initial = site.run(
        job,
        feature_pages=[
            make_page(1, 1, (200, 0.5), (7, 0.5), (1, 9.0)),
            make_page(2, 2, (300, 1.5)),
        ],
    )
    assert collect_sorted_rows(initial) == [("01001", at(0), 200, 1, 2)]
    assert collect_sorted_rows(
        site.side_table("unplaced"), "placed_by", "n_records"
    ) == [("outside", 1)]

    out_of_order_pages = [make_page(3, 1), make_page(0, 2, (9, 1.5))]
    retried = site.stop_and_restart(
        job, polls=[make_poll(2, "L", hours=24)], feature_pages=out_of_order_pages
    )
    assert collect_sorted_rows(retried) == [("01003", at(24), 300, 1, 1)]
    store = SnapshotStore(site.spark, f"{site.output}/snapshots")
    assert collect_sorted_rows(store.records(), "customers_out") == [(300,)]
    assert collect_sorted_rows(store.read("passes")) == [
        (1, at(0), 1, 0, 0, 0, 0),
        (1, at(24), 1, 0, 0, 1, 300),
    ]


def test_forecast_verification_reflects_late_records_and_newer_forecasts(site):
    def collect_counts(df) -> list[tuple]:
        return collect_sorted_rows(
            df, "n_hits", "n_misses", "n_false_alarms", "n_quiet", "n_unscored"
        )

    job = streams.stream_forecast_verification
    forecasts = [(10 + day, "1001", at(24 * day), 6, 1) for day in range(4)]
    listing = [(1, snapshot_name(at(24)), at(99)), (2, snapshot_name(at(48)), at(99))]
    initial = site.run(
        job,
        forecasts=forecasts,
        snapshot_files=listing,
        outage_records=[record(at(0), 5)],
    )
    assert collect_counts(initial) == [(0, 0, 1, 0, 3)]
    # Day 2 counts as outage-free once the labelled period includes it, and day 3 once collector 2 covers the county.
    assert collect_counts(
        site.stop_and_restart(job, outage_records=[record(at(72), 100)])
    ) == [(1, 0, 2, 0, 1)]
    late_forecasts = [
        (20, "01001", at(0), 6, 0),
        (1, "01001", at(72), 6, 0),
        (21, "01001", at(72), 6, None),
    ]
    final = site.run(
        job,
        forecasts=late_forecasts,
        outage_records=[record(at(0), 100, collector_id=2)],
    )
    assert collect_counts(final) == [(1, 1, 2, 0, 0)]


def test_label_jobs_read_store_written_by_stream_collect(site):
    collector = StreamHarness(
        site.spark, site.data, f"{site.data}/outage_records.parquet"
    )
    for hour, feed in enumerate([[{"County Name": "Brel", "Customers Out": 150}], []]):
        collector.run(
            streams.stream_collect,
            polls=[make_poll(n, "U", feed, hours=n) for n in (hour, hour + 3)],
        )
        assert collect_sorted_rows(site.run(streams.stream_county_hour)) == [
            ("01003", at(0), 150, 1),
            ("01003", at(3), 150, 1),
        ]
    dense_rows = collect_sorted_rows(
        labels.county_hour_dense(site.spark, str(site.data)), "time_block", "hour_state"
    )
    assert [state for _, state in dense_rows] == [
        "reported",
        "quiet",
        "unobserved",
        "reported",
    ]


@pytest.mark.parametrize(
    "one_file, with_output, n_batches",
    [(True, False, 3), (False, False, 3), (False, True, 6)],
)
def test_rows_are_processed_once_in_bounded_batches(
    site, one_file, with_output, n_batches
):
    polls = [make_poll(poll_id, "U") for poll_id in range(180)]
    if one_file:
        write_tables(site.data, polls=polls)
    for offset in () if one_file else range(6):
        append_landing_files(site.data, polls=polls[offset::6])
    arrivals = Arrivals(
        site.spark,
        site.data,
        *((site.output, False, 0.001) if with_output else (None, False, 100)),
    )
    batch_sizes = []
    arrivals.run(
        lambda batch, _: batch_sizes.append(batch.count()),
        arrivals.feed("polls", schemas.POLLS),
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (n_batches, 180)


def test_loop_mode_requires_output_folder(site):
    with pytest.raises(InputError, match="needs an output folder"):
        streams.stream_county_hour(site.spark, str(site.data), loop=True)


def test_loop_mode_retries_failed_batch(site, monkeypatch):
    append_landing_files(site.data, polls=[make_poll(1, "U")])
    attempts = []

    def fail_batch(batch, batch_id):
        attempts.append(batch_id)
        raise OSError("storage is away")

    def fake_sleep(seconds):
        if len(attempts) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(runner, "sleep", fake_sleep)
    with pytest.raises(KeyboardInterrupt):
        polls = runner.read_stream(
            site.spark, f"{site.data}/polls.parquet", schemas.POLLS
        )
        runner.run([runner.StreamSource(polls)], site.output, fail_batch, 15)
    assert attempts == [0, 0]
