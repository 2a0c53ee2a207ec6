"""Tests for the snapshot, label and cross-check batch jobs on real folders, including errors, reruns and restarts."""

import json
import logging
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from darkhour.errors import InputError
from darkhour.plans import cadence, crosscheck, labels, placement, snapshots, workflows
from darkhour.sources.partitioned_table import PartitionedTable
from tests.builders import (
    TWO_COUNTIES,
    at,
    box,
    record,
    collect_sorted_rows,
    snapshot_name,
    write_snapshot,
    write_tables,
)


@pytest.fixture
def boundaries(spark, tmp_path) -> str:
    return write_tables(tmp_path, counties=TWO_COUNTIES) + "/counties.parquet"


@pytest.fixture
def folder(tmp_path) -> str:
    """Create a collector folder with a full snapshot, one without coordinates, an empty one and an unrelated file."""
    path = tmp_path / "snapshots"
    null_coords = {"latitude": None, "longitude": None}
    excluded = [
        record("NaT", 500),
        record(at(0), 500, longitude=1.0),
        record(at(0), 500, **null_coords),
    ]
    write_snapshot(
        path,
        at(0),
        [record(at(0), 50), record(at(0), 90), record(at(0.5), 10, "V"), *excluded],
    )
    write_snapshot(
        path, at(1), [record(at(1), 99, area_name="FIPS:1003", **null_coords)]
    )
    write_snapshot(path, at(4), [])
    (path / "collector.log").write_text("not a snapshot")
    return str(path)


LABELS = [("01001", at(0), 100, 1), ("01003", at(1), 99, 0)]


def test_labels_use_peak_per_utility_and_log_excluded_records(
    spark, folder, boundaries, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "darkhour")
    assert (
        collect_sorted_rows(
            labels.build_labels(spark, folder, boundaries, str(tmp_path / "labels"))
        )
        == LABELS
    )
    assert "n_placed=4, n_unreadable=1, n_no_geometry=1, n_outside=1" in caplog.text
    assert "0.500 are positive" in caplog.text


def test_time_window_block_size_and_threshold_are_configurable(
    spark, folder, boundaries, tmp_path
):
    def build(**options):
        return collect_sorted_rows(
            labels.build_labels(
                spark, folder, boundaries, str(tmp_path / "labels"), **options
            )
        )

    assert build(end="2024-08-30") == [("01001", at(0), 90, 0)]
    assert build(start="2024-08-29T19:30-05:00", block_minutes=30, threshold=50) == [
        ("01001", at(0.5), 10, 0),
        ("01003", at(1), 99, 1),
    ]


def test_failed_run_reports_cause_and_preserves_existing_labels(
    spark, folder, boundaries, tmp_path
):
    output = str(tmp_path / "labels")
    labels.build_labels(spark, folder, boundaries, output)
    (tmp_path / "empty").mkdir()
    with pytest.raises(InputError, match="No snapshots"):
        labels.build_labels(spark, str(tmp_path / "empty"), boundaries, output)
    with pytest.raises(InputError, match="No county boundaries"):
        labels.build_labels(spark, folder, str(tmp_path / "absent"), output)
    with pytest.raises(InputError, match="No record could be placed"):
        labels.build_labels(spark, folder, boundaries, output, start="2030-01-01")
    assert collect_sorted_rows(spark.read.parquet(f"{output}/labels")) == LABELS


def test_load_is_idempotent_and_quarantines_unparseable_timestamps(
    spark, folder, tmp_path
):
    output = str(tmp_path)
    snapshots.load_snapshots(spark, folder, output)
    loaded_df = snapshots.load_snapshots(spark, folder, output)
    assert collect_sorted_rows(loaded_df.groupBy("file_name").count()) == [
        (snapshot_name(at(0)), 5),
        (snapshot_name(at(1)), 1),
    ]
    assert (tmp_path / "records/state=loaded/dt=2024-08-30").is_dir()
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/records/state=quarantined"), "unreadable_time"
    ) == [("NaT",)]


def test_incremental_load_appends_new_files_and_reloads_when_a_file_changes(
    spark, folder, tmp_path
):
    snapshots.load_snapshots(spark, folder, str(tmp_path))
    initial_files = set((tmp_path / "records").rglob("*.parquet"))
    write_snapshot(tmp_path / "snapshots", at(2), [record(at(2), 1), record(at(2), 2)])
    assert snapshots.load_snapshots(spark, folder, str(tmp_path)).count() == 8
    assert initial_files < set((tmp_path / "records").rglob("*.parquet"))
    write_snapshot(tmp_path / "snapshots", at(2), [record(at(2), 3)])
    assert snapshots.load_snapshots(spark, folder, str(tmp_path)).count() == 7


def test_labels_can_be_built_from_the_loaded_table(spark, folder, boundaries, tmp_path):
    snapshots.load_snapshots(spark, folder, str(tmp_path))
    window = {"start": "2024-08-30T01:00", "end": "2024-08-30T23:00"}
    assert (
        collect_sorted_rows(
            labels.build_labels(
                spark, f"{tmp_path}/records", boundaries, str(tmp_path), **window
            )
        )
        == LABELS[1:]
    )


def test_cadence_audit_counts_empty_snapshots(spark, folder, tmp_path):
    assert collect_sorted_rows(cadence.audit_folder(spark, folder)) == [
        (0, 60, at(0), at(4), 14400, 3, 5, 0.6, 1, 2)
    ]
    assert collect_sorted_rows(cadence.folder_gaps(spark, folder, tolerance=1.99)) == [
        (0, at(1), at(4), 10800, 2)
    ]
    assert collect_sorted_rows(cadence.folder_gaps(spark, folder, tolerance=2.0)) == []
    (tmp_path / "empty").mkdir()
    with pytest.raises(InputError, match="No pass found"):
        cadence.audit_folder(spark, str(tmp_path / "empty"))


def test_refresh_rewrites_only_affected_date_partitions(
    spark, folder, boundaries, tmp_path
):
    output = tmp_path / "live"
    write_snapshot(tmp_path / "snapshots", at(48), [record(at(48), 1)])
    labels.refresh_labels(spark, folder, boundaries, str(output))
    unaffected_files = sorted((output / "labels_by_date/dt=2024-09-01").iterdir())

    write_snapshot(tmp_path / "snapshots", at(0.75), [record(at(0.75), 95)])
    for _ in range(2):
        refreshed_df = labels.refresh_labels(spark, folder, boundaries, str(output))
        assert collect_sorted_rows(refreshed_df) == [
            ("01001", at(0), 105, 1),
            ("01001", at(48), 1, 0),
            LABELS[1],
        ]
    assert (
        sorted((output / "labels_by_date/dt=2024-09-01").iterdir()) == unaffected_files
    )
    assert spark.read.parquet(str(output / "merged_files")).count() == 4


def test_refresh_recovers_from_failure_after_clearing_partitions(
    spark, folder, boundaries, tmp_path, monkeypatch
):
    output = str(tmp_path / "live")
    labels.refresh_labels(spark, folder, boundaries, output)
    write_snapshot(tmp_path / "snapshots", at(0.75), [record(at(0.75), 95)])

    def clear_and_fail(table, rows):
        table.clear(table.partitions())
        raise OSError("stopped in mid-write")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace", clear_and_fail)
        labels.refresh_labels(spark, folder, boundaries, output)
    assert collect_sorted_rows(
        labels.refresh_labels(spark, folder, boundaries, output)
    ) == [("01001", at(0), 105, 1), LABELS[1]]


def test_geojson_boundaries_load_into_a_usable_county_dimension(
    spark, folder, tmp_path
):
    def make_county(fips, geometry_type, coordinates):
        properties = {"GEOID": fips, "STATEFP": 1, "STUSPS": "QA", "NAME": "Dova"}
        return {
            "properties": properties,
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }

    boxes = (
        box(0, 0, 1, 1),
        box(0.125, 0.125, 0.375, 0.375),
        box(5, 5, 6, 6),
        box(1, 0, 2, 1),
    )
    shell, hole, island, east = ([*ring, ring[0]] for ring in boxes)
    source = tmp_path / "counties.geojson"
    dimension_dir = str(tmp_path / "dimension")
    features = [
        make_county(1001, "MultiPolygon", [[shell, hole], [island]]),
        make_county("01003", "Polygon", [east]),
    ]
    source.write_text(json.dumps({"features": features}))
    metrics_df = placement.load_boundaries(spark, str(source), dimension_dir)
    actual = collect_sorted_rows(metrics_df, "fips", "n_holes", "area", "n_neighbours")
    assert actual == [("01001", 1, 1.9375, 1), ("01003", 0, 1.0, 1)]
    assert (
        collect_sorted_rows(
            labels.build_labels(
                spark, folder, f"{dimension_dir}/counties", str(tmp_path)
            )
        )
        == LABELS
    )


def export(tmp_path, **columns) -> str:
    pq.write_table(pa.table(columns), tmp_path / "export.parquet")
    return str(tmp_path / "export.parquet")


@pytest.fixture
def label_table(spark, tmp_path) -> str:
    return write_tables(tmp_path, labels=LABELS) + "/labels.parquet"


@pytest.mark.parametrize(
    "hours",
    [
        [datetime(2024, 8, 30, 0), datetime(2024, 8, 30, 1)],
        ["2024-08-30 00:00:00", "2024-08-29T20:00:00-05:00"],
    ],
)
def test_crosscheck_accepts_integer_fips_and_naive_timestamps(
    spark, label_table, tmp_path, hours
):
    series_path = export(
        tmp_path, fips=[1001, 1003], time_block=hours, customers_out=[98, 300]
    )
    (report,) = collect_sorted_rows(
        crosscheck.crosscheck_labels(spark, label_table, series_path)
    )
    assert report == pytest.approx((2, 2, -1.0, -1.0, 99.5, 199.0, 0.5, 0.0, 1, 1))


def test_crosscheck_raises_on_missing_column_or_no_overlap(
    spark, label_table, tmp_path
):
    with pytest.raises(InputError, match="'time_block'"):
        crosscheck.crosscheck_labels(
            spark, label_table, export(tmp_path, fips=["01001"], customers_out=[1])
        )
    unmatched_path = export(
        tmp_path, fips=["09999"], time_block=[at(0)], customers_out=[1]
    )
    with pytest.raises(InputError, match="No county-hour overlaps"):
        crosscheck.crosscheck_labels(spark, label_table, unmatched_path)


def test_rejected_series_rows_are_quarantined_with_their_reason(spark, tmp_path):
    rows = [
        (None, at(0), 1.0),
        ("1", None, 1.0),
        ("1", at(0.5), 1.0),
        ("1", at(0), float("inf")),
        ("1", at(0), -1.0),
    ]
    data_dir = write_tables(
        tmp_path, reference_series=[*rows, ("1", at(0), 1.0), ("00001", at(0), 100.0)]
    )
    clean_df = crosscheck.load_reference_series(
        spark, f"{data_dir}/reference_series.parquet", str(tmp_path / "clean")
    )
    assert collect_sorted_rows(clean_df) == [("00001", at(0), 100.0, 1, 2, True)]
    reasons = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "clean/quarantine")), "reason"
    )
    assert reasons == [
        ("negative_value",),
        ("no_county",),
        ("no_time",),
        ("no_value",),
        ("off_the_hour",),
    ]


def test_verification_set_lists_excluded_counties(spark, label_table, tmp_path):
    series_path = export(
        tmp_path, fips=["01001"], time_block=[at(0)], customers_out=[125.0]
    )
    verification_df = crosscheck.publish_verification_set(
        spark, label_table, series_path, str(tmp_path / "set")
    )
    assert collect_sorted_rows(verification_df) == [(*LABELS[0], 0.8)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "set/excluded"))) == [
        ("01003", None)
    ]


@pytest.mark.parametrize("series", ["absent", "snapshots/collector.log"])
def test_labels_are_preserved_when_crosscheck_is_skipped(
    spark, folder, boundaries, tmp_path, caplog, series
):
    report_df = workflows.label_and_check(
        spark, folder, boundaries, str(tmp_path / series), str(tmp_path / "run")
    )
    assert collect_sorted_rows(report_df) == [(6, 4, 2, 0.5, 2, 0, None, None)]
    assert "cross-check was skipped" in caplog.text
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "run/labels"))) == LABELS
    )


def test_time_window_accepts_all_iso_formats_and_logs_unparseable_rows(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "darkhour")
    times = [
        "2024-08-30T00:00:00.1234567Z",
        "2024-08-30T01:00:00+0000",
        "2024-08-30T02:00:00+00",
        "2024-08-30T03:10Z",
    ]
    rows = [
        record(text, 1)
        for text in [
            *times,
            "20240830T041000Z",
            "2024-08-30T25:00:00Z",
            "20240902T000000Z",
        ]
    ]
    data_dir = write_tables(tmp_path, counties=TWO_COUNTIES, outage_records=rows)
    assert collect_sorted_rows(
        labels.county_hour_labels_window(spark, data_dir), "time_block"
    ) == [(at(n),) for n in range(5)]
    assert "n_placed=5, n_unreadable=1" in caplog.text
    assert snapshots.snapshot_load(spark, data_dir).isEmpty()


def test_overflow_nulls_only_the_affected_county_hour(spark, tmp_path, caplog):
    rows = [
        record(at(0), 9 * 10**18, "U"),
        record(at(0), 9 * 10**18, "V"),
        record(at(1), 5),
    ]
    labels_df = labels.county_hour_labels(
        spark, write_tables(tmp_path, counties=TWO_COUNTIES, outage_records=rows)
    )
    assert collect_sorted_rows(labels_df) == [
        ("01001", at(0), None, 1),
        ("01001", at(1), 5, 0),
    ]
    assert "1 labels have a null customers_out" in caplog.text


def test_refresh_merges_same_named_files_across_collectors_without_rereading(
    spark, boundaries, tmp_path
):
    def refresh(collector_id: int):
        return labels.refresh_labels(
            spark,
            f"{tmp_path}/{collector_id}",
            boundaries,
            f"{tmp_path}/live",
            collector_id,
        )

    for collector_id, utility in [(1, "U"), (2, "V")]:
        write_snapshot(
            tmp_path / str(collector_id), at(0), [record(at(0), 60, utility)]
        )
        refresh(collector_id)
    merged_files_df = spark.read.parquet(f"{tmp_path}/live/merged_files")
    assert collect_sorted_rows(merged_files_df) == [
        (1, snapshot_name(at(0))),
        (2, snapshot_name(at(0))),
    ]

    # Corrupt an already merged file but preserve its mtime, so that rereading it would fail.
    merged_file = tmp_path / "1" / snapshot_name(at(0))
    mtime_ns = merged_file.stat().st_mtime_ns
    merged_file.write_text("corrupted")
    os.utime(merged_file, ns=(mtime_ns, mtime_ns))
    write_snapshot(tmp_path / "1", at(-1), [record(at(-1), 7)])
    assert collect_sorted_rows(refresh(1)) == [
        ("01001", at(-1), 7, 0),
        ("01001", at(0), 120, 1),
    ]


def test_label_and_check_accepts_a_time_window(spark, folder, boundaries, tmp_path):
    report_df = workflows.label_and_check(
        spark, folder, boundaries, "absent", str(tmp_path), start="2024-08-30T00:30"
    )
    assert collect_sorted_rows(report_df, "n_loaded", "n_placed", "n_labels") == [
        (2, 2, 2)
    ]
