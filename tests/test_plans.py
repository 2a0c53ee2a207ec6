"""Tests for the physical plan properties that determine performance at scale."""

import re
from types import SimpleNamespace

import pytest

from darkhour.errors import InputError
from darkhour.operators import collection, crosscheck, records
from darkhour.operators.labels import labels_from_peaks
from darkhour.plans import payloads, snapshots, triage
from darkhour.plans.inputs import Inputs
from darkhour.sources import files, schemas
from darkhour.sources.scratch import (
    measured,
    run_folder,
    shared_folder,
    materialize_to_parquet,
)
from tests.builders import entry, make_df


@pytest.fixture
def inputs(spark, data_root) -> Inputs:
    return Inputs(spark, data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_exchanges(plan: str) -> list[str]:
    """Return the description of each Exchange node in a formatted plan."""
    return [node for node in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", node)]


def test_spatial_join_and_partial_aggregation_precede_any_shuffle(inputs, plan_of):
    plan = plan_of(inputs.labels())
    assert "BroadcastHashJoin" in plan
    assert not re.search("NestedLoop|Cartesian|Python|SortMergeJoin", plan)
    assert len(get_exchanges(plan)) == 2 and not any(
        "latitude" in node for node in get_exchanges(plan)
    )
    assert not re.search("ReadSchema: .*(raw_id|file_name)", plan)


def test_row_groups_of_small_input_are_read_into_multiple_partitions(spark, data_root):
    snapshots_df = Inputs(spark, data_root / "sf0.1").snapshots()
    assert snapshots_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_time_window_filter_is_pushed_down_to_file_scan(inputs, plan_of):
    plan = plan_of(
        records.prefilter_time_window(inputs.snapshots(), "2024-08-28", "2024-09-01")
    )
    assert (
        "Or(And(GreaterThanOrEqual(observed_at,2024-08-27),LessThan(observed_at,2024-09-03))"
        in plan
    )


def test_typed_table_uses_vectorized_reader(inputs, plan_of, monkeypatch):
    plans = []

    def capture_plan_and_measure(df, **aggregates):
        plans.append(plan_of(df))
        return measured(df, **aggregates)

    monkeypatch.setattr(snapshots, "measured", capture_plan_and_measure)
    snapshots.snapshot_load(inputs.spark, inputs.folder)
    assert "Batched: true" in plans[0]


def test_tiles_are_parsed_once_and_retries_deduplicated_before_shuffle(inputs, plan_of):
    plan = plan_of(payloads.polyline_vertices(inputs.spark, inputs.folder))
    assert plan.count("parseJson") == 1
    assert len(get_exchanges(plan)) == 1 and "row_number(), 1, Partial" in plan


def test_frozen_feed_runs_sorts_once_for_slices_and_once_for_slice_boundaries(
    inputs, plan_of
):
    plan = plan_of(snapshots.frozen_feed_runs(inputs.spark, inputs.folder))
    assert re.findall(r"^\(\d+\) (Sort\w*)", plan, re.MULTILINE) == ["Sort", "Sort"]


def test_html_is_never_shuffled(inputs, plan_of):
    (shuffle,) = get_exchanges(
        plan_of(triage.page_classify(inputs.spark, inputs.folder))
    )
    assert "html" not in shuffle


@pytest.fixture
def low_skew_threshold(spark, many_partitions):
    """Lower the AQE thresholds so that a partition of a few kilobytes can count as skewed."""
    config_keys = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    for key in config_keys:
        spark.conf.set(f"spark.sql.adaptive.{key}", "4k")
    yield
    for key in config_keys:
        spark.conf.unset(f"spark.sql.adaptive.{key}")


def test_skew_join_splits_hot_county_hour_despite_downstream_aggregation(
    spark, plan_of, low_skew_threshold
):
    key_exprs = [
        "STRING(IF(id < 100, id, 0)) AS fips",
        "timestamp_seconds(3600 * INT(id < 0)) AS time_block",
    ]
    series_df = spark.range(50_000, numPartitions=8).selectExpr(
        *key_exprs, "id AS customers_out"
    )
    labels_df = labels_from_peaks(series_df)
    totals_df = (
        crosscheck.join_with_reference(labels_df, series_df)
        .groupBy("fips", "time_block")
        .sum("customers_reference")
    )
    assert len(totals_df.collect()) == 100
    assert "skew=true" in plan_of(totals_df)


def test_skew_join_splits_polls_of_hot_utility(spark, plan_of, low_skew_threshold):
    polls_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS poll_id", "STRING(IF(id < 50, id, 0)) AS utility_id"
    )
    registry_df = make_df(
        spark,
        schemas.REGISTRY,
        [entry(entry_id, str(entry_id)) for entry_id in range(50)],
    )
    dispatched_df = collection.dispatch_polls(polls_df, registry_df).select(
        "poll_id", "skip_reason"
    )
    assert len(dispatched_df.collect()) == 20_000
    assert "skew=true" in plan_of(dispatched_df)


def test_temporary_tables_are_marked_for_deletion_on_exit(spark):
    file_system, part_file = files.resolve(
        spark, materialize_to_parquet(spark.range(1)).inputFiles()[0]
    )
    _, folder = files.resolve(
        spark,
        f"{shared_folder(spark)}/darkhour/{part_file.getParent().getParent().getName()}",
    )
    assert file_system.cancelDeleteOnExit(folder) and file_system.deleteOnExit(folder)


def make_fake_session(master: str, settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_intermediate_results_use_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert run_folder(session, "labels").startswith("hdfs:///shared/darkhour/labels-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_a_cluster(master):
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master, {}))
