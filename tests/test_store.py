"""Compaction, revisions and the change feed of the snapshot store, under stops and late responses."""

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from darkhour.concurrency import run_concurrently
from darkhour.errors import ConcurrentCompaction, InputError
from darkhour.operators import county_names
from darkhour.operators.compaction import compact
from darkhour.operators.intake import Intake
from darkhour.plans import collection, labels, snapshots, store, streams
from darkhour.sources import files
from darkhour.sources.partitioned_table import PartitionedTable
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.sources.tables import Tables
from darkhour.streaming import arrivals, runner
from tests.builders import (
    TWO_COUNTIES,
    serialize_payload,
    at,
    edit,
    entry,
    append_landing_files,
    make_poll,
    collect_sorted_rows,
    write_tables,
)
from tests.test_collection import METADATA, REGISTRY, feed, outage


@dataclass
class Site:
    """A landing folder whose ``outage_records`` are the store that collection fills."""

    spark: SparkSession
    folder: Path

    @property
    def store(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.folder}/outage_records.parquet")

    def collect(self, **landing: list):
        return collection.collect(
            self.spark, append_landing_files(self.folder, **landing), self.store.folder
        )

    def contents(self) -> dict:
        return {
            table: collect_sorted_rows(self.store.read(table))
            for table in ("records", "polls", "unresolved", "passes")
        }

    def feed(self, *loads: int) -> list[tuple]:
        return collect_sorted_rows(self.store.changes(loads), "customers_out", "copies")

    def refresh(self):
        counties = f"{self.folder}/counties.parquet"
        return labels.refresh_labels(
            self.spark, self.store.folder, counties, f"{self.folder}/refreshed"
        )


@pytest.fixture
def site(spark, tmp_path) -> Site:
    write_tables(tmp_path, registry=REGISTRY, counties=TWO_COUNTIES)
    return Site(spark, tmp_path)


def tile(response_id: int, poll_id: int, *customers: int) -> tuple:
    return (
        response_id,
        poll_id,
        "0",
        200,
        serialize_payload([outage("A", count) for count in customers]),
    )


def stop(*_):
    raise OSError("stopped")


def test_compaction_changes_no_row_and_no_feed_whenever_it_stops(site, monkeypatch):
    across_midnight = (
        3,
        1,
        at(0),
        "FEED",
        at(24),
        200,
        serialize_payload(feed(Brel=4, Nowhere=5)),
    )
    site.collect(
        polls=[make_poll(1, "TILED", METADATA), make_poll(2, "STRANGER", hours=48)],
        tile_payloads=[tile(1, 1, 7, 7, 9)],
    )
    site.collect(polls=[across_midnight], tile_payloads=[tile(2, 1, 7, 7, 7)])
    before = site.contents()
    begun_earlier = site.store.records()
    feeds = {
        (1,): [(7, 2), (9, 1)],
        (2,): [(4, 1), (7, 1), (9, -1)],
        (1, 2): [(4, 1), (7, 3)],
    }

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "commit", stop)
        compact(site.store)
    assert site.contents() == before and site.store.superseded() == []

    ((n_loads, n_dates, n_before, n_after),) = collect_sorted_rows(
        store.compact_store(site.spark, site.store.folder)
    )
    assert (
        (n_loads, n_dates) == (2, 3)
        and n_after == 10 < n_before
        and begun_earlier.count() == 4
    )
    # Deliberately corrupted, so that opening a replaced file would fail.
    for (folder,) in collect_sorted_rows(
        store.superseded_folders(site.spark, site.store.folder)
    ):
        for path in Path(folder).glob("*.parquet"):
            path.write_text("corrupted")
    assert site.contents() == before and compact(site.store) == []
    for loads, expected in feeds.items():
        assert (
            collect_sorted_rows(
                site.store.changes(loads).groupBy("customers_out").sum("copies")
            )
            == expected
        )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            store.store_catalogue(site.spark, site.store.folder)
        )
    ] == [
        (1, 1, 0, 0, 3, 1, 21),
        (1, 1, 0, 0, 1, 1, 4),
        (1, 0, 0, 1, 0, 0, 0),
    ]
    collection.collect(
        site.spark, str(site.folder), site.store.folder, revise_history=True
    )
    assert site.store.last_load() == 2


def test_packed_polls_are_revised_and_only_their_dates_are_packed_again(
    site, monkeypatch
):
    monkeypatch.setattr(collection, "LOADS_PER_DAY", 1)
    polls = [make_poll(1, "TILED", METADATA), make_poll(2, "TILED", METADATA, hours=24)]
    site.collect(polls=polls, tile_payloads=[tile(1, 1, 5), tile(2, 2, 6)])
    monkeypatch.undo()
    assert collect_sorted_rows(
        site.collect(tile_payloads=[tile(3, 2)]), "customers_out"
    ) == [(5,)]

    pack = SnapshotStore.pack
    overtaken = site.store.layout()

    def pack_while_a_load_arrives(*arguments):
        site.collect(polls=[make_poll(3, "FEED", feed(Brel=8), hours=24)])
        pack(*arguments)

    monkeypatch.setattr(SnapshotStore, "pack", pack_while_a_load_arrives)
    compact(site.store)
    with pytest.raises(ConcurrentCompaction):
        pack(site.store, overtaken, [], {})
    layout = site.store.layout()
    generations = {
        day: name.partition("-")[0] for day, name in layout.packs["polls"].items()
    }
    assert (generations, list(layout.loose)) == (
        {"2024-08-30": "1", "2024-08-31": "2"},
        [3],
    )
    assert collect_sorted_rows(site.store.records(), "customers_out") == [
        (5,),
        (8,),
    ] and site.feed(2) == [(6, -1)]
    assert collect_sorted_rows(
        site.store.read("passes"), "n_ok", "n_records", "customers_out"
    ) == [(1, 1, 5), (2, 1, 8)]


def test_labels_and_the_loaded_table_follow_late_lowered_and_emptied_tiles(site):
    def check(*expected: tuple) -> None:
        streamed = streams.stream_county_hour(
            site.spark, str(site.folder), f"{site.folder}/streamed"
        )
        assert (
            collect_sorted_rows(site.refresh())
            == collect_sorted_rows(streamed)
            == [*expected, ("01003", at(24), 3, 0)]
        )

    def loaded() -> list[tuple]:
        return collect_sorted_rows(
            snapshots.load_snapshots(site.spark, site.store.folder, str(site.folder)),
            "customers_out",
        )

    site.collect(
        polls=[
            make_poll(1, "TILED", METADATA),
            make_poll(2, "FEED", feed(Brel=3), hours=24),
        ]
    )
    site.collect(tile_payloads=[tile(1, 1, 500, 40)])
    check(("01001", at(0), 500, 1))
    assert loaded() == [(3,), (40,), (500,)]
    other_date = sorted(
        (site.folder / "refreshed/labels_by_date/dt=2024-08-31").iterdir()
    )

    site.collect(tile_payloads=[tile(2, 1, 40)])
    compact(site.store)
    check(("01001", at(0), 40, 0))
    assert loaded() == [(3,), (40,)]
    site.collect(tile_payloads=[tile(3, 1)])
    check()
    assert (
        sorted((site.folder / "refreshed/labels_by_date/dt=2024-08-31").iterdir())
        == other_date
    )


def test_the_live_cross_check_and_scoreboard_forget_a_retracted_hour(site):
    def live() -> list:
        jobs = {
            streams.stream_crosscheck: ["n_pairs"],
            streams.stream_forecast_verification: ["n_hits", "n_unscored"],
        }
        tables = run_concurrently(
            site.spark,
            *(partial(job, site.spark, data, f"{data}/{job.__name__}") for job in jobs),
        )
        return [
            collect_sorted_rows(table, *columns)
            for table, columns in zip(tables, jobs.values())
        ]

    forecasts = [(day, "01001", at(24 * day), 6, 1) for day in range(3)]
    data = append_landing_files(
        site.folder, forecasts=forecasts, reference_series=[("01001", at(48), 200.0)]
    )
    polls = [make_poll(day, "TILED", METADATA, hours=24 * day) for day in range(3)]
    site.collect(polls=polls, tile_payloads=[tile(1, 0, 100), tile(2, 2, 200)])
    assert live() == [[(1,)], [(2, 0)]]
    # Without its last label, the county's period no longer reaches the quiet day in between.
    site.collect(tile_payloads=[tile(3, 2)])
    assert live() == [[], [(1, 2)]]


def test_past_states_survive_compaction_so_that_lagging_jobs_count_nothing_twice(
    site, monkeypatch
):
    def past_states() -> list[list[int]]:
        states = (
            store.store_records(site.spark, site.store.folder, load)
            for load in (1, 2, 3)
        )
        return [
            [customers for (customers,) in collect_sorted_rows(state, "customers_out")]
            for state in states
        ]

    site.collect(
        polls=[make_poll(1, "TILED", METADATA)], tile_payloads=[tile(1, 1, 500, 40)]
    )
    site.collect(tile_payloads=[tile(2, 1, 40)])
    site.collect(polls=[make_poll(2, "TILED", METADATA)], tile_payloads=[tile(3, 2, 6)])
    before = past_states()
    compact(site.store)
    assert before == past_states() == [[40, 500], [40], [6, 40]]
    with pytest.raises(InputError, match="loads 1 to 3"):
        store.store_records(site.spark, site.store.folder, as_of_load=4)

    monkeypatch.setattr(runner, "LOADS_PER_DAY", 1)
    jobs = {
        streams.stream_closed_hours: ["customers_out", "n_late"],
        streams.stream_utility_status: ["n_records", "customers_out"],
        streams.stream_outage_lifecycles: ["peak_customers"],
    }
    runs = (
        partial(job, site.spark, str(site.folder), f"{site.folder}/{job.__name__}")
        for job in jobs
    )
    results = [
        collect_sorted_rows(table, *columns)
        for table, columns in zip(run_concurrently(site.spark, *runs), jobs.values())
    ]
    assert results == [[(40, 0)], [(2, 46)], [(40,)]]


def test_a_corrected_entry_revises_history_only_on_request_and_once_whenever_the_run_stops(
    site, monkeypatch
):
    def revise():
        return collect_sorted_rows(
            store.revise_and_relabel(
                site.spark, str(site.folder), f"{site.folder}/revised"
            )
        )

    site.collect(
        polls=[
            make_poll(
                1, "FEED", [{"County Name": "Brel", "Customers Out": 900, "really": 9}]
            )
        ]
    )
    first = ("01003", at(0), 1, 0, 900, 1, None, None, 1)
    assert revise() == [first]
    write_tables(
        site.folder,
        registry=[
            entry(7, "FEED", "countyjson", state_code="qa", customers_field="really")
        ],
    )
    assert collect_sorted_rows(site.collect(), "customers_out") == [(900,)]

    commit = files.commit

    def commit_but_for_the_labels(spark, folder, *note):
        (stop if folder.endswith("sizes") else commit)(spark, folder, *note)

    failures = [(files, "commit", stop), (files, "commit", commit_but_for_the_labels)]
    for failure in [*failures, (PartitionedTable, "replace", stop)]:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(*failure)
            revise()
    assert revise() == revise() == [first, ("01003", at(0), 1, 1, 9, 0, 900, 1, 2)]
    assert collect_sorted_rows(
        site.spark.read.parquet(f"{site.folder}/revised/labels_by_date"),
        "customers_out",
    ) == [(9,)]
    changes = store.store_changes(
        site.spark, f"{site.folder}/revised/snapshots", after_load=1
    )
    assert collect_sorted_rows(changes, "customers_out", "copies") == [
        (9, 1),
        (900, -1),
    ]


def test_continuous_collection_takes_in_a_late_tile(site):
    streams.stream_collect(
        site.spark,
        append_landing_files(site.folder, polls=[make_poll(1, "TILED", METADATA)]),
        site.store.folder,
    )
    stored = streams.stream_collect(
        site.spark,
        append_landing_files(site.folder, tile_payloads=[tile(1, 1, 5)]),
        site.store.folder,
    )
    assert collect_sorted_rows(stored, "customers_out") == [(5,)]


def test_a_label_loop_that_starts_before_the_collector_follows_its_store(
    site, monkeypatch
):
    run = runner.run
    waits = iter(
        [lambda: None, lambda: site.collect(polls=[make_poll(1, "FEED", feed(Brel=3))])]
    )
    Path(site.store.folder).mkdir()
    monkeypatch.setattr(arrivals, "sleep", lambda seconds: next(waits)())
    monkeypatch.setattr(
        runner,
        "run",
        lambda feeds, folder, handle, every_minutes: run(feeds, folder, handle),
    )
    table = streams.stream_county_hour(
        site.spark, str(site.folder), f"{site.folder}/streamed", loop=True
    )
    assert collect_sorted_rows(table) == [("01003", at(0), 3, 0)]


def test_a_replay_reads_each_poll_with_the_entry_of_its_time_and_follows_a_late_edit(
    site,
):
    def counting(edit_id: int, hours: float, field: str) -> dict:
        config = {"state_code": "QA", "customers_field": field}
        return edit(
            edit_id,
            at(hours),
            "FEED",
            platform=" CountyJSON",
            enabled=True,
            config=config,
        )

    def replay(**landing: list) -> list[tuple]:
        paths = (
            f"{site.folder}/{name}.parquet" for name in ("registry", "registry_edits")
        )
        return collect_sorted_rows(
            store.replay_collection(
                site.spark,
                append_landing_files(site.folder, **landing),
                *paths,
                site.store.folder,
            )
        )

    body = [{"County Name": "Brel", "Customers Out": 1, "a": 20, "b": 300}]
    polls = [
        *(make_poll(hour, "FEED", body, hours=hour) for hour in range(4)),
        make_poll(9, "feed", body),
    ]
    edits = [
        counting(5, 1, "a"),
        counting(4, 1, "b"),
        counting(5, 1, "a"),
        edit(2, at(2, seconds=1), "FEED"),
    ]
    expected = [
        (0, "FEED", "registry", 3, "ok", None, 1, 1),
        (1, "FEED", "edit", 5, "ok", None, 1, 20),
        (2, "FEED", "edit", 5, "ok", None, 1, 20),
        (3, "FEED", "edit", 2, "skipped", "disabled", 0, 0),
        (9, "feed", None, None, "skipped", "unregistered", 0, 0),
    ]
    assert (
        replay(polls=polls, registry_edits=edits) == replay() == expected
        and site.store.last_load() == 1
    )
    expected[2] = (2, "FEED", "edit", 1, "ok", None, 1, 300)
    assert replay(registry_edits=[counting(1, 1.5, "b")]) == expected and site.feed(
        2
    ) == [(20, -1), (300, 1)]


def test_a_missing_store_is_reported(site):
    with pytest.raises(InputError, match="No snapshot store"):
        store.compact_store(site.spark, site.store.folder)


def test_a_load_of_many_dates_is_committed_by_one_file_and_found_by_each_date(site):
    days = [at(days=day).date() for day in range(200)]
    site.store.commit(1, days[:150], [])
    site.store.commit(2, days[100:199], [])
    assert [
        sorted(site.store.layout([days[day]]).loose) for day in (0, 120, 198, 199)
    ] == [[1], [1, 2], [2], []]
    assert sum(path.is_file() for path in Path(site.store.folder).rglob("[!.]*")) == 2


def test_a_revision_of_unplaced_records_leaves_the_labels_of_their_date_alone(site):
    def page(response_id: int, *longitudes: float) -> tuple:
        listed = [
            {"attributes": {"CustomersAffected": 5}, "geometry": {"x": x, "y": 0.5}}
            for x in longitudes
        ]
        return response_id, 1, 0, 200, serialize_payload({"features": listed})

    write_tables(site.folder, registry=[entry(1, "L", "arcgis")])
    site.collect(polls=[make_poll(1, "L")], feature_pages=[page(1, 0.5, 9.0)])
    site.refresh()
    before = sorted((site.folder / "refreshed/labels_by_date").rglob("*"))
    site.collect(feature_pages=[page(2, 0.5)])
    assert collect_sorted_rows(site.refresh()) == [("01001", at(0), 5, 0)]
    assert sorted((site.folder / "refreshed/labels_by_date").rglob("*")) == before
    assert site.spark.read.parquet(f"{site.folder}/refreshed/unplaced").isEmpty()


def test_a_revision_counts_the_responses_once_also_of_repeated_polls_and_beside_polls_without_an_id(
    site,
):
    twice = make_poll(1, "TILED", METADATA)
    without_id = make_poll(None, "TILED", METADATA)
    site.collect(
        polls=[twice, twice, without_id, make_poll(2, "TILED", METADATA)],
        tile_payloads=[tile(1, 1, 5)],
    )
    late = [tile(2, 1, 6), tile(2, 1, 6), tile(3, None, 7)]
    landing = Tables(
        site.spark,
        append_landing_files(
            site.folder, polls=[make_poll(3, "FEED", feed(Brel=8))], tile_payloads=late
        ),
    )
    counts = Intake(
        landing.polls(), {"tile_payloads": landing.tile_payloads()}, site.store
    ).response_counts()
    assert collect_sorted_rows(counts) == [(1, 3), (3, 0)]
    assert counts.inputFiles() == []


def test_a_load_resolves_its_county_names_once_for_the_records_and_the_report(
    site, monkeypatch
):
    resolve, calls = county_names.resolve, []

    def noting_the_call(*arguments):
        calls.append(arguments)
        return resolve(*arguments)

    monkeypatch.setattr(county_names, "resolve", noting_the_call)
    records = site.collect(
        polls=[
            make_poll(1, "FEED", feed(Brel=4, Nowhere=5)),
            make_poll(2, "FEED"),
            make_poll(3, "FEED", feed()),
        ]
    )
    assert collect_sorted_rows(records, "raw_id", "customers_out") == [("Brel", 4)]
    assert collect_sorted_rows(
        site.store.read("unresolved"), "poll_id", "customers_lost", "county_texts"
    ) == [(1, 5, "Nowhere")]
    assert len(calls) == 1
