"""Test collection on handwritten responses: platform parsing rules, the snapshot store, and restarts."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from darkhour.operators.platforms import (
    PLATFORMS,
    Platform,
    base,
    feature_layer,
    tiled_map,
)
from darkhour.plans import cadence, collection, labels, payloads, workflows
from darkhour.sources.registry_files import read_registry
from darkhour.sources.scratch import shared_folder
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.sources.tables import Tables
from tests.builders import (
    TWO_COUNTIES,
    serialize_payload,
    at,
    box,
    edit,
    encode_line,
    entry,
    append_landing_files,
    make_poll,
    collect_sorted_rows,
    write_tables,
)

METADATA = {"data": {"directory": "d/7"}}
REGISTRY = [
    entry(
        1,
        "TILED",
        "kubra",
        max_zoom=2,
        root_quadkeys=["0"],
        tile_url_template="t/{data_dir}/{quadkey}",
    ),
    entry(
        2,
        "LAYER",
        "arcgis",
        customers_field="oms.out",
        row_filter="S = 'x AND y' and K>=2",
    ),
    entry(3, "FEED", "countyjson", state_code="qa"),
]


def outage(outage_id: str, customers: object, **details: object) -> dict:
    point = encode_line([(0.5, 0.5)])
    return {
        "id": outage_id,
        "desc": {"cust_a": {"val": customers}, **details},
        "geom": {"p": [point]},
    }


def feature(
    customers: object, geometry: dict | None = None, **attributes: object
) -> dict:
    return {
        "attributes": {"oms.out": customers, **attributes},
        "geometry": geometry or {"x": 1.5, "y": 0.5},
    }


def feed(**customers_by_county: object) -> dict:
    return {
        "outages": [
            {"County Name": name, "Customers Out": count}
            for name, count in customers_by_county.items()
        ]
    }


def responses(*rows: tuple) -> list[tuple]:
    """Add sequential response IDs to (poll_id, tile or offset, status, body) rows and serialize each body."""
    return [
        (response_id, *row[:3], serialize_payload(row[3]))
        for response_id, row in enumerate(rows)
    ]


@pytest.fixture
def landing(spark, tmp_path):
    """Write one successful poll per platform, then a pass in which every poll fails or is skipped."""
    polls = [
        make_poll(1, "TILED", METADATA),
        make_poll(2, "LAYER"),
        make_poll(3, "FEED", feed(Brel="1,204", Nowhere=5, StDova=0)),
    ]
    polls += [
        make_poll(4, "LAYER", hours=1),
        make_poll(5, "FEED", "<html>", hours=1),
        make_poll(6, "STRANGER", hours=1),
    ]
    tiles = responses(
        (1, "0", 503, None),
        (
            1,
            "0",
            200,
            {"file_data": [outage("top", 90, cluster=True), outage("near", 3)]},
        ),
        (1, "00", 200, [outage("deep", 60, n_out=None), outage("unreadable", "1,2")]),
        (1, "01", 404, None),
        (1, "02", 200, '{"file_data": ['),
        (1, "000", 200, [outage("too deep", 7)]),
        (1, "1", 200, [outage("not under a root", 8)]),
    )
    pages = responses(
        (
            2,
            0,
            200,
            {
                "features": [feature(0, OBJECTID=1, S="x AND y", K=2)],
                "exceededTransferLimit": True,
            },
        ),
        (
            2,
            2000,
            200,
            {"features": [feature("-2.9", S="x AND y", K="2"), feature(None)]},
        ),
        (2, 4000, 200, {"features": [feature(99)]}),
        (4, 0, 200, {"features": [feature(5)], "exceededTransferLimit": True}),
        (4, 2000, 500, "overloaded"),
    )
    write_tables(tmp_path / "landing", registry=REGISTRY, counties=TWO_COUNTIES)
    return append_landing_files(
        tmp_path / "landing", polls=polls, tile_payloads=tiles, feature_pages=pages
    )


EXPECTED_RECORDS = [
    ("FEED", "Brel", 1204),
    ("LAYER", "", -2),
    ("LAYER", "1", 0),
    ("TILED", "deep", 60),
    ("TILED", "near", 3),
]


def summarize_records(records_df) -> list[tuple]:
    return collect_sorted_rows(records_df, "utility_id", "raw_id", "customers_out")


def test_collect_stores_records_passes_failures_and_unresolved_names(
    spark, landing, tmp_path
):
    assert (
        summarize_records(collection.collect(spark, landing, str(tmp_path / "store")))
        == EXPECTED_RECORDS
    )
    store = SnapshotStore(spark, str(tmp_path / "store"))
    assert collect_sorted_rows(store.read("passes")) == [
        (1, at(0), 3, 0, 0, 5, 1265),
        (1, at(1), 0, 2, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        store.read("polls").where("outcome != 'ok'"),
        "poll_id",
        "reason",
        "raw_response",
    ) == [
        (4, "bad_page", "overloaded"),
        (5, "bad_response", "<html>"),
        (6, "unregistered", None),
    ]
    assert collect_sorted_rows(store.read("unresolved")) == [
        (3, "FEED", 1, 5, "Nowhere")
    ]


def test_collect_tolerates_count_overflow_and_cleans_up_scratch_tables(
    spark, landing, tmp_path
):
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.glob("darkhour/*"))
    append_landing_files(
        tmp_path / "landing",
        polls=[
            make_poll(
                7, "FEED", feed(Brel="9e18", StDova="9e18", No="9e18", Nor="9e18")
            )
        ],
    )
    assert (
        collection.collect(spark, landing, str(tmp_path / "store")).count()
        == len(EXPECTED_RECORDS) + 2
    )
    assert set(scratch_dir.glob("darkhour/*")) == paths_before


def test_snapshot_jobs_can_read_from_store(spark, landing, tmp_path):
    store_dir = str(tmp_path / "store")
    counties_path = f"{landing}/counties.parquet"
    collection.collect(spark, landing, store_dir)
    assert collect_sorted_rows(
        cadence.audit_folder(spark, store_dir), "n_passes", "n_gaps"
    ) == [(2, 0)]
    assert (
        labels.build_labels(
            spark, store_dir, counties_path, str(tmp_path), start="2024-08-30"
        ).count()
        == 2
    )
    assert (
        labels.refresh_labels(
            spark, store_dir, counties_path, str(tmp_path / "live")
        ).count()
        == 2
    )
    merged_files = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "live/merged_files")), "file_name"
    )
    assert merged_files == [("snapshot_20240830T000000Z.parquet",)]


def test_interrupted_run_resumes_and_loads_late_polls_incrementally(
    spark, landing, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "output")
    store = SnapshotStore(spark, f"{output_dir}/snapshots")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotStore, "commit", lambda *_: 1 / 0)
        workflows.collect_and_label(spark, landing, output_dir)
    assert store.read("records").isEmpty()

    for _ in range(2):
        labels_df = workflows.collect_and_label(spark, landing, output_dir)
        assert collect_sorted_rows(labels_df) == [
            ("01001", at(0), 60, 0),
            ("01003", at(0), 1204, 1),
        ]
        assert store.last_load() == 1

    append_landing_files(
        tmp_path / "landing", polls=[make_poll(7, "FEED", feed(Brel=9))]
    )
    assert summarize_records(collection.collect(spark, landing, store.folder)) == [
        ("FEED", "Brel", 9),
        *EXPECTED_RECORDS,
    ]
    assert collect_sorted_rows(
        store.read("passes"), "pass_at", "n_ok", "n_records"
    ) == [(at(0), 4, 6), (at(1), 0, 0)]


def test_tile_descent_stops_at_max_zoom_and_builds_tile_urls(spark, landing):
    assert collect_sorted_rows(
        payloads.tile_descent(spark, landing),
        "quadkey",
        "tile_state",
        "expanded",
        "tile_url",
    ) == [
        ("0", "read", True, "t/d/7/0"),
        ("00", "read", False, "t/d/7/00"),
        ("01", "empty", False, "t/d/7/01"),
        ("02", "bad", False, "t/d/7/02"),
        ("03", "missing", False, "t/d/7/03"),
    ]


def test_feature_page_chain_reports_gaps_extra_pages_and_bad_pages(spark, landing):
    expected = [(2, 2, 3, None, 1999, 1, False), (4, 1, 1, 2000, 1999, 0, False)]
    assert collect_sorted_rows(payloads.feature_page_chain(spark, landing)) == expected


def test_filters_respect_quotes_and_json_types(spark, landing):
    audit_df = payloads.feature_filter_audit(spark, landing)
    assert collect_sorted_rows(audit_df, "supported", "n_records", "n_matching") == [
        (True, 2, 1)
    ]


def test_polygon_placement_uses_first_largest_ring_unless_any_is_malformed(
    spark, tmp_path
):
    west = box(0.25, 0.25, 0.75, 0.75)
    east = box(1.25, 0.25, 1.75, 0.75)
    geometries = [
        [east[::-1], west],
        [west, [[0, "1"]]],
        [west, [[0, 1, 2]]],
        [west, 5],
        [[], west],
    ]
    pages = responses(
        (
            1,
            0,
            200,
            {"features": [feature(1, {"rings": rings}) for rings in geometries]},
        )
    )
    data_dir = write_tables(
        tmp_path,
        registry=REGISTRY,
        counties=TWO_COUNTIES,
        polls=[make_poll(1, "LAYER")],
        feature_pages=pages,
    )
    assert collect_sorted_rows(
        payloads.polygon_feature_placement(spark, data_dir),
        "feature_no",
        "longitude",
        "fips",
    ) == [
        (1, 1.5, "01003"),
        (2, None, None),
        (3, None, None),
        (4, None, None),
        (5, 0.5, "01001"),
    ]


class TotalOnlyPlatform(Platform):
    """A test platform whose response body is a single customer count."""

    name = "plain"

    def verdicts(self):
        return self.polls.withColumn(
            "reason", expr("IF(try_cast(payload AS INT) IS NULL, 'no_number', NULL)")
        )

    def entries(self):
        null_columns = [
            "DOUBLE(NULL) AS latitude",
            "DOUBLE(NULL) AS longitude",
            "STRING(NULL) AS area_name",
        ]
        return self.polls.selectExpr(
            "*",
            "try_cast(payload AS BIGINT) AS customers_out",
            "'all' AS raw_id",
            *null_columns,
        )


def test_custom_platform_does_not_affect_existing_platforms(spark, landing, tmp_path):
    write_tables(tmp_path / "landing", registry=[*REGISTRY, entry(4, "SMALL", "Plain")])
    tables = Tables(
        spark,
        append_landing_files(tmp_path / "landing", polls=[make_poll(7, "SMALL", "42")]),
    )
    store = SnapshotStore(spark, str(tmp_path / "store"))
    platforms = [*PLATFORMS, TotalOnlyPlatform]
    collection.collect_polls(
        tables.polls(), tables, tables.registry(), tables.counties(), store, platforms
    )
    assert summarize_records(store.read("records")) == sorted(
        [*EXPECTED_RECORDS, ("SMALL", "all", 42)]
    )


def test_candidate_registry_entry_can_be_previewed_before_enabling(
    spark, landing, tmp_path
):
    candidate_path = tmp_path / "candidate.json"
    candidate_path.write_text(
        json.dumps(
            [
                {
                    "utility_id": "TILED",
                    "platform": "kubra",
                    "config": {"root_quadkeys": ["1"]},
                }
            ]
        )
    )
    assert summarize_records(
        collection.preview_entries(spark, landing, str(candidate_path))
    ) == [("TILED", "not under a root", 8)]


def test_infers_field_names_from_latest_schema_with_records(spark, tmp_path):
    zones = [
        {"z": "Brel", "n": "12", "all": "50,000"},
        {"z": "St Dova", "n": 0, "all": 8000},
    ]
    page = {
        "features": [
            feature(n, OBJECTID=object_id, TICKET=f"T{object_id}", CREWS=2)
            for object_id, n in enumerate([5, 5, 9], 1)
        ]
    }
    polls = [
        make_poll(1, "FEED", feed(Brel=3)),
        make_poll(2, "FEED", {"meta": [1], "zones": zones}, hours=1),
        make_poll(3, "NEW"),
    ]
    polls += [
        make_poll(4, "FEED", {"errors": [{"code": 503, "message": "busy"}]}, hours=2)
    ]
    data_dir = write_tables(
        tmp_path,
        registry=REGISTRY,
        counties=TWO_COUNTIES,
        polls=polls,
        feature_pages=responses((3, 0, 200, page)),
    )
    assert collect_sorted_rows(
        payloads.feed_config_inference(spark, data_dir),
        "utility_id",
        "setting",
        "proposed",
        "verdict",
    ) == [
        ("FEED", "county_field", "z", "changed"),
        ("FEED", "customers_field", "n", "changed"),
        ("FEED", "records_key", "zones", "changed"),
        ("FEED", "served_field", "all", "new"),
        ("NEW", "customers_field", "oms.out", "new"),
        ("NEW", "id_field", "TICKET", "new"),
    ]


def test_scans_and_parses_only_responses_for_polls_in_current_load(
    spark, tmp_path, monkeypatch
):
    poll_ids = range(1, 400)
    tiles = responses(*((poll_id, "0", 200, [outage("A", 1)]) for poll_id in poll_ids))
    pages = responses(
        *((poll_id, 0, 200, {"features": [feature(1)]}) for poll_id in poll_ids)
    )
    polls = [
        make_poll(1, "TILED", METADATA),
        make_poll(2, "LAYER"),
        make_poll(3, "STRANGER"),
        make_poll(399, "TILED", METADATA),
    ]
    write_tables(tmp_path, registry=REGISTRY, counties=TWO_COUNTIES)
    append_landing_files(
        tmp_path, polls=polls, tile_payloads=tiles, feature_pages=pages
    )
    parsed = {}
    scanned = set()
    read_responses = collection.Intake.responses

    def scan_spy(*args):
        scanned.update(collect_sorted_rows(read_responses(*args), "poll_id"))
        return read_responses(*args)

    def parse_spy(df):
        parsed.setdefault("quadkey" in df.columns, []).extend(
            collect_sorted_rows(df, "poll_id")
        )
        return base.with_body(df)

    monkeypatch.setattr(collection.Intake, "responses", scan_spy)
    for module in (tiled_map, feature_layer):
        monkeypatch.setattr(
            module,
            "with_body",
            lambda df: (parse_spy if "response_id" in df.columns else base.with_body)(
                df
            ),
        )
    assert (
        collection.collect(spark, str(tmp_path), str(tmp_path / "store")).count() == 3
    )
    assert scanned == {(1,), (2,), (3,), (399,)} and parsed == {
        True: [(1,), (399,)],
        False: [(2,)],
    }


def test_county_feed_only_load_does_not_read_polls_from_other_dates(spark, tmp_path):
    def run_collection(*polls):
        data_dir = write_tables(
            tmp_path, registry=REGISTRY, counties=TWO_COUNTIES, polls=polls
        )
        return collect_sorted_rows(
            collection.collect(spark, data_dir, str(tmp_path / "store")),
            "customers_out",
        )

    assert run_collection(make_poll(1, "FEED", feed(Brel=1))) == [(1,)]
    # Corrupt the first day's poll files so that any attempt to read them fails.
    for path in (tmp_path / "store/polls/load=1").glob("*.parquet"):
        path.write_text("corrupted")
    assert run_collection(make_poll(2, "FEED", feed(Brel=2), hours=24)) == [(1,), (2,)]


def test_failed_poll_is_reprocessed_when_missing_page_arrives(spark, landing, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    collection.collect(spark, landing, store.folder)
    append_landing_files(
        tmp_path / "landing",
        feature_pages=[
            (99, 4, 2000, 200, serialize_payload({"features": [feature(6)]}))
        ],
    )
    for _ in range(2):
        stored_df = collection.collect(spark, landing, store.folder)
        assert (
            summarize_records(stored_df)
            == sorted([*EXPECTED_RECORDS, ("LAYER", "", 5), ("LAYER", "", 6)])
            and store.last_load() == 2
        )
    assert collect_sorted_rows(store.read("polls").where("poll_id = 4"), "outcome") == [
        ("ok",)
    ]
    assert collect_sorted_rows(store.read("passes"))[1] == (1, at(1), 1, 1, 1, 2, 11)


def test_register_and_collect_detects_dropped_entry_by_comparing_full_runs(
    spark, landing, tmp_path, monkeypatch
):
    write_tables(
        tmp_path / "landing", registry_edits=[edit(1, at(0), "TILED", enabled=False)]
    )

    def read_registry_without_feed(*args):
        return read_registry(*args).where("utility_id != 'FEED'")

    monkeypatch.setattr(collection, "read_registry", read_registry_without_feed)
    assert collect_sorted_rows(workflows.register_and_collect(spark, landing)) == [
        ("FEED", False, 1, 1204, 0, 0),
        ("LAYER", False, 2, -2, 2, -2),
        ("STRANGER", False, 0, 0, 0, 0),
        ("TILED", True, 2, 63, 0, 0),
    ]
