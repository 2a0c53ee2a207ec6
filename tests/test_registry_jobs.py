"""Tests for the jobs that read and write the JSON registry and the CSV roster and worklist."""

import csv
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from darkhour.errors import InputError
from darkhour.operators.registry import ENTRY_COLUMNS
from darkhour.plans import registry, triage
from darkhour.sources.registry_files import RegistryStore, read_registry
from tests.builders import at, edit, entry, collect_sorted_rows, write_tables

NAMES = ['Alt, "Old" & Sons', " two\r\nlines ", "Élan\\", "", None]


def read_csv_rows(folder) -> list[dict]:
    rows = []
    for part_file in sorted(folder.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    unedited_entry = entry(2, "B", root_quadkeys=["0", None]) | {"remark": "kept"}
    entries = [entry(1, "A"), unedited_entry, entry(3, "A"), entry(4, None)]
    edits = [
        edit(1, at(2), "A", utility_name="latest", enabled=True),
        edit(2, at(1), "A"),
        edit(3, at(0), "C"),
    ]
    return write_tables(
        tmp_path / "data",
        registry=[
            row | {"outage_map_url": f"https://{row['entry_id']}.example"}
            for row in entries
        ],
        registry_edits=edits,
        roster=[
            (line, f"R{line}", name, None, "QA, QB", 9 - line, "kubra", "")
            for line, name in enumerate(NAMES)
        ],
        map_pages=[
            (1, "https://1.example", at(), 200, None, "StormCenter"),
            (2, "https://2.example", at(), 404),
        ],
    )


def test_upsert_preserves_all_fields_and_is_idempotent(spark, data_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    registry.import_registry(spark, f"{data_dir}/registry.parquet", store_dir)
    first_df = registry.upsert_entries(
        spark, store_dir, f"{data_dir}/registry_edits.parquet"
    )
    assert collect_sorted_rows(
        first_df,
        "entry_id",
        "utility_id",
        "utility_name",
        "remark",
        "config.root_quadkeys",
    ) == [
        (1, "B", None, "kept", ["0", None]),
        (2, None, None, None, None),
        (3, "C", None, None, None),
        (4, "A", "latest", None, None),
    ]
    rerun_df = registry.upsert_entries(
        spark, store_dir, f"{data_dir}/registry_edits.parquet"
    )
    assert collect_sorted_rows(
        rerun_df, "entry_id", *ENTRY_COLUMNS
    ) == collect_sorted_rows(first_df, "entry_id", *ENTRY_COLUMNS)


def test_entries_can_be_submitted_as_a_json_list(spark, data_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    edits_path = tmp_path / "candidate.json"
    registry.import_registry(spark, f"{data_dir}/registry.parquet", store_dir)
    edits_path.write_text(
        json.dumps(
            [{"utility_id": "A", "remark": remark} for remark in ("first try", "good")]
        )
    )
    registry_df = registry.upsert_entries(spark, store_dir, str(edits_path))
    assert collect_sorted_rows(registry_df, "entry_id", "utility_id", "remark") == [
        (1, "B", "kept"),
        (2, None, None),
        (3, "A", "good"),
    ]

    edits_path.write_text(json.dumps([{"remark": "nameless"}]))
    with pytest.raises(InputError, match="no utility_id"):
        registry.upsert_entries(spark, store_dir, str(edits_path))


def test_failed_write_preserves_existing_registry(spark, data_dir, tmp_path):
    store = RegistryStore(spark, str(tmp_path / "store"))
    original_df = registry.import_registry(
        spark, f"{data_dir}/registry.parquet", store.folder
    )
    with pytest.raises(PySparkException, match="stopped"):
        store.write(
            original_df.withColumn(
                "remark", expr("IF(entry_id = 3, raise_error('stopped'), 'new')")
            )
        )
    assert collect_sorted_rows(store.read(), "entry_id", "remark") == [
        (1, None),
        (2, "kept"),
        (3, None),
        (4, None),
    ]
    assert store.write(original_df.limit(1)).count() == 1


def test_json_registry_is_read_in_order_and_accepts_field_aliases(spark, tmp_path):
    path = tmp_path / "sources.json"
    first = {
        "utility_id": "A",
        "enabled": 1,
        "_priority_rank": 7,
        "config": {"state": "QA", "seed_quadkeys": ["02"]},
    }
    second = {"utility_id": "A", "states": ["QB"], "config": {"state_code": "QB"}}
    path.write_text(json.dumps([first, second], indent=2))
    columns = (
        "entry_id",
        "enabled",
        "priority_rank",
        "states",
        "config.state_code",
        "config.root_quadkeys",
    )
    assert collect_sorted_rows(read_registry(spark, str(path)), *columns) == [
        (1, True, 7, None, "QA", ["02"]),
        (2, None, None, ["QB"], "QB", None),
    ]


def test_ranked_roster_is_standard_csv_and_stubs_are_disabled(
    spark, data_dir, tmp_path
):
    starter_df = registry.build_starter(
        spark, f"{data_dir}/roster.parquet", str(tmp_path / "starter")
    )
    assert [
        row["utility_name"]
        for row in read_csv_rows(tmp_path / "starter/ranked_roster.csv")
    ] == [*NAMES[:-1], ""]
    assert collect_sorted_rows(
        starter_df,
        "priority_rank",
        "utility_name",
        "states",
        "enabled",
        "config.root_quadkeys",
    ) == [(rank, name, ["QA", " QB"], False, []) for rank, name in enumerate(NAMES, 1)]


def test_roster_can_be_read_from_external_csv(spark, tmp_path):
    header = "rank,utility_id,utility_name,parent,states,customers_k,platform_guess,outage_map_url"
    (tmp_path / "list.csv").write_text(
        f'{header}\r\n1,A,"Alt, Inc.",,"QA,QB",5,kubra,u\r\n2,B,Brel,,QA,8,arcgis,v\r\n'
    )
    starter_df = registry.build_starter(
        spark, str(tmp_path / "list.csv"), str(tmp_path / "starter")
    )
    assert collect_sorted_rows(
        starter_df, "priority_rank", "utility_name", "outage_map_url"
    ) == [
        (1, "Brel", "v"),
        (2, "Alt, Inc.", "u"),
    ]


def test_zero_limit_returns_all_entries(spark, data_dir):
    assert collect_sorted_rows(
        registry.registry_priority_top(spark, data_dir, limit=2), "work_order"
    ) == [(1,), (2,)]
    assert registry.registry_priority_top(spark, data_dir, limit=0).count() == 4


def test_worklist_is_written_in_work_order(spark, data_dir, tmp_path):
    probes_path = f"{data_dir}/map_pages.parquet"
    output = tmp_path / "worklist"
    triage.triage_urls(
        spark, f"{data_dir}/registry.parquet", probes_path, str(output), limit=3
    )
    rows = read_csv_rows(output / "worklist.csv")
    assert [(row["work_order"], row["http_status"], row["note"]) for row in rows] == [
        ("1", "200", "kubra detected - confirm endpoints in DevTools"),
        ("2", "404", "URL returned 404 - find current URL"),
        ("3", "ERR", "could not reach: unknown"),
    ]
    with pytest.raises(InputError, match="No registry"):
        triage.triage_urls(
            spark, str(tmp_path / "absent.json"), probes_path, str(output)
        )
