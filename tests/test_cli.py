"""Test the command-line interface."""

from types import SimpleNamespace

import pytest

from darkhour import cli
from tests.builders import TWO_COUNTIES, at, record, collect_sorted_rows, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(
        cli, "session_builder", lambda name: SimpleNamespace(getOrCreate=lambda: spark)
    )


def test_passes_typed_options_to_job(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, outage_records=[record(at(0), 7)], counties=TWO_COUNTIES
    )
    paths = [
        f"{data_dir}/outage_records.parquet",
        f"{data_dir}/counties.parquet",
        f"{data_dir}/labels",
    ]
    cli.main(["build-labels", *paths, "--threshold", "5", "--save", f"{data_dir}/copy"])
    assert "01001" in capsys.readouterr().out
    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/copy")) == [
        ("01001", at(0), 7, 1)
    ]


def test_missing_input_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="No snapshot folder found"):
        cli.main(["audit-folder", str(tmp_path / "absent")])


def test_help_lists_jobs_queries_and_streams():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text
        for name in ("collect-and-label", "crosscheck-by-county", "stream-collect")
    )
