"""Tests for each query against its documented schema and reference SQL, on sample data and edge-case tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from darkhour.cli import discover_commands
from darkhour.plans import sql
from tests.awkward_tables import EdgeCaseTables

CATALOGUE = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
COLUMNS = dict(
    re.findall(r"^### (\w+)\n.*?^Columns: `(.*?)`", CATALOGUE, re.MULTILINE | re.DOTALL)
)
FUNCTIONS = {function.__name__: function for function in discover_commands().values()}


@pytest.fixture(scope="module")
def data_dirs(spark, data_root, tmp_path_factory):
    edge_case_dir = EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward"))
    return {"sample": str(data_root / "sf0.001"), "awkward": edge_case_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected queries concurrently, since each is too small to keep the machine busy."""

    def run_query(name, data):
        result_df = FUNCTIONS[name](spark, data_dirs[data])
        return (
            ", ".join(
                f"{column} {dtype.upper()}" for column, dtype in result_df.dtypes
            ),
            result_df.toArrow(),
        )

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_cases = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_with_a_sql_statement_is_documented():
    assert set(FUNCTIONS) & sql.names() <= set(COLUMNS)
