"""Tests for source filters: parity with DuckDB, JSON type handling and rejection of invalid filters."""

import json
import random
from itertools import product

import duckdb
from pyspark.sql.functions import col, parse_json

from darkhour.functions.payloads import as_map
from darkhour.operators import source_filters
from darkhour.plans.payloads import source_filter_verdicts
from tests.builders import (
    make_arrow_table,
    entry,
    make_df,
    make_poll,
    collect_sorted_rows,
    write_tables,
)
from tests.test_collection import responses


def verdicts(spark, cases: list[tuple[str, dict]]) -> list[str]:
    rows = [
        (case_id, text, json.dumps(attributes))
        for case_id, (text, attributes) in enumerate(cases)
    ]
    features_df = make_df(spark, "id INT, text STRING, json STRING", rows)
    features_df = features_df.withColumn("attributes", as_map(parse_json("json")))
    return [
        result
        for _, result in collect_sorted_rows(
            source_filters.with_filter_result(features_df, col("text"), "is"),
            "id",
            "is",
        )
    ]


def test_random_filters_follow_sql_precedence_and_three_valued_logic(
    spark, monkeypatch
):
    monkeypatch.setattr(source_filters, "SHAPES_PER_SCAN", 25)
    rng = random.Random(0)
    predicates = [
        "K<2",
        "K >= +1.5",
        "2 <> K",
        "K not in (1,M)",
        "K IN (-1, 2.)",
        "K BETWEEN .5 AND M",
        "K=M",
        "1=1",
    ]
    predicates += [
        "M NOT between 2 and 3",
        "S LIKE 'a%'",
        "S not like '_'",
        "S>'a'",
        "S IS NULL",
        "(M) is not null",
    ]

    def make_random_filter(depth: int) -> str:
        if not depth:
            return rng.choice(predicates)
        template = rng.choice(
            ["{} AND {}", "{} or {}", "NOT {}", "({})", "not({} OR {})"]
        )
        return template.format(
            make_random_filter(depth - 1), make_random_filter(rng.randrange(depth))
        )

    filters = [make_random_filter(rng.randrange(4)) for _ in range(60)]
    features = make_arrow_table(
        "K INT, M INT, S STRING",
        list(product([1, 2, None], [1, 3, None], ["a", "ab", "B", None])),
    )
    reference = duckdb.from_arrow(features).select(
        ", ".join(f"({text}) AS f{n}" for n, text in enumerate(filters))
    )
    expected = [
        {True: "true", False: "false", None: "unknown"}[value]
        for row in reference.fetchall()
        for value in row
    ]
    assert (
        verdicts(
            spark, [(text, row) for row in features.to_pylist() for text in filters]
        )
        == expected
    )


def test_json_types_quotes_and_patterns(spark):
    attributes = {
        "N": 2,
        "T": "2",
        "B": True,
        "O": {},
        "Z": None,
        "Q": "it's OR (",
        "P": "a\\b!\n😀",
        "Größe": 1e2,
    }
    attributes |= {"ID": 2**53 + 1, "NOTE": "x "}
    cases = {
        "true": [
            "Q = 'it''s OR ('",
            "B IS NOT NULL",
            "O IS NOT NULL",
            "Z IS NULL",
            "n IS NULL",
            "N IN ('x', 2.0)",
        ],
        "false": [
            f"ID = {2**53}",
            "NOTE = 'x'",
            "P LIKE 'A%'",
            "T LIKE '.'",
            "N BETWEEN 3 AND 'x'",
            "'😀' < '～'",
        ],
        "unknown": [
            "N = '2'",
            "T = 2",
            "B = 1",
            "B = 'true'",
            "B = B",
            "N LIKE '2'",
            "T LIKE 2",
            "N NOT IN (1, 'x')",
        ],
    }
    cases["true"] += [
        "P LIKE 'a\\_!__'",
        "P LIKE '%😀'",
        "Größe=100",
        "\n((N)) IN ((1), 2)\t",
        "NOT NOT N=2",
    ]
    # The first two are simulated SQL injection attempts.
    cases["rejected"] = [
        *(
            "1=1; DROP TABLE x",
            "raise_error('run') IS NULL",
            "",
            " ",
            None,
            "N",
            "N = 2 -- x",
            "N != 1",
            "N == 2",
        ),
        *(
            "N = NULL",
            "B = TRUE",
            "N + 1 = 3",
            "N = 1e0",
            "(N = 2",
            "N=2) OR (N=2",
            "N IN ()",
            "N = 2 AND",
            "T = '2",
        ),
        *(
            'T = "2"',
            "N = 2 N = 2",
            "1 < N < 3",
            "T LIKE 'x' ESCAPE '!'",
            "N IN 2",
            "a.b = 1",
            "abs(N) = 2",
        ),
        *("N NOT = 2", "(" * 5000 + "N = 2" + ")" * 5000),
    ]
    expected = {text: result for result, texts in cases.items() for text in texts}
    assert (
        dict(zip(expected, verdicts(spark, [(text, attributes) for text in expected])))
        == expected
    )


def test_matching_records_are_written_and_rejected_filters_are_reported(
    spark, tmp_path
):
    filters = {"ALL": None, "SOME": "K = 1 OR K > 5", "BROKEN": "K ="}
    page = {
        "features": [
            {"attributes": {"CustomersAffected": n, "K": k}}
            for n, k in enumerate([1, 2, None])
        ]
    }
    data_dir = write_tables(
        tmp_path,
        registry=[
            entry(n, name, "arcgis", row_filter=filters[name])
            for n, name in enumerate(filters)
        ],
        polls=[make_poll(n, name) for n, name in enumerate(filters)],
        feature_pages=responses(*((n, 0, 200, page) for n in range(3))),
    )
    results = collect_sorted_rows(
        source_filter_verdicts(
            spark, data_dir, trial_filter="K IS NULL", output=data_dir
        )
    )
    assert [row[5] for row in results] == [
        *["true"] * 4,
        "false",
        "unknown",
        *["rejected"] * 3,
    ]
    assert [row[6] for row in results] == ["false", "false", "true"] * 3
    matched_rows = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/records"), "utility_id", "customers_out"
    )
    assert matched_rows == [("ALL", 0), ("ALL", 1), ("ALL", 2), ("SOME", 0)]
    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/rejected_filters")) == [
        ("BROKEN", "K =")
    ]
