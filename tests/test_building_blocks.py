"""Test the generic operators against plain Python implementations on skewed data."""

import itertools
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from darkhour.operators.components import connected_components
from darkhour.operators.correlation import approximate_spearman, pearson, spearman
from darkhour.operators.ordering import with_position, with_running_totals
from darkhour.operators.runs import find_equal_value_runs, merge_spans
from tests.builders import at, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def skewed_key(rng: random.Random) -> str:
    return "hot" if rng.random() < 0.6 else f"key{rng.randrange(12)}"


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (None if position % 5 == 0 else skewed_key(rng), position, rng.randint(-5, 50))
        for position in range(2000)
    ]
    totals, expected = defaultdict(int), []
    for key, position, amount in rows:
        totals[key] += amount
        expected.append((position, totals[key]))
    df = make_df(
        spark, "key STRING, place INT, amount INT", rng.sample(rows, len(rows))
    )
    assert (
        collect_sorted_rows(
            with_running_totals(df, ["place"], {"sum": col("amount")}, ["key"]),
            "place",
            "sum",
        )
        == expected
    )


def test_with_position_supports_descending_order(spark):
    numbered_df = with_position(spark.range(1000), "position", [desc("id")])
    assert collect_sorted_rows(numbered_df) == [
        (value, 1000 - value) for value in range(1000)
    ]


def test_merge_spans_matches_sequential_merge(spark):
    rng = random.Random(2)
    starts = [(skewed_key(rng), rng.randrange(3000)) for _ in range(600)]
    spans = [
        (key, start, start + rng.choice([0, 0, 3, 40]), 1) for key, start in starts
    ]
    merged = []
    for key, first, last, n in sorted(spans):
        if merged and merged[-1][0] == key and first - merged[-1][2] <= 6:
            merged[-1][2:] = max(last, merged[-1][2]), merged[-1][3] + n
        else:
            merged.append([key, first, last, n])

    def to_timestamp_rows(rows: list) -> list[tuple]:
        return [(key, at(first), at(last), n) for key, first, last, n in rows]

    df = make_df(
        spark,
        "key STRING, first_at TIMESTAMP, last_at TIMESTAMP, n BIGINT",
        to_timestamp_rows(spans),
    )
    assert collect_sorted_rows(
        merge_spans(df, ["key"], 6 * 3600, n=F.sum)
    ) == to_timestamp_rows(merged)


@pytest.mark.parametrize("run_length", [1, 7, 900])
def test_equal_value_runs_span_partitions(spark, run_length):
    rng = random.Random(3)
    values = [rng.choice(["a", "b", None]) for _ in range(2000)]
    events = sorted(
        (skewed_key(rng), position, values[position // run_length])
        for position in range(2000)
    )
    last_position = {key: position for key, position, _ in events}
    expected = []
    for (key, value), run in itertools.groupby(
        events, lambda event: (event[0], event[2])
    ):
        positions = [event[1] for event in run]
        expected.append(
            (
                key,
                positions[0],
                positions[-1],
                value,
                len(positions),
                positions[-1] == last_position[key],
            )
        )
    runs_df = find_equal_value_runs(
        make_df(spark, "key STRING, place INT, value STRING", events),
        ["key"],
        "value",
        ["place"],
    )
    actual_df = runs_df.selectExpr(
        "key", "first.place AS a", "last.place AS b", "value", "n_events", "is_latest"
    )
    assert collect_sorted_rows(actual_df) == expected


def test_connected_components_handles_long_chains_stars_and_pairs(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(100_000), 3200)
    chain = nodes[:1500]
    spokes = nodes[1500:3000]
    pairs = list(zip(nodes[3000::2], nodes[3001::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((spokes[0], spoke) for spoke in spokes),
        *pairs,
        *pairs,
    ]
    components = defaultdict(set)
    for node, component_id in collect_sorted_rows(
        connected_components(make_df(spark, "a BIGINT, b BIGINT", edges))
    ):
        components[component_id].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, spokes, *pairs])
    )
    assert all(component_id in members for component_id, members in components.items())


def test_connected_components_ignores_self_loops(spark):
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "a STRING, b STRING", [("x", "x")]))
        )
        == []
    )


@pytest.fixture
def pairs() -> list[tuple]:
    rng = random.Random(5)
    sizes = [rng.paretovariate(0.8) for _ in range(30_000)]
    return [
        *(("smooth", size, size * rng.lognormvariate(0, 1)) for size in sizes),
        *(
            ("tied", float(size // 4), float(-(size + rng.randrange(9)) // 10))
            for size in sizes[:3000]
        ),
        *(
            (
                "almost constant",
                size if size > 900 else 0.0,
                size if size > 300 else 0.0,
            )
            for size in sizes[:5000]
        ),
        *(("constant", 3.3, size) for size in sizes[:50]),
        *[
            ("single", 1.0, 2.0),
            ("single", 5.0, None),
            ("two", 1.0, 2.0),
            ("two", 2.0, 1.0),
        ],
    ]


def expected_correlations(
    pairs: list[tuple], ranked: bool, tolerance: float
) -> list[tuple]:
    expected = []
    for key, group in (
        pd.DataFrame(pairs, columns=["key", "a", "b"]).dropna().groupby("key")
    ):
        a, b = (group[column].rank() if ranked else group[column] for column in "ab")
        is_defined = a.nunique() > 1 and b.nunique() > 1
        expected.append(
            (key, pytest.approx(a.corr(b), abs=tolerance) if is_defined else None)
        )
    return expected


def test_pearson_is_null_when_undefined(spark, pairs):
    actual_df = (
        make_df(spark, "key STRING, a DOUBLE, b DOUBLE", pairs)
        .groupBy("key")
        .agg(pearson(col("a"), col("b")))
    )
    assert collect_sorted_rows(
        actual_df.toDF("key", "pearson")
    ) == expected_correlations(pairs, ranked=False, tolerance=1e-9)


def test_spearman_assigns_average_rank_to_ties(spark, pairs):
    actual_df = spearman(
        make_df(spark, "key STRING, a DOUBLE, b DOUBLE", pairs), ["key"]
    )
    assert collect_sorted_rows(actual_df) == expected_correlations(
        pairs, ranked=True, tolerance=1e-12
    )


def test_approximate_spearman_is_within_error_bound(spark, pairs):
    actual_df = approximate_spearman(
        make_df(spark, "key STRING, a DOUBLE, b DOUBLE", pairs), "key"
    )
    assert collect_sorted_rows(actual_df, "key", "spearman") == expected_correlations(
        pairs, ranked=True, tolerance=0.01
    )
