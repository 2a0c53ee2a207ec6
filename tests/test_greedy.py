"""Test the parallel greedy algorithms and sighting matching against sequential implementations."""

import random
from math import hypot

import pytest

from darkhour.operators.greedy import TAIL_ROWS, greedy_cover, greedy_matching
from darkhour.plans.snapshots import match_sightings
from tests.builders import at, make_df, record, collect_sorted_rows, write_tables

parametrize_tail_rows = pytest.mark.parametrize(
    "tail_rows", [0, TAIL_ROWS], ids=["in steps alone", "with a tail"]
)


def sequential_greedy_match(candidates: list[tuple]) -> dict:
    """Build a one-to-one {left: right} matching from (cost, left, right) rows, lowest cost first."""
    matches = {}
    for _, left, right in sorted(candidates):
        if left not in matches and right not in matches.values():
            matches[left] = right
    return matches


@parametrize_tail_rows
def test_greedy_matching_equals_sequential_result(spark, tail_rows):
    rng = random.Random(0)
    pairs = {
        (rng.choice([0, rng.randrange(80)]), rng.randrange(80)) for _ in range(400)
    }
    candidates = [(rng.randrange(6), *pair) for pair in sorted(pairs)]
    matches_df = greedy_matching(
        make_df(spark, "cost INT, left INT, right INT", candidates), tail_rows
    )
    assert collect_sorted_rows(matches_df, "left", "right") == sorted(
        sequential_greedy_match(candidates).items()
    )


@parametrize_tail_rows
def test_greedy_set_cover_equals_sequential_result(spark, tail_rows):
    rng, expected = random.Random(0), []
    set_ids = [f"{letter}{number}" for letter in "aZÜ～😀" for number in range(8)]
    sets = {
        set_id: set(rng.sample(range(100), rng.randint(1, 6))) for set_id in set_ids
    }
    members_df = make_df(
        spark,
        "set_id STRING, item INT",
        [(set_id, item) for set_id, items in sets.items() for item in items],
    )
    while any(sets.values()):
        best_id = min(sets, key=lambda set_id: (-len(sets[set_id]), set_id))
        expected.append((best_id, len(sets[best_id])))
        sets = {set_id: items - sets[best_id] for set_id, items in sets.items()}
    assert (
        sorted(
            collect_sorted_rows(greedy_cover(members_df, tail_rows)),
            key=lambda row: (-row[1], row[0]),
        )
        == expected
    )


def test_matching_dense_sightings_near_grid_cell_corners_equals_brute_force(
    spark, tmp_path
):
    rng = random.Random(0)

    def make_sighting() -> tuple:
        observed_at = at(
            minutes=rng.choice([-15, 0, 10, 15, 30]), microseconds=rng.choice([0, 0, 1])
        )
        return (
            rng.choice("Uu"),
            observed_at,
            rng.randint(1, 2),
            *(rng.randint(-14, 14) / 5000 for _ in "yx"),
        )

    def to_records(sightings: set) -> list[dict]:
        return [
            record(t, 1, utility, collector_id=c, latitude=y, longitude=x)
            for utility, t, c, y, x in sightings
        ]

    standby, main = ({make_sighting() for _ in range(300)} for _ in range(2))
    costs = (
        (round(hypot(a[3] - b[3], a[4] - b[4]), 9), abs(a[1] - b[1]), a, b)
        for a in standby
        for b in main
    )
    candidates = [
        (cost, a, b)
        for *cost, a, b in costs
        if a[0] == b[0] and cost[0] <= 0.001 and cost[1] <= at(0.25) - at()
    ]
    matches = sequential_greedy_match(candidates)
    expected = [
        (*a, "both", *matches[a][1:3]) if a in matches else (*a, "standby", None, None)
        for a in standby
    ]
    expected += [(*b, "main", None, None) for b in main - set(matches.values())]

    data_dir = write_tables(
        tmp_path,
        outage_records=to_records(main) * 2,
        standby_records=to_records(standby),
    )
    paths = (f"{data_dir}/{name}_records.parquet" for name in ("outage", "standby"))
    merged_df = match_sightings(spark, *paths, data_dir)
    actual = collect_sorted_rows(
        merged_df,
        *merged_df.columns[:5],
        "seen_by",
        "main_observed_at",
        "main_collector_id",
    )
    assert len(candidates) > 4 * len(matches) > 800 and actual == sorted(expected)


def test_candidates_use_numeric_surrogate_keys_that_preserve_tie_break_order(
    spark, tmp_path, monkeypatch
):
    dtypes = {}

    def greedy_matching_spy(candidates_df):
        dtypes.update(candidates_df.dtypes)
        return greedy_matching(candidates_df)

    monkeypatch.setattr(
        "darkhour.operators.sightings.greedy_matching", greedy_matching_spy
    )
    main = [
        record(at(hour, minutes=m), 1, collector_id=c)
        for hour in range(40)
        for m in (5, -5)
        for c in (2, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        outage_records=main,
        standby_records=[record(at(hour), 1) for hour in range(40)],
    )
    merged_df = match_sightings(
        spark,
        *(f"{data_dir}/{name}_records.parquet" for name in ("outage", "standby")),
        data_dir,
    )
    actual = collect_sorted_rows(
        merged_df.where("seen_by = 'both'"), "main_observed_at", "main_collector_id"
    )
    assert actual == [(at(hour, minutes=-5), 1) for hour in range(40)]
    assert dtypes["left"] == dtypes["right"] == "bigint"
