"""Test the as-of join against a brute-force scan of all versions."""

import random

from darkhour.operators.as_of import as_of_join
from tests.builders import make_df, collect_sorted_rows


def test_joins_events_to_effective_version_with_skewed_keys(spark, many_partitions):
    rng = random.Random(0)

    def make_rows(n_rows: int, keys: list) -> list[tuple]:
        return [
            (row_id, rng.choice(keys), rng.choice([None, *range(60)]))
            for row_id in range(n_rows)
        ]

    versions = make_rows(150, [*["hot"] * 30, "a", "b", None])
    events = make_rows(600, [*["hot"] * 6, "a", "b", "bare", None])

    def find_effective_version(key: str | None, event_time: int | None) -> tuple:
        if key is None or event_time is None:
            return None, None
        candidates = [
            (-1 if since is None else since, version_id, since)
            for version_id, version_key, since in versions
            if version_key == key
        ]
        return max(
            (version for version in candidates if version[0] <= event_time),
            default=(None,) * 3,
        )[1:]

    versions_df = make_df(
        spark, "version INT, key STRING, since INT", versions + versions[:20]
    )
    events_df = make_df(spark, "id INT, key STRING, at INT", events)
    joined_df = as_of_join(events_df, versions_df, ["key"], "at", "since", "version")
    assert collect_sorted_rows(joined_df) == [
        (*event, *find_effective_version(*event[1:])) for event in events
    ]
