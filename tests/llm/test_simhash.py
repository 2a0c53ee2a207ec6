"""Test SimHash fingerprints, Hamming search and near-duplicate grouping against brute-force references."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from darkhour.llm.hamming import (
    allocate_thresholds,
    bit_mask,
    group_correlated_bits,
    find_hamming_pairs,
)
from darkhour.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import make_corpus_df, random_text, records, with_clashing_columns


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return bit_mask(
        [
            bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        ]
    )


def reference_similar_pairs(values: set[int], radius: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def test_fingerprints_match_reference():
    texts = [
        "",
        " \t",
        "One",
        "one TWO",
        "a b c d",
        "a b a b a b",
        "Ärger\xa0Ü \x1c x\x0by\fz",
        random_text("long", 70_000),
    ]
    assert [fingerprint(text.encode(), 3) for text in texts] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    "radius, n_partitions, max_bucket",
    [(2, 0, 40), (2, 2, 256), (3, 5, 256), (0, 0, 256)],
)
def test_hamming_search_finds_all_pairs_in_skewed_fingerprints(
    spark, radius, n_partitions, max_bucket
):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    values = {
        centre ^ bit_mask(rng.sample(range(64), rng.randint(0, 2)))
        for centre in centres * 5
    }
    values |= {
        centres[0] ^ bit_mask(rng.sample(range(64), rng.randint(1, 3)))
        for _ in range(400)
    }
    values |= {rng.getrandbits(13) for _ in range(900)}
    fingerprints_df = make_df(
        spark,
        "value BIGINT",
        [(value,) for value in [*values, None, centres[0], centres[0]]],
    )
    pairs_df = find_hamming_pairs(
        fingerprints_df.repartition(3), radius, n_partitions, max_bucket
    )
    assert set(collect_sorted_rows(pairs_df)) == reference_similar_pairs(
        values | {centres[0]}, radius
    )


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.pad(
        np.random.default_rng(0).exponential(size=(3, 50, 4)).cumsum(axis=2),
        ((0, 0), (0, 0), (1, 0)),
    )
    feasible = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    actual = list(zip(*allocate_thresholds(costs)))
    assert len(set(actual)) > 3
    for row, thresholds in enumerate(actual):
        assert thresholds == min(
            feasible,
            key=lambda allocation: sum(
                cost[row, t + 1] for cost, t in zip(costs, allocation)
            ),
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.integers(2, size=(2000, 4)), 16) ^ (rng.random((2000, 64)) < 0.1)
    groups = group_correlated_bits(np.corrcoef(bits.T), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


@pytest.fixture(scope="module")
def drifting() -> tuple[list[tuple], dict]:
    """Return rows (successive one-word edits plus edge cases) and the minimum ID in each fingerprint's component."""
    words, rows = random_text("drift", 1500).split(), []
    for step in range(30):
        words[40 * step] = "changed"
        rows.append((100 - step, " ".join(words)))
    rows += [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "same id"),
        (None, "TWICE"),
        (None, "no id"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for a, b in reference_similar_pairs(set(fingerprints), 2):
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    assert any(((a ^ b) % 2**64).bit_count() > 2 for a in groups for b in groups[a])
    member_ids = {
        value: [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[value] and row[0]
        ]
        for value in groups
    }
    return rows, {
        value: min(doc_ids, default=None) for value, doc_ids in member_ids.items()
    }


def test_near_duplicates_are_grouped_transitively(spark, many_partitions, drifting):
    rows, min_ids = drifting
    actual = collect_sorted_rows(
        near_duplicate_groups(with_clashing_columns(make_corpus_df(spark, rows)))
    )
    expected = [
        (doc_id, value := reference_fingerprint(text), min_ids[value])
        for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, drifting):
    rows, min_ids = drifting
    deduplicated_rows = records(
        drop_near_duplicates(with_clashing_columns(make_corpus_df(spark, rows)))
    )
    expected = {
        (doc_id, text)
        for doc_id, text in rows
        if min_ids[reference_fingerprint(text)] == doc_id
    }
    assert sorted(
        ((row["doc_id"], row["text"]) for row in deduplicated_rows), key=str
    ) == sorted(expected, key=str)
