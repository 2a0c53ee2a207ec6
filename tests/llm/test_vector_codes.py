"""Test the bit-sliced index against a full scan, and vector codes against a pure-Python quantiser, on synthetic vectors."""

import random
from collections import Counter
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from darkhour.llm import queries
from darkhour.llm.slicing import BitSlicedIndex
from darkhour.llm.vector_codes import decode_vector, fit_codebooks, with_codes
from tests.builders import make_arrow_table, make_df, collect_sorted_rows
from tests.llm.texts import records, with_clashing_columns

SCHEMA = queries.SCHEMAS["embeddings"]


def reference_codes(rows: list[dict]) -> list[tuple]:
    """Run brute-force product quantisation with 8 subspaces, 16 centroids each and 6 k-means iterations."""
    valid_rows = (
        row
        for row in rows
        if row["embedding"]
        and all(x is not None and isfinite(x) for x in row["embedding"])
    )
    rows = sorted(valid_rows, key=lambda row: row["vec_id"])
    width = len(rows[0]["embedding"]) // 8

    def find_nearest(subvector: list[int], centroids: list) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), centroid_id)
            for centroid_id, centroid in enumerate(centroids)
        )

    components, subspace_matches = [], []
    for start in range(0, 8 * width, width):
        subvectors = [
            [floor(4096 * x) for x in row["embedding"][start : start + width]]
            for row in rows
        ]
        centroids = subvectors[:16]
        for _ in range(6):
            assignments = [
                find_nearest(subvector, centroids)[1] for subvector in subvectors
            ]
            for centroid_id in set(assignments):
                members = [
                    subvector
                    for subvector, assigned_id in zip(subvectors, assignments)
                    if assigned_id == centroid_id
                ]
                centroids[centroid_id] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        components += [str(x) for centroid in centroids for x in centroid]
        subspace_matches.append(
            [find_nearest(subvector, centroids) for subvector in subvectors]
        )

    encodings = [
        (bytes(n for _, n in matches).hex(), sum(error for error, _ in matches))
        for matches in zip(*subspace_matches)
    ]
    error_by_label = Counter()
    digest = sha256(",".join(components).encode()).hexdigest()
    for row, (_, error) in zip(rows, encodings):
        error_by_label[row["label"]] += error
    return [
        (row["vec_id"], *encoding, error_by_label[row["label"]], digest)
        for row, encoding in zip(rows, encodings)
    ]


@pytest.mark.parametrize(
    "n_entries, width, spread",
    [(1, 3, 9), (16, 8, 2), (64, 1, 20), (65, 4, 3), (256, 8, 2**28)],
)
def test_bit_sliced_index_finds_nearest_entry_and_breaks_ties_by_position(
    n_entries, width, spread
):
    rng = np.random.default_rng(n_entries)
    entries, points = (
        rng.integers(-spread, spread, (n, width)) for n in (n_entries, 500)
    )
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    nearest_ids, min_distances = BitSlicedIndex(entries).nearest(points)
    assert (nearest_ids == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_bitmasks_select_exactly_the_hypercube_entries_and_prune_most_candidates():
    rng = np.random.default_rng(0)
    entries = rng.integers(-1000, 1000, (200, 4))
    points = rng.integers(-1000, 1000, (300, 4))
    index = BitSlicedIndex(entries)
    radius = index.initial_radius(points)
    in_cube = np.abs(points[:, None] - entries).max(axis=2) <= radius[:, None]
    assert (
        np.array_equal(index.candidates(points, radius), np.nonzero(in_cube))
        and in_cube.mean() < 0.3
    )


@pytest.mark.parametrize("n_vectors", [5, 120])
def test_embedding_codes_match_reference_with_ties_and_invalid_vectors(
    spark, tmp_path, n_vectors
):
    rng = random.Random(n_vectors)
    vectors = [
        [rng.choice([-0.3, -0.0001, 0.0, 0.3]) for _ in range(16)]
        for _ in range(n_vectors)
    ]
    vectors += [
        vectors[0],
        None,
        [],
        *([invalid_value] + [0.1] * 15 for invalid_value in (None, nan, inf, -inf)),
    ]
    rng.shuffle(vectors)
    table = make_arrow_table(
        SCHEMA,
        [
            (50 - n, vector, rng.choice([None, 1, 2]))
            for n, vector in enumerate(vectors)
        ],
    )
    pq.write_to_dataset(
        table, tmp_path / "embeddings.parquet", max_rows_per_file=40, row_group_size=40
    )
    assert collect_sorted_rows(
        queries.embedding_codes(spark, str(tmp_path))
    ) == reference_codes(table.to_pylist())


def test_embedding_codes_match_reference_on_sample_data(spark, data_root):
    expected = reference_codes(
        pq.read_table(data_root / "sf0.01/embeddings.parquet").to_pylist()
    )
    assert (
        collect_sorted_rows(queries.embedding_codes(spark, str(data_root / "sf0.01")))
        == expected
    )


def test_handles_edge_case_rows_and_round_trips_with_one_centroid_per_vector(spark):
    rows = [
        (None, [0.5, -0.25], None),
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (1, [-3.0, 0.0], 1),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, SCHEMA, [*rows, (0, [1.0], 1), (2, [1.0] * 4, 1)]),
        "code",
        "error",
    )
    codebooks = fit_codebooks(vectors_df, n_parts=2)
    encoded_rows = records(
        with_codes(vectors_df, codebooks).withColumn(
            "restored", decode_vector("code", codebooks)
        )
    )
    assert sorted(row["code"] for row in encoded_rows) == [
        b"\0\0",
        b"\1\1",
        b"\1\1",
        b"\3\3",
    ]
    assert all(
        row["restored"] == row["embedding"] and row["error"] == 0
        for row in encoded_rows
    )


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        fit_codebooks(make_df(spark, SCHEMA, [(1, [1e30] * 8, 1)]))
