"""Tests for source mixing against hand-calculated targets and thresholds from a full sort of each source."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from darkhour.llm.documents import document_key
from darkhour.llm.mixing import SourceMixer, round_robin_weights, fixed_weights
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import records, with_clashing_columns

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # 1000 words at weights 1, 2, 3, 1, 2. Capping b at 30 pushes the null source over its own cap of 300.
    sizes = {"Z": 390, "a": 300, "b": 10, "é": 200, None: 100}
    docs_df = make_df(
        spark,
        SCHEMA,
        [(n, "w\t" * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    assert collect_sorted_rows(
        SourceMixer(round_robin_weights(1, 2, 3)).report(docs_df),
        "doc_id",
        "source_size",
        "target",
        "copies",
    ) == [
        (0, 390, 167.5, 0),
        (1, 300, 335.0, 1),
        (2, 10, 30.0, 3),
        (3, 200, 167.5, 1),
        (4, 100, 300.0, 3),
    ]


def test_thresholds_match_full_sort_and_smaller_budget_selects_subset(
    spark, many_partitions
):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), rng.choice("aaaaaabbc"))
        for doc_id in range(900)
    ]
    docs_df = make_df(spark, SCHEMA, rows).repartition(4)
    sort_key = shiftrightunsigned(xxhash64(lit(0), document_key("doc_id", "text")), 2)
    ids_by_source = defaultdict(list)
    for row in docs_df.orderBy(sort_key).collect():
        ids_by_source[row.source].append(row.doc_id)

    mixer = SourceMixer(
        fixed_weights({"a": 1, "b": 1}, default=0.5), n_buckets=8, max_broadcast_bytes=0
    )
    report = {row.doc_id: row for row in mixer.report(docs_df).collect()}
    for source, doc_ids in ids_by_source.items():
        source_rows = [report[doc_id] for doc_id in doc_ids]
        share = 0.2 if source == "c" else 0.4
        assert source_rows[0].target == pytest.approx(
            share * sum(row.size for row in report.values())
        )
        epochs, remainder = divmod(
            round(source_rows[0].target), source_rows[0].source_size
        )
        midpoints = [
            total - row.size / 2
            for row, total in zip(
                source_rows, accumulate(row.size for row in source_rows)
            )
        ]
        assert [row.copies for row in source_rows] == [
            epochs + (midpoint <= remainder) for midpoint in midpoints
        ]

    small_budget_rows = (
        replace(mixer, budget=0.3, n_buckets=1024, max_broadcast_bytes=10_000)
        .report(docs_df)
        .collect()
    )
    assert all(
        row.copies <= report[row.doc_id].copies for row in small_budget_rows
    ) and any(row.copies for row in small_budget_rows)


def test_mix_repeats_rows_per_epoch_and_handles_edge_cases(spark):
    rows = [
        (1, "w " * 300_000, "unweighted"),
        (2, None, "wordless"),
        (3, "a b", None),
        (3, "a b", None),
    ]
    rows += [(None, "c", "small"), (4, "", "small")]
    docs_df = with_clashing_columns(make_df(spark, SCHEMA, rows), "copies", "epoch")
    mixed_rows = records(
        SourceMixer(fixed_weights({"unweighted": 0}, default=1), max_epochs=2).mix(
            docs_df
        ),
        "copies",
    )
    assert Counter(
        (row["doc_id"], row["source"], row["epoch"]) for row in mixed_rows
    ) == {
        (doc_id, source, epoch): count
        for doc_id, source, count in [(3, None, 2), (None, "small", 1), (4, "small", 1)]
        for epoch in (1, 2)
    }
