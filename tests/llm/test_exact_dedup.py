"""Tests for exact deduplication on handcrafted rows, including forced hash collisions."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from darkhour.llm import key_table
from darkhour.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    hash_128,
)
from tests.builders import collect_sorted_rows
from tests.llm.texts import make_corpus_df, random_text, records, with_clashing_columns

LONG_TEXT = random_text("long", 200_000)
ROWS = [
    (3, "a b"),
    (2, "a\t\r\n b"),
    (None, "a\x0bb"),
    (4, " a b"),
    (5, "A b"),
    (6, "a\xa0b"),
    (8, None),
    (7, ""),
]
ROWS += [(9, "twice"), (9, "twice"), (9, "same id"), (None, "no id"), (None, "no id")]
ROWS += [(10, LONG_TEXT), (11, LONG_TEXT), (12, LONG_TEXT + "!")]
parametrize_hashes = pytest.mark.parametrize(
    "content_hash", [hash_128, lambda _: lit(b"same")], ids=["md5", "colliding"]
)


@parametrize_hashes
def test_assigns_every_row_to_a_duplicate_group(spark, many_partitions, content_hash):
    report_df = exact_duplicate_groups(
        with_clashing_columns(make_corpus_df(spark, ROWS), "kept"),
        content_hash=content_hash,
    )
    assert report_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    rows = collect_sorted_rows(report_df)
    assert [row[:4] for row in rows] == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (9, 9, 1, True),
        (9, 9, 2, False),
        (9, 9, 2, True),
        (10, 10, 2, True),
        (11, 10, 2, False),
        (12, 12, 1, True),
    ]
    digests = {row[0]: row[4] for row in rows}
    assert (digests[2], digests[8]) == (
        sha256(b"a b").hexdigest(),
        sha256(b"").hexdigest(),
    )


@parametrize_hashes
def test_deduplication_keeps_one_unchanged_row_per_group(spark, content_hash):
    retained_rows = records(
        drop_exact_duplicates(
            with_clashing_columns(make_corpus_df(spark, ROWS)),
            content_hash=content_hash,
        )
    )
    dropped_rows = [
        (3, "a b"),
        (None, "a\x0bb"),
        (8, None),
        (9, "twice"),
        (None, "no id"),
        (11, LONG_TEXT),
    ]
    assert Counter((row["doc_id"], row["text"]) for row in retained_rows) == Counter(
        ROWS
    ) - Counter(dropped_rows)


def test_supports_custom_column_names_and_string_ids(spark):
    pages_df = spark.createDataFrame(
        [("b", "x"), ("a", "x")], "url STRING, body STRING"
    )
    assert collect_sorted_rows(
        exact_duplicate_groups(pages_df, "url", "body"), "url", "keep_id"
    ) == [("a", "a"), ("b", "a")]
    assert collect_sorted_rows(drop_exact_duplicates(pages_df, "url", "body")) == [
        ("a", "x")
    ]


def test_random_text_groups_match_pairwise_comparison(spark):
    rng = random.Random(0)
    texts = {
        n: "".join(rng.choices("aA \t\n\xa0", k=rng.randrange(4)))
        for n in rng.sample(range(999), 200)
    }
    normalized = {
        doc_id: re.sub("[ \t-\r]+", " ", text) for doc_id, text in texts.items()
    }
    expected = []
    for doc_id, text in sorted(normalized.items()):
        group_ids = [
            other_id for other_id in normalized if normalized[other_id] == text
        ]
        expected.append(
            (
                doc_id,
                min(group_ids),
                len(group_ids),
                doc_id == min(group_ids),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert (
        collect_sorted_rows(
            exact_duplicate_groups(make_corpus_df(spark, list(texts.items())))
        )
        == expected
    )


def test_skewed_group_over_broadcast_limit_keeps_smallest_id(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(key_table, "MAX_BROADCAST_BYTES", 0)
    rows = [(n, "hot" if n % 3 == 1 else f"text {n}") for n in range(900)] + [
        (None, "hot"),
        (None, "no id"),
    ]
    docs_df = make_corpus_df(spark, rows).repartition(12)
    expected = [
        (None, "no id"),
        *(row for row in rows[:900] if row[1] != "hot" or row[0] == 1),
    ]
    assert (
        collect_sorted_rows(drop_exact_duplicates(docs_df), "doc_id", "text")
        == expected
    )
    retained_rows = collect_sorted_rows(
        exact_duplicate_groups(docs_df).where("kept"), "doc_id", "group_size"
    )
    assert retained_rows == [
        (doc_id, 301 if text == "hot" else 1) for doc_id, text in expected
    ]
