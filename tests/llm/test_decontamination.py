"""Tests for benchmark matching against a pure-Python reference that compares all pairs of windows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from darkhour.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import make_corpus_df, random_text, records, with_clashing_columns

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def simhash(words: list[str]) -> np.ndarray:
    hashes = np.array([xxh64_intdigest(word, 42) for word in words], np.uint64)
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0) > len(
        words
    )


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def best_similarity(
    doc: list[str], item: list[str], weights: dict, radius: int
) -> float:
    tile_size = max(
        n_words for n_words in (1, 2, 4, 8, 16) if 4 * n_words <= len(item) + 1
    )
    window_size = max(
        n_tiles * tile_size
        for n_tiles in (3, 5)
        if (n_tiles + 1) * tile_size <= len(item) + 1
    )
    item_hashes = [
        simhash(item[offset : offset + window_size])
        for offset in range(len(item) - window_size + 1)
    ]
    candidate_starts = [
        start - offset
        for start in range(0, len(doc) - window_size + 1, tile_size)
        for offset in np.flatnonzero(
            (simhash(doc[start : start + window_size]) != item_hashes).sum(axis=1)
            <= radius
        )
    ]
    overlaps = [
        shingles(doc[max(start, 0) : start + len(item)]) & shingles(item)
        for start in candidate_starts
    ]
    return max(
        (sum(map(weights.get, overlap)) for overlap in overlaps), default=0
    ) / sum(map(weights.get, shingles(item)))


JOIN_CONFIGS = {
    "wide index": (7, 2_000_000),
    "wide probes": (11, 50_000),
    "shuffle": (7, 0),
}


@pytest.mark.parametrize(
    "radius, max_index_rows", JOIN_CONFIGS.values(), ids=JOIN_CONFIGS
)
def test_edited_copy_detection_matches_brute_force(spark, radius, max_index_rows):
    rng = random.Random(0)
    items = [
        f"{random_text('template', 7)} {random_text(i, 8 + 9 * i)}".split()
        for i in range(10)
    ]
    shingle_counts = Counter(shingle for item in items for shingle in shingles(item))
    weights = {
        shingle: math.ceil(1000 * math.log1p(len(items) / count))
        for shingle, count in shingle_counts.items()
    }
    docs = []
    for i in range(80):
        edited = list(items[i % 10])
        for position in rng.sample(range(len(edited)), i // 20):
            edited[position : position + 1] = rng.choice(
                [[], ["other"], ["two", "more"]]
            )
        docs.append(
            [
                *random_text(-i - 1, rng.randint(0, 20)).split(),
                *edited,
                *random_text("end", i % 7).split(),
            ]
        )

    expected = [
        (doc_id, item_id, similarity)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (similarity := best_similarity(doc, item, weights, radius)) >= 0.8
    ]
    assert 30 < len(expected) < 80
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, texts))) for texts in (docs, items)
    )
    input_dfs = make_corpus_df(spark, doc_rows), make_df(spark, ITEMS_SCHEMA, item_rows)
    matches_df = find_benchmark_matches(
        *input_dfs, radius=radius, max_index_rows=max_index_rows
    )
    assert (
        collect_sorted_rows(matches_df, "key.id", "item_id", "similarity") == expected
    )


def test_finds_exact_copies_of_any_length_at_any_offset(spark):
    items = {
        n_words: random_text(n_words, n_words)
        for n_words in [*range(1, 66), 94, 95, 110, 111, 126, 127, 1100]
    }
    cases = [
        (n_words, offset)
        for n_words in items
        for offset in range(0, 16, 1 if n_words in (7, 63, 126) else 5)
    ]
    cases += [(126, offset) for offset in (3970, 4095, 4096, 4097, 50_000)] + [
        (1100, 8000)
    ]
    docs = [
        (doc_id, f"{random_text('lead', offset)} {items[n_words]}")
        for doc_id, (n_words, offset) in enumerate(cases)
    ]
    matches_df = find_benchmark_matches(
        make_corpus_df(spark, docs),
        make_df(spark, ITEMS_SCHEMA, list(items.items())),
        radius=0,
    )
    assert collect_sorted_rows(
        matches_df, "key.id", "item_id", "first_word", "n_words", "similarity"
    ) == [
        (doc_id, n_words, offset, n_words, 1.0)
        for doc_id, (n_words, offset) in enumerate(cases)
    ]


def test_recall_against_exhaustive_search(spark, record_property):
    rng = random.Random(1)
    items = [
        random_text(("item", n_words), n_words).split()
        for n_words in [2, 4, 9, *range(15, 100, 6), 130, 300]
    ]
    docs, expected = [], set()
    for doc_id in range(900):
        item = items[doc_id % len(items)]
        edited = item[: len(item) - rng.choice([0, 0, len(item) // 8])]
        for position in rng.sample(
            range(len(edited)), rng.randint(1, 1 + len(item) // 25)
        ):
            edited[position : position + 1] = rng.choice(
                [[], ["other"], ["two", "more"]]
            )
        docs.append(
            [
                *random_text(doc_id, rng.randint(0, 40)).split(),
                *edited,
                *random_text(-doc_id - 1, 5).split(),
            ]
        )
        item_shingles = shingles(item) or {tuple(item)}
        passages = (docs[-1][start : start + len(item)] for start in range(50))
        if any(
            len((shingles(passage) or {tuple(passage)}) & item_shingles)
            / len(item_shingles)
            >= 0.8
            for passage in passages
        ):
            expected.add((doc_id, doc_id % len(items)))
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, texts))) for texts in (docs, items)
    )
    matches_df = find_benchmark_matches(
        make_corpus_df(spark, doc_rows), make_df(spark, ITEMS_SCHEMA, item_rows)
    )
    actual = set(collect_sorted_rows(matches_df, "key.id", "item_id"))
    record_property("recall", f"{len(actual)} of {len(expected)}")
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 300


def test_matches_short_and_cjk_items_and_scores_long_items_in_full(spark):
    essay = random_text("essay", 300).split()
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E40)))
    items = ["Who wrote Zorblat Lost", cjk_text, " ".join(essay)]
    texts = [
        "So, who wrote 'Zorblat Lost'?",
        "who wrote Zorblat",
        cjk_text,
        f"日本{cjk_text}語です",
        cjk_text[:30],
    ]
    texts += [
        " ".join(essay[start:end])
        for start, end in [(0, 82), (30, 170), (30, 270), (30, 271)]
    ]
    matches_df = find_benchmark_matches(
        make_corpus_df(spark, list(enumerate(texts))),
        make_df(spark, ITEMS_SCHEMA, list(enumerate(items))),
    )
    assert collect_sorted_rows(matches_df, "key.id", "item_id", "similarity") == [
        (0, 0, 1),
        (2, 1, 1),
        (3, 1, 1),
        (8, 2, 237 / 296),
    ]


def test_similarity_tie_reports_first_passage(spark):
    item = random_text("item", 20)
    matches_df = find_benchmark_matches(
        make_corpus_df(spark, [(1, f"a {item} b {item}")]),
        make_df(spark, ITEMS_SCHEMA, [(1, item), (2, item)]),
    )
    assert collect_sorted_rows(matches_df, "item_id", "first_word") == [(1, 1), (2, 1)]


def test_handles_edge_case_documents_and_items(spark):
    item = random_text("item", 30)
    essay = random_text("essay", 300)
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, item), (1, item), (None, essay), (2, None), (3, ""), (4, "yes or no")],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "no or yes"),
        (4, " ".join(reversed(item.split()))),
        *[(5, item[:80])] * 2,
    ]
    contaminated_rows = [
        (5, f"Quiz: «{item.upper()}»?".replace(" ", ",\n")),
        (None, item),
        (6, essay[len(essay) // 8 :]),
    ]
    docs_df = with_clashing_columns(
        make_corpus_df(spark, clean_rows + contaminated_rows), "matches"
    )

    report_df = contamination_report(docs_df, benchmark_df).selectExpr(
        "doc_id", "contaminated", "matches.item_id"
    )
    expected = [
        (None, True, [1]),
        *((doc_id, False, []) for doc_id, _ in clean_rows),
        (5, True, [1]),
        (6, True, [None]),
    ]
    assert collect_sorted_rows(report_df) == expected
    retained_rows = records(drop_contaminated(docs_df, benchmark_df), "matches")
    assert sorted((row["doc_id"], row["text"]) for row in retained_rows) == clean_rows


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_corpus_df(spark, [(1, random_text(1, 40))]),
            make_df(spark, ITEMS_SCHEMA, []),
        ).count()
        == 1
    )
