"""Test the ball tree against brute-force inner products, and ranked search against a pure-Python scorer."""

import random
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest

from darkhour.llm import search
from darkhour.llm.ball_tree import BallTreeNode, Vectors
from darkhour.llm.search import ScoringParams, SearchIndex
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import make_corpus_df, random_text, with_clashing_columns


def reference_ranking(docs: list[tuple], items: list[tuple], k: int = 50) -> Counter:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    doc_terms = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    total_length = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        term: floor(1000 * log((2 * len(doc_terms) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def score(tf: Counter, query_terms: set) -> int:
        norm = 50 + 50 * tf.total() * len(doc_terms) // total_length
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 20 * norm))
            for term in query_terms & tf.keys()
        )

    terms_by_item = defaultdict(set)
    ranking = Counter()
    for item_id, text in items:
        terms_by_item[item_id].update(tokenize(text))
    for item_id, query_terms in terms_by_item.items():
        top_k = sorted(
            (-score(tf, query_terms), doc_id is None, doc_id)
            for doc_id, tf in doc_terms
        )[:k]
        ranking.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        )
    return ranking


def benchmark(spark, items: list[tuple]):
    return make_df(spark, "item_id BIGINT, text STRING", items)


def build_ball_tree(matrix: np.ndarray, leaf_size: int) -> BallTreeNode:
    rows, dimensions = np.nonzero(matrix)
    return BallTreeNode(
        Vectors(
            *np.unique(rows, return_counts=True), dimensions, matrix[rows, dimensions]
        ),
        leaf_size,
    )


def collect_leaf_ids(node: BallTreeNode) -> list[int]:
    return [
        vector_id for child in node.children for vector_id in collect_leaf_ids(child)
    ] or list(node.numbers)


@pytest.mark.parametrize("largest, leaf_size", [(2, 1), (5, 7), (10**6, 3)])
def test_ball_tree_returns_top_k_inner_products_with_valid_upper_bounds(
    largest, leaf_size
):
    rng = np.random.default_rng(largest)
    matrix = rng.integers(largest, size=(150, 12)) * (rng.random((150, 12)) < 0.3)
    matrix[100:130] = matrix[0]
    tree = build_ball_tree(matrix, leaf_size)
    for k in [1, 2, 10, 40, 500] * 4:
        dimensions = rng.permutation(12)[:4]
        weights = rng.integers(1, 30_000, 4)
        products = matrix[:, dimensions] @ weights
        expected = [
            vector_id
            for vector_id in np.argsort(-products, kind="stable")[:k]
            if products[vector_id]
        ]
        result = tree.search(dimensions, weights, k)
        assert (
            result.numbers.tolist() == expected
            and result.products.tolist() == products[expected].tolist()
        )
        nodes = [tree]
        for node in nodes:
            nodes += node.children
            assert (
                node.bound(dimensions, weights)[0]
                >= products[collect_leaf_ids(node)].max()
            )


def test_ball_tree_prunes_distant_nodes_that_share_query_dimensions():
    rng = np.random.default_rng(0)
    matrix = (
        rng.integers(1, 20, (1600, 16))
        + 1000 * np.eye(16, dtype=int)[rng.integers(16, size=1600)]
    )
    assert (
        build_ball_tree(matrix, 16).search(np.array([3]), np.array([5]), k=10).n_scored
        < 400
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"k": 3, "block_terms": 25, "tree_terms": 300}],
    ids=["usual", "in blocks"],
)
def test_rankings_match_reference_scorer(spark, monkeypatch, options):
    monkeypatch.setattr(
        search, "BLOCK_TERMS", options.get("block_terms", search.BLOCK_TERMS)
    )
    rng = random.Random(0)
    words = [
        *random_text("words", 60).split(),
        "É",
        "é",
        "Aa",
        "aA",
        "4x",
        "日本",
        "a b",
        "😀",
    ]

    def make_text(n_words: int) -> str:
        return "".join(
            word + rng.choice(" _,\n\0'") for word in rng.choices(words, k=n_words)
        )

    docs = [
        (doc_id, make_text(rng.randint(1, 30)))
        for doc_id in rng.sample(range(-50, 500), 300)
    ]
    docs += [(1000 + n, "twin twin") for n in range(70)] + [
        (None, "twin twin"),
        (None, "solo"),
        docs[0],
    ]
    docs += [(600, None), (601, ""), (602, "?!"), (603, f"{make_text(300_000)} last")]
    items = [(item_id, make_text(8)) for item_id in range(6)]
    items += [
        items[0],
        (1, "solo"),
        (10, "Twin"),
        (11, "last"),
        (12, None),
        (13, "unheard"),
        (None, "solo solo É"),
    ]
    index = SearchIndex(
        with_clashing_columns(make_corpus_df(spark, docs), "id", "terms", "score")
    )
    hits_df = index.search(
        with_clashing_columns(benchmark(spark, items), "doc_id", "term"), **options
    )
    assert Counter(collect_sorted_rows(hits_df)) == reference_ranking(
        docs, items, options.get("k", 50)
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")] * 600, [(1, "a")])]
)
def test_empty_inputs_or_zero_weight_terms_return_no_rows(spark, docs, items):
    hits_df = SearchIndex(make_corpus_df(spark, docs)).search(benchmark(spark, items))
    assert (hits_df.columns, hits_df.count()) == (
        ["query_id", "rank", "doc_id", "score"],
        0,
    )


def test_impacts_are_exact_when_intermediate_products_exceed_64_bits():
    scoring = ScoringParams(
        n_documents=10**11, total_length=10**14, saturation=20, length_percent=50
    )
    impacts = scoring.impacts(np.array([10**8]), np.array([0]), np.array([10**7]))
    assert impacts.tolist() == [10**16 // (10**10 + 20 * (50 + 5 * 10**6))]
