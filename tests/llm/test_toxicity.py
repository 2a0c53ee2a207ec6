"""Test the toxicity model on synthetic insults: a single word, and a word pair that is only toxic in combination."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from darkhour.llm.toxicity import (
    FtrlProximal,
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import make_corpus_df, random_text, records, with_clashing_columns

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
VOCABULARY = random_text("vocabulary", 300).split()


def comment(number: int) -> str:
    """Generate a synthetic comment that is toxic when `number` is even."""
    rng = random.Random(number)
    prefix, filler, suffix = (
        " ".join(rng.choices(VOCABULARY, k=k)) for k in (20, 1, 20)
    )
    return [
        f"{prefix} Zorblat! {suffix}",
        f"{prefix} {suffix}",
        f"{prefix} you {filler} turnip {suffix}",
        f"turnip {prefix} you {suffix}",
    ][number % 4]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs_df = make_corpus_df(
        spark,
        [
            *((doc_id, comment(doc_id)) for doc_id in range(600)),
            (600, None),
            (601, "odd label"),
        ],
    )
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(600)),
        (600, 0),
        (601, 7),
        (1, None),
        (9999, 1),
        (None, 1),
    ]
    return fit_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))


def test_classifies_unseen_texts_using_unigrams_and_skip_grams(spark, model):
    scored_df = with_toxicity(
        make_corpus_df(
            spark, [(doc_id, comment(doc_id)) for doc_id in range(1000, 1200)]
        ),
        model,
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (doc_id, 1 - doc_id % 2) for doc_id in range(1000, 1200)
    ]
    assert len(model.bins) < 100


def test_detects_unseen_insult_variants_by_stem(spark, model):
    variants = {1: "zorblatting", 2: "ZORBLATÉS", 3: "zor", 4: "blat"}
    scored_df = with_toxicity(
        make_corpus_df(
            spark, [(i, f"{comment(1001)} {word}") for i, word in variants.items()]
        ),
        model,
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark, model):
    long_text = random_text("long", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " zorblat" * 2000),
        (None, "zorblat"),
        (5, "fine"),
        (5, "fine"),
    ]
    docs_df = with_clashing_columns(make_corpus_df(spark, rows), "score")
    scores = {
        row["doc_id"]: row["score"] for row in records(with_toxicity(docs_df, model))
    }
    assert (
        0 < scores[1] == scores[2] < 0.3
        and scores[3] < 0.3 < min(scores[4], scores[None]) <= 1
    )
    assert sorted(
        row["doc_id"] for row in records(drop_toxic(docs_df, model), "score")
    ) == [1, 2, 3, 5, 5]


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "only clean ones"])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_corpus_df(spark, [(1, "anything")])
    assert (
        drop_toxic(
            docs_df, fit_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
        ).count()
        == 1
    )


def test_ftrl_updates_match_reference_algorithm():
    alpha, beta, l1, l2 = 0.5, 1.0, 0.4, 0.1
    learner = FtrlProximal(8, alpha, beta, l1, l2)
    z = [0.0] * 8
    n = [0.0] * 8
    rng = random.Random(0)

    def get_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i])) / ((beta + n[i] ** 0.5) / alpha + l2)
        )

    for _ in range(200):
        features = {i: rng.random() for i in rng.sample(range(8), 3)}
        label = int(0 in features)
        learner.learn(
            np.array(list(features)), np.array(list(features.values())), label
        )
        error = (
            1 / (1 + math.exp(-sum(get_weight(i) * x for i, x in features.items())))
            - label
        )
        for i, x in features.items():
            z[i] += error * x - (
                (n[i] + (error * x) ** 2) ** 0.5 - n[i] ** 0.5
            ) / alpha * get_weight(i)
            n[i] += (error * x) ** 2
    assert learner.weights(np.arange(8)) == pytest.approx(
        [get_weight(i) for i in range(8)], abs=1e-4
    )


def reference_score(model: ToxicityModel, text: str) -> float:
    """Compute the toxicity score one feature at a time, hashing with Python integers."""
    multiplier = 0x9E3779B97F4A7C15
    words = re.findall(r"\w+", text.lower())
    hashes = [xxh3_64_intdigest(word) for word in words]
    features = hashes + [
        (a * multiplier + b + gap) * multiplier
        for gap in (1, 2, 3)
        for a, b in zip(hashes, hashes[gap:])
    ]
    for word in words:
        features += list(
            accumulate(
                word[:7], lambda acc, char: (acc + ord(char)) * multiplier, initial=0
            )
        )[4:]
    counts = Counter(value % 2**64 >> 42 for value in features)
    weights = dict(zip(model.bins, model.weights))
    terms = (
        weights.get(bin_index, 0) * math.sqrt(100 * n / max(len(words), 100))
        for bin_index, n in counts.items()
    )
    return 1 / (1 + math.exp(-weights[2**22] - sum(terms)))


def test_scores_match_reference_implementation(spark, model):
    texts = [
        "",
        "ZORBLATS, é",
        *map(comment, range(700, 712)),
        " ".join(map(comment, range(700, 760))),
    ]
    scores = collect_sorted_rows(
        with_toxicity(make_corpus_df(spark, list(enumerate(texts))), model),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-4
    )
