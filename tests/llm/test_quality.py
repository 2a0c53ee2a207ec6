"""Tests for the quality model against a loop-based reference and numerical gradients, and on edge-case rows."""

from math import exp, log

import numpy as np
import pytest

from darkhour.llm import quality
from darkhour.llm.quality import CHUNK_BYTES, FILTER_BYTES, POSITIONS, QualityModel
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import make_corpus_df, random_text, records, with_clashing_columns


def random_model(n_filters: int = 3, n_hidden: int = 4) -> QualityModel:
    rng = np.random.default_rng(1)
    embedding_size = quality.EMBEDDING_SIZE
    shapes = [
        (256, embedding_size),
        (n_filters, FILTER_BYTES * embedding_size),
        (2 * n_filters + 1, n_hidden),
        n_hidden,
        n_hidden,
        1,
    ]
    return QualityModel(*(0.4 * rng.standard_normal(shape) for shape in shapes))


def reference_score(model: QualityModel, text: bytes) -> float:
    """Compute the score by applying each convolution filter at each position in a plain loop."""
    padded = text.ljust(CHUNK_BYTES, b"\0")
    patches = [
        model.embedding[list(padded[i : i + FILTER_BYTES])]
        for i in range(len(padded) - FILTER_BYTES + 1)
    ]
    means, spreads = [], []
    for weights in model.filters:
        activations = [weights @ patch.ravel() for patch in patches]
        ends = [
            min(start + POSITIONS, len(activations))
            for start in range(0, len(activations), POSITIONS)
        ]
        weighted_sum = sum(
            max(activations[end - POSITIONS : end]) * (end - prev_end)
            for prev_end, end in zip([0, *ends], ends)
        )
        means.append(weighted_sum / len(activations))
        spreads.append(max(activations) - means[-1])
    hidden = (
        np.array([*means, *spreads, POSITIONS / (POSITIONS + len(text))]) @ model.hidden
        + model.hidden_bias
    )
    return 1 / (1 + exp(-hidden.clip(0) @ model.output - model.bias[0]))


def make_low_quality_text(seed: int, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = random_text(seed, n_words).split()
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * n_words),
    ][seed % 3]


def make_labels_df(spark, rows: list[tuple]):
    return make_df(spark, "doc_id BIGINT, quality INT", rows)


@pytest.mark.parametrize(
    "n_bytes",
    [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 2 * POSITIONS + FILTER_BYTES - 1, 9000],
)
def test_scores_match_reference_implementation(n_bytes):
    model = random_model()
    text = np.random.default_rng(n_bytes).bytes(n_bytes)
    assert model.score(text) == pytest.approx(reference_score(model, text))


@pytest.mark.parametrize("n_bytes", [40, 5000])
def test_gradients_match_finite_differences(n_bytes):
    model = random_model()
    rng = np.random.default_rng(2)
    text = rng.bytes(n_bytes)
    for name, weight, gradient in zip(
        model._fields, model, quality.compute_gradients(model, text, 1)
    ):
        step = 1e-7 * rng.standard_normal(weight.shape)
        loss_plus, loss_minus = (
            -log(model._replace(**{name: weight + sign * step}).score(text))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-13
        )


def test_detects_unseen_low_quality_text_even_after_clean_prefix(spark):
    rows = [
        (n, random_text(n, 20 + n) if n % 4 else make_low_quality_text(n // 4, 20 + n))
        for n in range(240)
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(240)),
        (None, 0),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    model = quality.fit_quality_model(
        make_corpus_df(spark, [*rows, (None, None)]), make_labels_df(spark, labels)
    )
    unseen_texts = [
        *(random_text(-n, 150) for n in range(1, 7)),
        *(make_low_quality_text(n, 150) for n in range(900, 906)),
    ]
    unseen_texts.append(
        f"{random_text('start', 2000)} {make_low_quality_text(1, 30_000)}"
    )
    scored_df = quality.with_quality(
        make_corpus_df(spark, list(enumerate(unseen_texts))), model
    )
    assert [
        predicted
        for _, predicted in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ] == [1] * 6 + [0] * 7


def test_scores_edge_case_rows_with_inclusive_threshold(spark):
    model = random_model()
    long_text = random_text("long", 100_000)
    docs_df = make_corpus_df(
        spark, [(1, None), (2, ""), (3, long_text), (3, long_text), (None, "é")]
    )
    scored_df = quality.with_quality(
        with_clashing_columns(docs_df, "score", "predicted"),
        model,
        threshold=model.score(b""),
    )
    rows = records(scored_df)
    assert len(rows) == 5 and all(
        row["predicted"] == 1 for row in rows if not row["text"]
    )
    assert all(
        row["score"] == pytest.approx(model.score((row["text"] or "").encode()))
        for row in rows
    )


@pytest.mark.parametrize(
    "labels, share", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    model = quality.fit_quality_model(
        make_corpus_df(spark, [(1, "one"), (2, None)]), make_labels_df(spark, labels)
    )
    assert model.score(b"") == model.score(b"anything") == pytest.approx(share)
