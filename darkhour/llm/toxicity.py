"""Toxicity scoring with sparse logistic regression, trained with FTRL-Proximal (McMahan et al., KDD 2013).

Features are hashed unigrams, bigrams and skip-grams. Word stems are also included, so the model generalises
from one form of an insult to forms not seen in training. Each feature value is the square root of its relative
frequency, so the score reflects the density of insults rather than the length of the text.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh3_64_intdigest

from darkhour.llm.documents import to_utf8_bytes
from darkhour.llm.sampling import Example, sample_labelled_texts

THRESHOLD = 0.3

HASH_BITS = 22
MAX_SKIPPED_WORDS = 2
# Stems are word prefixes in this length range, which avoids language-specific stemming rules.
MIN_STEM_LETTERS, MAX_STEM_LETTERS = 4, 7
# Frequencies are per this many words. Shorter texts are treated as this long to cap the influence of a single word.
UNIT_WORDS = 100

_WORD_PATTERN = re.compile(r"\w+")
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INTERCEPT_INDEX = 1 << HASH_BITS


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero model weights and their hash bins: typically a few hundred, and at most 2^22 + 1."""

    bins: np.ndarray
    weights: np.ndarray


class FtrlProximal:
    """Online logistic regression with per-coordinate learning rates and L1 regularisation for sparsity."""

    def __init__(self, size: int, alpha: float, beta: float, l1: float, l2: float):
        self.alpha = alpha
        self.beta = beta
        self.l1 = l1
        self.l2 = l2
        self.pull = np.zeros(size, np.float32)
        self.gradient_norm = np.zeros(size, np.float32)

    def weights(self, bins: np.ndarray) -> np.ndarray:
        """Return the current weights for the given bins."""
        z = self.pull[bins]
        denominator = (self.beta + self.gradient_norm[bins]) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / denominator

    def learn(self, bins: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one training example. ``bins`` must not contain duplicates."""
        weights = self.weights(bins)
        gradient = (_sigmoid(weights @ values) - label) * values
        old_norm = self.gradient_norm[bins]
        new_norm = np.sqrt(old_norm**2 + gradient**2)
        self.pull[bins] += gradient - (new_norm - old_norm) / self.alpha * weights
        self.gradient_norm[bins] = new_norm

    def active_bins(self) -> np.ndarray:
        """Return the bins with non-zero weights."""
        return np.flatnonzero(np.abs(self.pull) > self.l1)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 8000,
    max_bytes: int = 24_000_000,
    epochs: int = 4,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 3.0,
    l2: float = 0.0,
) -> ToxicityModel:
    """Train on a class-balanced sample of labelled texts, capped by ``max_documents`` and ``max_bytes``.

    Labels other than 0 and 1, and labels with no matching document, are ignored. If the sample is empty
    or has no toxic examples, the model scores every text near zero.
    """
    valid_labels = labels.select(
        id_col, col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    valid_labels = valid_labels.join(docs.select(id_col), id_col, "left_semi")
    examples = sample_labelled_texts(
        docs.select(id_col, text_col), valid_labels, max_documents, max_bytes
    )
    if not any(example.label for example in examples):
        return ToxicityModel(np.array([_INTERCEPT_INDEX]), np.array([-10.0]))

    scale = _log_count_ratios(examples)
    vectors = [
        (*_scaled_features(example.text, scale), example.label) for example in examples
    ]
    learner = FtrlProximal(_INTERCEPT_INDEX + 1, alpha, beta, l1, l2)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        rng.shuffle(vectors)
        for bins, values, label in vectors:
            learner.learn(bins, values.astype(np.float32), label)

    bins = np.union1d(learner.active_bins(), [_INTERCEPT_INDEX])
    return ToxicityModel(
        bins,
        learner.weights(bins) * scale[bins]
        + (bins == _INTERCEPT_INDEX) * _prior_correction(examples),
    )


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold, otherwise 0).

    Every row, including duplicates, is scored independently on its full text. Null or empty text is scored
    using only the intercept. No shuffle is required, and empty input returns an empty DataFrame.
    """
    scored = docs.withColumn("score", _score(docs, model, text_col))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, including duplicates, with all columns unchanged."""
    return docs.where(_score(docs, model, text_col) < threshold)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sparse feature vector as distinct hash bins and their values, with the intercept last."""
    words = _WORD_PATTERN.findall(text.decode(errors="replace").lower())
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    pair_hashes = [
        (word_hashes[:-gap] * _HASH_MULTIPLIER + word_hashes[gap:] + gap)
        * _HASH_MULTIPLIER
        for gap in range(1, MAX_SKIPPED_WORDS + 2)
    ]
    feature_bins = (
        np.concatenate([word_hashes, *pair_hashes, *_stem_hashes(words)])
        >> (64 - HASH_BITS)
    ).astype(np.int32)
    bins, counts = np.unique(feature_bins, return_counts=True)
    values = np.sqrt(counts * (UNIT_WORDS / max(len(word_hashes), UNIT_WORDS)))
    return np.append(bins, np.int32(_INTERCEPT_INDEX)), np.append(values, 1).astype(
        np.float32
    )


def _stem_hashes(words: list[str]) -> Iterator[np.ndarray]:
    """Yield the stem hashes for each stem length, skipping words shorter than that length."""
    prefixes = (
        np.array(words, f"U{MAX_STEM_LETTERS}")
        .view(np.uint32)
        .reshape(-1, MAX_STEM_LETTERS)
    )
    hashes = np.zeros(len(words), np.uint64)
    for length, code_points in enumerate(prefixes.T, start=1):
        hashes = (hashes + code_points) * _HASH_MULTIPLIER
        if length >= MIN_STEM_LETTERS:
            yield hashes[code_points > 0]


def _score(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.bins, model.weights)
    )

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        weights = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
        weights.put(*broadcast_model.value)
        logits = [
            weights[bins] @ values
            for bins, values in (features(text.as_py()) for text in texts)
        ]
        return pa.array(_sigmoid(np.array(logits, np.float64)))

    return score_udf(to_utf8_bytes(text_col))


def _log_count_ratios(examples: list[Example]) -> np.ndarray:
    """Return each feature's toxic-to-clean log-count ratio, floored at zero (based on Wang and Manning, ACL 2012).

    Scaling by these ratios slows learning for common words and prevents polite words from offsetting insults.
    """
    clean, toxic = totals = np.zeros((2, _INTERCEPT_INDEX + 1), np.float32)
    for example in examples:
        bins, values = features(example.text)
        totals[example.label, bins] += values
    clean *= toxic[_INTERCEPT_INDEX] / max(clean[_INTERCEPT_INDEX], 1)
    totals += 0.5
    np.log(totals, out=totals)
    ratios = np.maximum(toxic - clean, 0)
    ratios[_INTERCEPT_INDEX] = 1
    return ratios


def _scaled_features(text: bytes, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return only the non-zero scaled features, as float16, because the whole sample is held in memory."""
    bins, values = features(text)
    values *= scale[bins]
    return bins[values > 0], values[values > 0].astype(np.float16)


def _prior_correction(examples: list[Example]) -> float:
    """Return the intercept offset that corrects for sampling the two classes at different rates."""
    sample_counts = Counter(example.label for example in examples)
    sampling_rates = {
        example.label: sample_counts[example.label] / example.class_size
        for example in examples
    }
    return float(np.log(sampling_rates.get(0, 1) / sampling_rates[1]))


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -60, 60)))
