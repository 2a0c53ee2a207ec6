"""Document quality classification with a byte-level convolutional network (based on Zhang, Zhao and LeCun, NIPS 2015).

Each text is split into overlapping chunks that cover all of it. Learned filters are convolved over each chunk's byte
embeddings and max-pooled. The mean and maximum across chunks are then combined into one probability: the mean
captures the text's typical content, and the maximum captures features that occur anywhere in it. A small gap
between the two indicates that a long text is repetitive.
"""

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from darkhour.llm.documents import to_utf8_bytes
from darkhour.llm.model_files import load_arrays, save_arrays
from darkhour.llm.sampling import Example, sample_labelled_texts

THRESHOLD = 0.3

FILTER_BYTES = 5
EMBEDDING_SIZE = 8
POSITIONS = 128
# Adjacent chunks overlap so that filters also cover byte sequences that cross a chunk boundary.
CHUNK_BYTES = POSITIONS + FILTER_BYTES - 1
# Chunks per block, sized so that a block's activations fit in one CPU core's cache.
BLOCK_CHUNKS = 32


class QualityModel(NamedTuple):
    """Network weights, ordered from the byte embedding to the output layer."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations with shape (filters, chunks, positions)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        patches = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_SIZE, axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return (self.filters @ patches.reshape(len(chunks) * POSITIONS, -1).T).reshape(
            -1, len(chunks), POSITIONS
        )

    def combine(self, features: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the hidden activations and output probability for a text's summary features."""
        hidden = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return hidden, float(
            0.5 + 0.5 * np.tanh((hidden @ self.output + self.bias[0]) / 2)
        )

    def score(self, text: bytes) -> float:
        """Return the probability that a text is high quality, materializing one block of chunks at a time."""
        mean, maximum = 0.0, -np.inf
        for chunks, chunk_weights in _iter_chunk_blocks(text):
            pooled = self.convolve(chunks).max(axis=2)
            mean = mean + pooled @ chunk_weights
            maximum = np.maximum(maximum, pooled.max(axis=1))
        return self.combine(_build_summary_features(mean, maximum, text))[1]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = 5000,
    max_bytes: int = 16_000_000,
    **train_kwargs,
) -> QualityModel:
    """Train on up to ``max_documents`` full texts totalling at most ``max_bytes``, passing other options to ``train``.

    Labels are 1 for high quality and 0 for low quality. Rows with any other label or a null id are ignored.
    """
    valid_labels = labels.select(id_col, col(label_col).cast("int")).where(
        col(label_col).isin(0, 1)
    )
    return train(
        sample_labelled_texts(
            docs.select(id_col, text_col), valid_labels, max_documents, max_bytes
        ),
        **train_kwargs,
    )


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score``, the probability of high quality, and ``predicted``: 1 if score >= threshold, otherwise 0.

    Existing columns with these names are replaced. A null text is scored as an empty one, a single chunk of padding.
    Every row, including duplicates, is scored independently on its full text, so no shuffle is needed.
    Empty input gives empty output.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    score = score_texts(to_utf8_bytes(text_col))
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save a model to a new path so that later crawls can be scored with identical weights."""
    save_arrays(spark, model._asdict(), path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load the model saved at ``path``."""
    return QualityModel(
        *load_arrays(spark, path, QualityModel._fields, "quality model")
    )


def train(
    examples: list[Example],
    n_filters: int = 48,
    n_hidden: int = 16,
    steps: int = 500,
    batch_size: int = 24,
    learning_rate: float = 0.01,
    prior_strength: float = 2.0,
) -> QualityModel:
    """Train the network with Adam. If either class is missing, the model always predicts the smoothed positive rate.

    Batches are class-balanced, and the output bias is then shifted by the log odds of the true class distribution.
    A zero-mean prior (L2 regularization) shrinks the weights, and its effect weakens as the number of examples grows.
    """
    rng = np.random.default_rng(0)
    model = QualityModel(
        embedding=0.3 * rng.standard_normal((256, EMBEDDING_SIZE), np.float32),
        filters=0.2
        * rng.standard_normal((n_filters, FILTER_BYTES * EMBEDDING_SIZE), np.float32),
        hidden=0.1 * rng.standard_normal((2 * n_filters + 1, n_hidden)),
        hidden_bias=np.full(n_hidden, 0.5),
        output=np.zeros(n_hidden),
        bias=np.zeros(1),
    )
    examples_by_label = [
        [example for example in examples if example.label == label] for label in (0, 1)
    ]
    n_minority = min(map(len, examples_by_label))
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in model]
    for step in range(1, steps + 1 if n_minority else 0):
        batch = [
            group[index]
            for group in examples_by_label
            for index in rng.integers(len(group), size=batch_size // 2)
        ]
        grads_by_weight = zip(
            *(
                compute_gradients(model, example.text, example.label)
                for example in batch
            )
        )
        step_size = (
            learning_rate
            * (1 - step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, example_grads, (first_moment, second_moment) in zip(
            model, grads_by_weight, moments
        ):
            gradient = (
                sum(example_grads) / len(batch)
                + (weight.ndim > 1) * prior_strength / len(examples) * weight
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    n_negative, n_positive = (
        group[0].class_size if group else 0 for group in examples_by_label
    )
    return model._replace(bias=model.bias + log((n_positive + 1) / (n_negative + 1)))


def compute_gradients(
    model: QualityModel, text: bytes, label: int
) -> tuple[np.ndarray, ...]:
    """Return one text's cross-entropy gradient for each weight array. Only max-pooled activations receive gradient."""
    blocks = [
        (*_max_pool(model, chunks), chunk_weights[None])
        for chunks, chunk_weights in _iter_chunk_blocks(text)
    ]
    pooled, argmax_bytes, (chunk_weights,) = (
        np.concatenate(parts, axis=1) for parts in zip(*blocks)
    )
    features = _build_summary_features(pooled @ chunk_weights, pooled.max(axis=1), text)
    hidden, probability = model.combine(features)

    grad_logit = np.array([probability - label])
    grad_hidden = grad_logit * model.output * (hidden > 0)
    grad_mean, grad_spread = (model.hidden @ grad_hidden)[:-1].reshape(2, -1)
    grad_pooled = np.outer(grad_mean - grad_spread, chunk_weights)
    grad_pooled[np.arange(len(pooled)), pooled.argmax(axis=1)] += grad_spread
    # Accumulate the gradient for each (filter, tap, byte value) combination.
    n_taps = len(pooled) * FILTER_BYTES
    flat_indices = np.arange(n_taps).reshape(-1, 1, FILTER_BYTES) * 256 + argmax_bytes
    grad_taps = np.zeros(n_taps * 256, model.filters.dtype)
    np.add.at(
        grad_taps,
        flat_indices.ravel(),
        grad_pooled.astype(grad_taps.dtype).repeat(FILTER_BYTES),
    )
    grad_taps = grad_taps.reshape(n_taps, 256)
    grad_embedding = grad_taps.T @ model.filters.reshape(n_taps, EMBEDDING_SIZE)
    grad_filters = (grad_taps @ model.embedding).reshape(model.filters.shape)
    return (
        grad_embedding,
        grad_filters,
        np.outer(features, grad_hidden),
        grad_hidden,
        grad_logit * hidden,
        grad_logit,
    )


def _max_pool(model: QualityModel, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum activation per filter and chunk, and the input bytes that produced it."""
    activations = model.convolve(chunks)
    argmax_positions = activations.argmax(axis=2)[..., None]
    argmax_bytes = chunks[
        np.arange(len(chunks))[:, None], argmax_positions + np.arange(FILTER_BYTES)
    ]
    return (
        np.take_along_axis(activations, argmax_positions, axis=2)[..., 0],
        argmax_bytes,
    )


def _iter_chunk_blocks(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a text's chunks one block at a time, with the fraction of the text that each chunk accounts for.

    The last chunk is aligned to the end of the text, so only texts shorter than one chunk are padded.
    """
    padded = np.frombuffer(text.ljust(CHUNK_BYTES, b"\0"), np.uint8)
    n_positions = len(padded) - FILTER_BYTES + 1
    for block_start in range(0, n_positions, BLOCK_CHUNKS * POSITIONS):
        starts = np.arange(
            block_start,
            min(block_start + BLOCK_CHUNKS * POSITIONS, n_positions),
            POSITIONS,
        )
        chunks = padded[
            np.minimum(starts, n_positions - POSITIONS)[:, None]
            + np.arange(CHUNK_BYTES)
        ]
        yield chunks, np.minimum(n_positions - starts, POSITIONS) / n_positions


def _build_summary_features(
    mean: np.ndarray, maximum: np.ndarray, text: bytes
) -> np.ndarray:
    """Concatenate the mean, the spread (max - mean) and an inverse length, since fewer chunks imply less spread."""
    return np.concatenate([mean, maximum - mean, [POSITIONS / (POSITIONS + len(text))]])
