"""Language identification using a small byte-level convolutional network (based on Kim, EMNLP 2014).

Lowercased text is split into fixed-length windows. Each window's byte embeddings are convolved with filters
of several widths, max-pooled, and passed to a softmax classifier. The prediction for a text is the mean
of its window probabilities, weighted by the number of bytes in each window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lower, when

from darkhour.llm.documents import empty_if_null, to_utf8_bytes
from darkhour.llm.sampling import sample_labelled_texts

UNDETERMINED = "und"

FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8
POSITIONS = 64
# Adjacent windows overlap so that the widest filter is applied at every position in the text.
WINDOW_BYTES = POSITIONS + max(FILTER_WIDTHS) - 1
# Windows per batch, chosen so that the activations fit in one CPU core's cache.
BATCH_WINDOWS = 64

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and network weights. Narrower filters are right-padded with zeros to the maximum width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and filter activations, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ].swapaxes(0, 1)
        activations = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, activations.reshape(POSITIONS, len(windows), -1)

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each row of pooled activations."""
        logits = pooled @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def identify(self, text: bytes) -> tuple[str, float]:
        """Return the most likely language of a lowercased text and its probability."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        windows = sliding_window_view(
            np.frombuffer(text + bytes(WINDOW_BYTES - 1), np.uint8), WINDOW_BYTES
        )
        windows = windows[::POSITIONS]
        scores = np.zeros(len(self.languages))
        for start in range(0, len(windows), BATCH_WINDOWS):
            batch = windows[start : start + BATCH_WINDOWS]
            scores += np.count_nonzero(batch, axis=1) @ self.classify(
                self.convolve(batch)[1].max(axis=0)
            )
        return self.languages[scores.argmax()], float(scores.max() / scores.sum())


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    max_documents: int = 4000,
    max_bytes: int = 16_000_000,
    filters_per_width: int = 16,
    steps: int = 1000,
    learning_rate: float = 0.02,
) -> LanguageModel:
    """Train on a language-balanced sample of labelled texts, limited by ``max_documents`` and ``max_bytes``.

    Rows with no id, no label or no letters are ignored. If no rows remain, the model has no languages.
    """
    texts_df = docs.where(col(text_col).rlike(_LETTER_PATTERN)).select(
        id_col, lower(text_col)
    )
    examples = sample_labelled_texts(
        texts_df,
        docs.select(id_col, col(label_col).cast("string")),
        max_documents,
        max_bytes,
    )
    languages, labels = np.unique(
        [example.label for example in examples], return_inverse=True
    )

    rng = np.random.default_rng(0)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = (
        np.arange(max(FILTER_WIDTHS) * EMBEDDING_SIZE)[:, None]
        < widths * EMBEDDING_SIZE
    )
    model = LanguageModel(
        languages.tolist(),
        embedding=0.3 * rng.standard_normal((256, EMBEDDING_SIZE), np.float32),
        filters=0.2 * rng.standard_normal(filter_mask.shape, np.float32) * filter_mask,
        dense=np.zeros((len(widths), len(languages)), np.float32),
        bias=np.zeros(len(languages), np.float32),
    )
    if len(languages) < 2:
        return model

    weights = (model.embedding, model.filters, model.dense, model.bias)
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=BATCH_WINDOWS)
        windows = _sample_windows(
            [examples[index].text for index in batch_indices], rng
        )
        # Adam update, with the learning rate decaying linearly to zero.
        step_size = (
            learning_rate
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, compute_gradients(model, windows, labels[batch_indices]), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        model.filters[~filter_mask] = 0
    return model


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` (predicted language) and ``score`` (probability) columns.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically. Every row, including duplicates, is classified independently
    on its full text without a shuffle. Empty input produces empty output.
    """

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def identify(texts: pa.Array) -> pa.Array:
        predictions = [model.identify(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    prediction = identify(
        to_utf8_bytes(
            when(empty_if_null(text_col).rlike(_LETTER_PATTERN), lower(text_col))
        )
    )
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the mean cross-entropy with respect to the embedding, filters, dense layer and bias."""
    patches, activations = model.convolve(windows)
    pooled = activations.max(axis=0)
    grad_logits = model.classify(pooled)
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits /= len(labels)

    grad_activations = np.zeros_like(activations)
    np.put_along_axis(
        grad_activations,
        activations.argmax(axis=0)[None],
        (grad_logits @ model.dense.T)[None],
        axis=0,
    )
    grad_patches = (grad_activations @ model.filters.T).reshape(-1, EMBEDDING_SIZE)
    patch_bytes = (
        sliding_window_view(windows, max(FILTER_WIDTHS), axis=1).swapaxes(0, 1).ravel()
    )
    grad_embedding = np.stack(
        [np.bincount(patch_bytes, column, minlength=256) for column in grad_patches.T],
        axis=1,
    )
    grad_filters = np.tensordot(patches, grad_activations, axes=([0, 1], [0, 1]))
    return grad_embedding, grad_filters, pooled.T @ grad_logits, grad_logits.sum(axis=0)


def _sample_windows(texts: list[bytes], rng: np.random.Generator) -> np.ndarray:
    """Sample one random window per text. About half are truncated to simulate short texts and final windows."""
    lengths = np.minimum(rng.integers(8, 2 * WINDOW_BYTES, len(texts)), WINDOW_BYTES)
    starts = rng.integers(
        np.maximum(np.array([len(text) for text in texts]) - lengths, 0) + 1
    )
    chunks = (
        text[start : start + length]
        for text, start, length in zip(texts, starts, lengths)
    )
    padded = b"".join(chunk.ljust(WINDOW_BYTES, b"\0") for chunk in chunks)
    return np.frombuffer(padded, np.uint8).reshape(len(texts), WINDOW_BYTES)
