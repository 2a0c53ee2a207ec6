"""Main-text extraction using maximum subsequence segmentation (based on Pasternack and Roth, WWW 2009).

Words have positive scores and tags have negative scores. The main content is the contiguous token span with the
highest total. Weights are learned from pages that label their content with an article or main element.

Words in likely boilerplate, such as menus or adverts, have one weight per hint: the fraction of such words that
were content on the labelled pages. Only the maximum subarray search determines the content boundaries. Since a span
cannot skip embedded boilerplate, low-weight hinted words between content words are removed afterwards.
"""

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from darkhour.llm.documents import to_utf8_bytes
from darkhour.llm.html_tokens import (
    FURNITURE,
    HINTED_WORD_KINDS,
    INLINE_TAGS,
    INNER_LAYOUT,
    TOKEN_KINDS,
    LINK_WORD,
    PROSE_TAGS,
    TITLE_WORD,
    WORD,
    WORD_KINDS,
    Token,
    tokenise,
)
from darkhour.llm.sampling import sample_labelled_texts

# Starting weights for training, and defaults for kinds absent from the labelled pages. A plain word has weight 1.
INITIAL_WEIGHTS = {
    kind: -0.25 if kind in INLINE_TAGS | PROSE_TAGS else -2.0 for kind in TOKEN_KINDS
}
INITIAL_WEIGHTS |= {
    WORD: 1.0,
    LINK_WORD: 0.25,
    TITLE_WORD: 5.0,
    FURNITURE: -0.25,
    INNER_LAYOUT: -0.05,
}
INITIAL_WEIGHTS |= dict.fromkeys(HINTED_WORD_KINDS.values(), 0.0)

# Smoothing prior: the pseudocount of non-content words for each hint.
_PRIOR_WORDS = 100
_CONTENT_TAG_PATTERN = r"(?i)<(?:article|main)[\s>]"
_KIND_TO_INDEX = {kind: index for index, kind in enumerate(TOKEN_KINDS)}
_IS_WORD = np.isin(TOKEN_KINDS, WORD_KINDS)
_IS_HINTED = np.isin(TOKEN_KINDS, list(HINTED_WORD_KINDS.values()))
_IS_MARKUP = ~_IS_WORD | np.equal(TOKEN_KINDS, LINK_WORD)
_IS_BORDER = np.isin(TOKEN_KINDS, ["article", "main"])
_LOWEST = np.where(_IS_WORD, 0.01, -np.inf)
_HIGHEST = np.where(_IS_WORD, 1.0, -0.01)


class _TrainingExample(NamedTuple):
    """The token kinds, token counts and content indices of a labelled page.

    ``unhinted_kinds`` treats hinted words outside the labelled element as plain words.
    """

    kinds: np.ndarray
    unhinted_kinds: np.ndarray
    amounts: np.ndarray
    content: list[int]


def fit_token_weights(
    pages: DataFrame,
    id_col: str = "page_id",
    html_col: str = "html",
    max_pages: int = 3000,
    max_bytes: int = 16_000_000,
    epochs: int = 3,
) -> dict[str, float]:
    """Learn token weights from a sample of labelled pages, limited by ``max_pages`` and ``max_bytes``.

    Weights for hinted words are estimated from counts. Tag and link weights then get a passive-aggressive update
    whenever a page's predicted span differs from its labelled span. To enforce a margin, word counts are halved
    inside the labelled span and doubled outside it. A final phase ignores hints outside the labelled element to
    learn the penalty for crossing an article or main boundary. Returns the initial weights if no page is labelled.
    """
    labelled_df = pages.where(col(html_col).rlike(_CONTENT_TAG_PATTERN)).select(
        id_col, html_col
    )
    sample = sample_labelled_texts(
        labelled_df, labelled_df.select(id_col, lit(0)), max_pages, max_bytes
    )
    examples = [
        example
        for page in sample
        if (
            example := _build_training_example(
                tokenise(page.text.decode(errors="replace"))
            )
        )
    ]

    content_counts = np.zeros(len(TOKEN_KINDS))
    total_counts = np.zeros(len(TOKEN_KINDS))
    for kinds, _, counts, content_indices in examples:
        content_counts += np.bincount(
            kinds[content_indices], counts[content_indices], len(TOKEN_KINDS)
        )
        total_counts += np.bincount(kinds, counts, len(TOKEN_KINDS))
    weights = np.where(
        _IS_HINTED,
        content_counts / (total_counts + _PRIOR_WORDS),
        [INITIAL_WEIGHTS[kind] for kind in TOKEN_KINDS],
    )
    weight_history = [weights]
    for example in examples * epochs:
        weight_history.append(_update_weights(weight_history[-1], example, _IS_MARKUP))
    # Average over the last epoch to smooth out conflicting examples.
    weights = np.mean(weight_history[-len(examples) :], axis=0)
    # Tune the boundary weights last, otherwise the other tag weights would not generalise to unlabelled pages.
    for example in examples * epochs:
        weights = _update_weights(
            weights, example._replace(kinds=example.unhinted_kinds), _IS_BORDER
        )
    return dict(zip(TOKEN_KINDS, weights.tolist()))


def with_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = INITIAL_WEIGHTS,
    html_col: str = "html",
) -> DataFrame:
    """Add or replace a ``text`` column containing the main text extracted from each full page.

    Whitespace within a block is collapsed to single spaces, and blocks are separated by a blank line. Null, empty
    and boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort basis, and ties
    go to the first span. Rows are processed independently without a shuffle, and empty input produces empty output.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(html.as_py().decode(errors="replace"), weights)
                for html in html_batch
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract(to_utf8_bytes(html_col)))


def extract_main_text(html: str, weights: Mapping[str, float]) -> str:
    """Return the text of the page's highest-scoring token span."""
    tokens = tokenise(html)
    start, end = find_max_subarray(
        np.array([weights[token.kind] * token.amount for token in tokens])
    )
    content_tokens = _remove_inner_boilerplate(tokens[start:end], weights)
    text_groups = groupby(
        (token.text for token in content_tokens), key=lambda text: text is not None
    )
    blocks = (
        " ".join("".join(texts).split()) for is_block, texts in text_groups if is_block
    )
    return "\n\n".join(filter(None, blocks))


def find_max_subarray(scores: np.ndarray) -> tuple[int, int]:
    """Return the (start, end) of the maximum-sum subarray in linear time. Ties go to the earliest end."""
    prefix_sums = np.concatenate([[0], scores.cumsum()])
    end = int((prefix_sums - np.minimum.accumulate(prefix_sums)).argmax())
    return int(prefix_sums[: end + 1].argmin()), end


def _remove_inner_boilerplate(
    tokens: list[Token], weights: Mapping[str, float]
) -> list[Token]:
    is_boilerplate = [
        bool(token.hint) and weights[HINTED_WORD_KINDS[token.hint.word]] < 0.5
        for token in tokens
    ]
    content_indices = [
        index for index in _word_indices(tokens) if not is_boilerplate[index]
    ] or [0]
    return [
        token
        for index, token in enumerate(tokens)
        if not (
            is_boilerplate[index] and content_indices[0] < index < content_indices[-1]
        )
    ]


def _word_indices(tokens: list[Token]) -> list[int]:
    return [
        index
        for index, token in enumerate(tokens)
        if token.amount and _IS_WORD[_KIND_TO_INDEX[token.kind]]
    ]


def _build_training_example(tokens: list[Token]) -> _TrainingExample | None:
    """Build a training example from the page's article or main element, or return None if neither is usable.

    Hinted words in the element, such as an article's comments, count as content only if it has no plain words.
    """
    for element in ("article", "main"):
        content_indices = [
            index for index in _word_indices(tokens) if tokens[index].within == element
        ]
        if not all(tokens[index].hint for index in content_indices):
            if any(tokens[index].kind == WORD for index in content_indices):
                content_indices = [
                    index for index in content_indices if not tokens[index].hint
                ]
            kinds, counts = np.array(
                [(_KIND_TO_INDEX[token.kind], token.amount) for token in tokens]
            ).T
            is_hinted_outside = _IS_HINTED[kinds] & [
                token.within != element for token in tokens
            ]
            return _TrainingExample(
                kinds,
                np.where(is_hinted_outside, _KIND_TO_INDEX[WORD], kinds),
                counts,
                content_indices,
            )
    return None


def _update_weights(
    weights: np.ndarray, example: _TrainingExample, is_trainable: np.ndarray
) -> np.ndarray:
    kinds, _, counts, content_indices = example
    labelled_span = slice(content_indices[0], content_indices[-1] + 1)
    margin = np.full(len(kinds), 2.0)
    margin[labelled_span] = 0.5
    counts = counts * np.where(_IS_WORD[kinds], margin, 1)
    predicted_span = slice(*find_max_subarray(weights[kinds] * counts))
    feature_diff = np.subtract(
        *(
            np.bincount(kinds[span], counts[span], len(TOKEN_KINDS))
            for span in (labelled_span, predicted_span)
        )
    )
    loss = -weights @ feature_diff
    direction = feature_diff * is_trainable
    if not direction.any():
        return weights
    step_size = min(loss / (direction @ direction), 1.0)
    return np.where(
        is_trainable,
        np.clip(weights + step_size * direction, _LOWEST, _HIGHEST),
        weights,
    )
