"""Substring deduplication by hashing lines or paragraphs.

Each unit is lowercased, whitespace-normalised and grouped by its 128-bit digest across the corpus. Passages
are often pasted into the middle of a line, so long lines are split further by content-defined chunking: each
window is split at the sentence ending with the lowest hash or, if it has none, after the word with the lowest
hash. Boundaries depend only on nearby words, so copies of a passage are split identically except for at most
``max_unit_words`` words at either end. With the defaults, every duplicate of 50 or more words is detected,
provided its line breaks are in the same positions. Duplicate whole lines are removed regardless of length.
"""

from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    posexplode,
)
from xxhash import xxh3_128_digest

from darkhour.llm.documents import pack_documents, unpack_documents, to_utf8_bytes
from darkhour.operators.rows import first_per_key

_SENTENCE_TERMINATORS = np.array([ord(mark) for mark in ".!?"])
# Larger than any word hash, so line endings take priority over sentence endings, and those over other words.
_PRIORITY_STEP = 1 << 32
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class TextUnits:
    """A text's normalised words and their offsets. Unit i is ``words[bounds[i] : bounds[i + 1]]``.

    ``line_bounds`` holds the line or paragraph boundaries before chunking.
    """

    text: str
    words: list[bytes]
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    line_bounds: np.ndarray

    def digests(self, min_words: int) -> list[bytes]:
        """Hash each unit, then each short line. A trailing newline distinguishes whole lines from identical chunks."""
        units = [
            b" ".join(self.words[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]
        lines = [
            b" ".join(self.words[start:end]) + b"\n"
            for start, end in self._short_lines(min_words).tolist()
        ]
        return list(map(xxh3_128_digest, units + lines))

    def without_repeats(
        self, first_occurrences: list[int], min_words: int
    ) -> tuple[str | None, list[tuple[int, int]]]:
        """Return the deduplicated text (None if unchanged) and the removed spans.

        ``first_occurrences`` holds indices into the digests; all other entries are duplicates. Duplicate short
        lines are always removed, and runs of duplicate units are removed if they span at least ``min_words`` words.
        """
        n_units = len(self.bounds) - 1
        short_lines = self._short_lines(min_words)
        is_duplicate = np.ones(n_units + len(short_lines), bool)
        is_duplicate[first_occurrences] = False
        runs = self.bounds[_find_true_runs(is_duplicate[:n_units])].tolist()
        long_runs = [(start, end) for start, end in runs if end - start >= min_words]
        is_removed = np.zeros(len(self.words), bool)
        for start, end in long_runs + short_lines[is_duplicate[n_units:]].tolist():
            is_removed[start:end] = True
        spans = [
            self._span(start, end)
            for start, end in _find_true_runs(is_removed).tolist()
        ]
        offsets = [0, *(offset for span in spans for offset in span), len(self.text)]
        return (
            "".join(
                self.text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            if spans
            else None
        ), spans

    def _short_lines(self, min_words: int) -> np.ndarray:
        """Return the (start, end) word ranges of lines under ``min_words``. Other lines already qualify as long runs."""
        lines = np.column_stack([self.line_bounds[:-1], self.line_bounds[1:]])
        return lines[np.diff(self.line_bounds) < min_words]

    def _span(self, start: int, end: int) -> tuple[int, int]:
        """Return the character span of a word range plus whitespace on one side, excluding the side with more newlines."""
        gap_start = self.ends[start - 1] if start else 0
        if end == len(self.words):
            return gap_start, len(self.text)
        newlines_before = self.text.count("\n", gap_start, self.starts[start])
        if start and newlines_before < self.text.count(
            "\n", self.ends[end - 1], self.starts[end]
        ):
            return gap_start, self.ends[end - 1]
        return self.starts[start], self.starts[end]


def split_units(
    content: bytes, paragraphs: bool, max_unit_words: int | None
) -> TextUnits:
    """Split a text into lines or paragraphs, chunking any that are longer than ``max_unit_words`` words."""
    text = content.decode(errors="replace")
    words = text.lower().encode().split()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts, ends = _find_true_runs(
        (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    ).T
    is_unit_end = np.ones(len(words), bool)
    is_unit_end[:-1] = (
        np.diff(np.searchsorted(np.flatnonzero(code_points == 0x0A), starts))
        > paragraphs
    )
    line_bounds = np.append(0, np.flatnonzero(is_unit_end) + 1)

    if max_unit_words and len(words) > max_unit_words:
        priority = np.fromiter(map(crc32, words), np.int64, len(words))
        priority[
            (code_points[ends - 1] == _SENTENCE_TERMINATORS[:, None]).any(axis=0)
        ] -= _PRIORITY_STEP
        priority[is_unit_end] = -2 * _PRIORITY_STEP
        # A word ends a unit if it has the minimum priority value in any window of max_unit_words words.
        window_minima = sliding_window_view(
            priority, len(words) - max_unit_words + 1
        ).min(axis=0)
        padding = np.full(max_unit_words - 1, -2 * _PRIORITY_STEP)
        is_unit_end = priority == sliding_window_view(
            np.concatenate([padding, window_minima, padding]), len(words)
        ).max(axis=0)
    return TextUnits(
        text,
        words,
        starts,
        ends,
        np.append(0, np.flatnonzero(is_unit_end) + 1),
        line_bounds,
    )


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rank: Column | None = None,
    paragraphs: bool = False,
    max_unit_words: int | None = 15,
    min_words: int = 20,
) -> DataFrame:
    """Keep the first occurrence of each unit and remove later ones, both within and across documents.

    Occurrences are ordered by ``rank`` if given, then by id (nulls last for both), then by position.
    Duplicate whole lines or paragraphs are always removed. Duplicate chunks are removed only when adjacent
    ones total at least ``min_words`` words, which preserves common phrases in otherwise unique sentences. With
    ``max_unit_words=None`` and ``min_words=1`` this is plain line or paragraph deduplication.

    All rows and columns are returned. The text column is overwritten, and ``removed`` is added or replaced with
    the removed spans as zero-based, half-open (start, end) code point offsets into the original text. Null or
    blank text is unchanged. Rows with the same id and text are treated as one document and get the same result.
    Empty input returns an empty DataFrame.
    """

    @arrow_udf("array<binary>")
    def digests_udf(texts: pa.Array) -> pa.Array:
        digests = [
            split_units(text.as_py(), paragraphs, max_unit_words).digests(min_words)
            for text in texts
        ]
        return pa.array(digests, pa.list_(pa.binary()))

    @arrow_udf("text STRING, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>")
    def deduplicate_udf(texts: pa.Array, first_occurrences: pa.Array) -> pa.Array:
        results = [
            split_units(text.as_py(), paragraphs, max_unit_words).without_repeats(
                positions, min_words
            )
            for text, positions in zip(
                texts, first_occurrences.to_numpy(zero_copy_only=False)
            )
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "removed": _SPANS_TYPE})
        )

    rank_cols = {} if rank is None else {"rank": rank}
    documents = pack_documents(docs, id_col, text_col, **rank_cols)
    text = col("row")[text_col]
    units = documents.select(
        "key",
        *rank_cols,
        posexplode(digests_udf(to_utf8_bytes(text))).alias("place", "digest")
    )
    # Each task shuffles only its first occurrence of a unit, so a line found on every page doesn't become a hot key.
    first_occurrences = (
        first_per_key(
            units, ["digest"], *map(asc_nulls_last, rank_cols), "key", "place"
        )
        .groupBy("key")
        .agg(collect_list("place").alias("firsts"))
    )
    result = deduplicate_udf(to_utf8_bytes(text), coalesce("firsts", array()))
    deduplicated = documents.join(first_occurrences, "key", "left").withColumn(
        "result", result
    )
    return unpack_documents(
        deduplicated,
        {text_col: coalesce("result.text", text), "removed": col("result.removed")},
    )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the (start, end) indices of each run of consecutive True values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
