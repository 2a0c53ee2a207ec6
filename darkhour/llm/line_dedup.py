"""Deduplication of repeated line blocks using content-defined chunking. Uses only built-in Spark functions.

A rolling hash is computed over a sliding window of line hashes, and a chunk ends wherever that hash is divisible by
the target chunk size. Boundaries depend only on content, so all copies of a block split into the same chunks
regardless of offset. Chunks that share a hash are compared byte for byte, and later occurrences are removed.

Chunk matching misses the edges of a block and blocks too short to contain a full chunk, so a second pass compares
the sliding windows in the same way. Blank lines are not counted: they are attached to the following line.
"""

from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from darkhour.llm.documents import (
    empty_if_null,
    pack_documents,
    unpack_documents,
    with_group_totals,
)
from darkhour.operators.rows import first_per_key, with_column_evaluated_once
from darkhour.sources.scratch import checkpoint

# Matches a line with its preceding blank lines and its line break. Concatenating the matches restores the text.
_LINE = r"\G\s*+\S[^\n]*+(?:\s*+\z|\n)"
_WHITE_SPACE = " \t\n\x0b\f\r"


def remove_repeated_chunks(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_lines: int = 2,
    chunk_lines: int = 4,
) -> DataFrame:
    """Remove blocks of at least ``min_lines`` lines that occur earlier in the corpus, by document and then position.

    Blocks are duplicates if they are byte-identical after trimming surrounding whitespace. The earlier block
    must end before the later one starts, so a long run of identical lines keeps its first ``min_lines`` lines.
    ``chunk_lines`` is the average chunk size in lines; it affects performance but not the result.

    All rows and columns are preserved. The text column is overwritten, and ``removed`` is added or replaced
    with the ranges of consecutive removed lines as (first_line, n_lines), indexing non-blank lines from 0.
    Texts that are null, blank or shorter than ``min_lines`` lines are unchanged. Null ids sort last, and rows
    with the same id and text are treated as one document and get the same result. Empty input gives empty output.
    """
    if min_lines < 2:
        raise ValueError("A block has at least two lines.")
    packed = pack_documents(docs, id_col, text_col, text=empty_if_null(text_col))
    candidates = _find_duplicate_candidates(
        _with_lines(packed, col("text")), min_lines, chunk_lines
    )
    # This is the only shuffle of the full text. The comparison and removal steps reuse its output.
    texts = first_per_key(packed.select("key", "text"), ["key"], "key")
    chunk_duplicates = with_column_evaluated_once(
        _later_copies(candidates, texts, "chunks"),
        "settled",
        _window_starts("chunks", min_lines),
    )
    unresolved_windows = transform(
        array_except("windows.place", "settled"),
        lambda place: _span(place, lit(min_lines)),
    )
    remaining_candidates = chunk_duplicates.select(
        "key", "chunks", unresolved_windows.alias("windows")
    )
    duplicate_spans = _later_copies(
        remaining_candidates, texts, "windows", may_overlap=True
    )
    duplicate_spans = duplicate_spans.select(
        "key", concat("chunks", "windows").alias("cut")
    )

    annotated = _with_lines(
        texts.join(duplicate_spans, "key", "left"),
        expr("IF(size(cut) > 0, text, NULL)"),
    )
    duplicate_indices = coalesce(_window_starts("cut", 1), array())
    annotated = with_column_evaluated_once(
        annotated, "cut_lines", sort_array(array_distinct(duplicate_indices))
    )
    retained_indices = array_except(
        transform("lines", lambda _, index: index), "cut_lines"
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), ""
    )
    removed_ranges = _group_consecutive_lines(col("cut_lines"))
    results = annotated.select(
        "key",
        when(size("cut") > 0, deduplicated_text).otherwise(col("text")),
        removed_ranges,
    )
    # Shuffle the remaining columns separately, with an empty or null placeholder instead of the text.
    text_placeholder = col("row")[text_col]
    passthrough = packed.select(
        "key",
        col("row").withField(text_col, F.left(text_placeholder, lit(0))).alias("row"),
    )
    return unpack_documents(
        passthrough.join(results.toDF("key", "text", "removed"), "key"),
        {text_col: concat(text_placeholder, "text"), "removed": col("removed")},
    )


def _find_duplicate_candidates(
    df: DataFrame, min_lines: int, chunk_lines: int
) -> DataFrame:
    """Return (key, chunks, windows) with each document's (place, n_lines) spans whose hash is not unique."""

    def rolling_hash(_: Column, place: Column) -> Column:
        """Compute a cyclic polynomial hash, rotating each line hash by its window offset. Null for a partial window."""
        hashes = [get("hashes", place + offset) for offset in range(min_lines)]
        rotated = (
            shiftleft(h, offset).bitwiseOR(shiftrightunsigned(h, 64 - offset))
            for offset, h in enumerate(hashes)
        )
        return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

    def build_hashed_span(is_chunk: bool, span: Column, content_hash: Column) -> Column:
        return struct(
            lit(is_chunk).alias("is_chunk"),
            span.alias("span"),
            content_hash.alias("hash"),
        )

    def build_chunk(start: Column, end: Column) -> Column:
        hashed_span = build_hashed_span(
            True,
            _span(start, end - start),
            xxhash64(_slice_by_index("hashes", start, end - start)),
        )
        return when(end - start >= min_lines, hashed_span)

    hashed_docs = with_column_evaluated_once(
        df, "hashes", transform("lines", lambda line: xxhash64(_trim_whitespace(line)))
    )
    hashed_docs = with_column_evaluated_once(
        hashed_docs, "rolling", array_compact(transform("hashes", rolling_hash))
    )
    chunk_ends = transform(
        "rolling",
        lambda value, place: when(value % chunk_lines == 0, place + min_lines),
    )
    hashed_docs = with_column_evaluated_once(
        hashed_docs, "ends", array_append(array_compact(chunk_ends), size("hashes"))
    )
    chunks = array_compact(zip_with(array_prepend("ends", 0), "ends", build_chunk))
    windows = transform(
        "rolling",
        lambda value, place: build_hashed_span(
            False, _span(place, lit(min_lines)), value
        ),
    )
    hashed_spans = checkpoint(
        hashed_docs.select("key", inline(concat(chunks, windows)))
    )
    return checkpoint(
        with_group_totals(hashed_spans, ["hash"], "key", n_copies=(F.sum, lit(1)))
        .where("n_copies > 1")
        .groupBy("key")
        .agg(
            expr("sort_array(collect_set(IF(is_chunk, span, NULL))) AS chunks"),
            expr("sort_array(collect_set(IF(is_chunk, NULL, span))) AS windows"),
        )
    )


def _later_copies(
    suspects: DataFrame, texts: DataFrame, spans: str, may_overlap: bool = False
) -> DataFrame:
    """Filter the ``spans`` column to spans with an earlier, non-overlapping, byte-identical occurrence.

    Each task shuffles only its first occurrence of a block, and these are deduplicated in two stages to limit skew.
    Even for a block found in every document, a task receives at most about sqrt(number of tasks) copies.
    """

    def get_span_bytes(place: Column, n_lines: Column) -> Column:
        return _trim_whitespace(
            array_join(_slice_by_index("lines", place, n_lines), "")
        ).cast("binary")

    def build_candidate(span: Column) -> Column:
        """Group a span with its overlapping duplicates, since removing those would remove part of the span itself."""
        content = get_span_bytes(span.place, span.n_lines)
        protected_spans = array(span)
        if may_overlap:
            overlapping_starts = sequence(span.place + 1, span.place + span.n_lines - 1)
            duplicate_starts = F.filter(
                overlapping_starts,
                lambda place: get_span_bytes(place, span.n_lines) == content,
            )
            protected_spans = concat(
                protected_spans,
                transform(duplicate_starts, lambda place: _span(place, span.n_lines)),
            )
        return struct(
            span.place.alias("place"),
            content.alias("content"),
            protected_spans.alias("spared"),
        )

    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_docs = _with_lines(
        texts.join(suspects, "key"), when(size(spans) > 0, col("text"))
    )
    salt = pmod(F.hash("key"), lit(n_partitions)) % isqrt(n_partitions)
    candidates = split_docs.select(
        "key", salt.alias("relay"), inline(transform(spans, build_candidate))
    )
    first_occurrences = first_per_key(
        first_per_key(candidates, ["content", "relay"], "key", "place"),
        ["content"],
        "key",
        "place",
    )
    protected_by_doc = first_occurrences.groupBy("key").agg(
        flatten(collect_list("spared")).alias("spared")
    )
    return (
        suspects.join(protected_by_doc, "key", "left")
        .withColumn(spans, _exclude_spans(spans, "spared"))
        .drop("spared")
    )


def _exclude_spans(spans: str, excluded_spans: str) -> Column:
    """Return the set difference of two span arrays, packed as integers because array_except is quadratic on structs."""
    packed, packed_excluded = (
        transform(name, lambda span: span.place * 2**32 + span.n_lines)
        for name in (spans, excluded_spans)
    )
    remaining = array_except(packed, coalesce(packed_excluded, array()))
    return transform(
        remaining,
        lambda value: _span(
            shiftright(value, 32).cast("int"), (value % 2**32).cast("int")
        ),
    )


def _span(place: Column, n_lines: Column) -> Column:
    return struct(place.alias("place"), n_lines.alias("n_lines"))


def _slice_by_index(array_col: str, place: Column, n_elements: Column) -> Column:
    """Slice an array by index lookups, because F.slice inside a lambda copies the whole array on every call."""
    return transform(
        sequence(place, place + n_elements - 1), lambda index: get(array_col, index)
    )


def _window_starts(spans: str, n_lines: int) -> Column:
    """Return the start index of every window of ``n_lines`` lines that fits entirely within one of the spans."""
    return flatten(
        transform(
            spans,
            lambda span: sequence(span.place, span.place + span.n_lines - n_lines),
        )
    )


def _with_lines(df: DataFrame, text: Column) -> DataFrame:
    return with_column_evaluated_once(
        df, "lines", regexp_extract_all(empty_if_null(text), lit(_LINE), 0)
    )


def _group_consecutive_lines(line_numbers: Column) -> Column:
    """Group ascending line numbers into consecutive ranges of (first_line, n_lines)."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            line_numbers,
            lambda line, place: ~get(line_numbers, place + step).eqNullSafe(
                line + step
            ),
        )

    def build_range(first: Column, last: Column) -> Column:
        return struct(first.alias("first_line"), (last - first + 1).alias("n_lines"))

    return zip_with(find_boundaries(-1), find_boundaries(1), build_range)


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(_WHITE_SPACE))
