"""Detect benchmark items in documents using sliding-window SimHash. Only built-in functions are used.

1. Assign each item the largest window size for which any occurrence, at any offset, contains a full window:
   between half and all of the item's length, up to 80 words. Index its windows of that size at every offset.
2. Fingerprint documents once, in the few window sizes the items need, with a stride of a third or fifth of a window.
3. Find candidates by multi-index hashing (Norouzi et al., CVPR 2012). Fingerprints within the Hamming radius differ
   by at most a quarter of it in one of their four blocks, so probing every such block value finds them all.
4. Align the whole item with the document at each candidate position and verify it by exact weighted shingle
   containment, regardless of item length. An item shorter than a shingle is treated as a single shingle.
   Shingles shared by many items, such as task template boilerplate, get lower weights.

Words are lowercased runs of letters and digits; in scripts written without spaces, each character is a word. A copy
that differs only in case, punctuation or spacing is always detected; an edited copy is detected if one of its
windows stays within the radius.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    log1p,
    lower,
    regexp_extract_all,
)

from darkhour.llm import windows
from darkhour.llm.documents import (
    document_key,
    empty_if_null,
    pack_documents,
    unpack_documents,
    with_group_totals,
)
from darkhour.llm.key_table import MAX_BROADCAST_BYTES, KeyTable
from darkhour.operators.rows import first_per_key, with_column_evaluated_once
from darkhour.sources.scratch import checkpoint_and_coalesce, materialize_to_parquet

HAMMING_RADIUS = 7
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# An index of this many rows takes about 150 MB. A larger one is not broadcast.
MAX_INDEX_ROWS = 2_000_000

# Documents are fingerprinted in overlapping chunks to bound the size of each row of counters.
_CHUNK_WORDS = 4096

_BLOCKS, _BLOCK_BITS = 4, 16

# Unicode blocks for Thai and Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# The leading a-z is only a fast path for the most common letters.
_WORD_PATTERN = (
    rf"[a-z[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]++|[\p{{L}}\p{{N}}]"
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    radius: int = HAMMING_RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    max_index_rows: int = MAX_INDEX_ROWS,
) -> DataFrame:
    """Return the best matching passage per document and benchmark item (item_id, text); ties go to the earliest.

    The columns are (key, item_id, first_word, n_words, similarity), where ``key.id`` is the document id and
    word offsets are zero-based. Text that is null or has no words matches nothing. Duplicate rows count once.
    Even single-word items match wherever they occur, so exclude items too common to indicate leakage.
    """
    items, stats = _prepare_benchmark_items(benchmark, shingle_words)
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    probes = _with_blocks(
        windows.sliding_windows_by_tile(
            _chunk_documents(texts, stats["longest"]), stats["window_sizes"]
        )
    )
    index = _with_blocks(windows.sliding_windows_by_word(items.drop("weighted")))
    index = index.selectExpr(
        "bucket", "fingerprint AS indexed", "item", "item_words", "offset"
    )
    # Either join side can be expanded to neighbouring buckets. Expand the index if it can still be broadcast.
    n_index_rows = stats["n_windows"] * _BLOCKS
    if n_index_rows * len(_bit_flip_masks(radius)) <= max_index_rows:
        candidates = _find_candidates(
            probes, broadcast(_expand_probe_buckets(index, radius)), radius
        )
    elif n_index_rows <= max_index_rows:
        candidates = _find_candidates(
            _expand_probe_buckets(probes, radius), broadcast(index), radius
        )
    else:
        candidates = _with_document_words(
            _find_candidates(
                probes.drop("words"),
                _expand_probe_buckets(index, radius).hint("merge"),
                radius,
            ),
            texts,
        )
    weights = items.select("item", "item_id", "weighted", "total")
    weights = (
        broadcast(weights)
        if stats["n_bytes"] * shingle_words <= MAX_BROADCAST_BYTES
        else weights
    )
    passages = materialize_to_parquet(
        _score_candidates(candidates, weights, shingle_words).where(
            col("similarity") >= min_similarity
        )
    )
    return first_per_key(
        passages, ["key", "item_id"], desc("similarity"), "first_word", desc("n_words")
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **match_options,
) -> DataFrame:
    """Return (id, contaminated, matches) for every row. Accepts the options of ``find_benchmark_matches``.

    ``matches`` lists (item_id, first_word, n_words, similarity), sorted by item. Rows with null or duplicate ids
    are each evaluated on their own text. If the benchmark is empty, no rows are flagged.
    """
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, id_col, text_col, **match_options)
        .groupBy("key")
        .agg(
            expr(
                "sort_array(collect_list(struct(item_id, first_word, n_words, similarity))) AS matches"
            )
        )
    )
    return (
        pack_documents(docs, id_col, text_col)
        .join(matches_by_doc, "key", "left")
        .selectExpr("key.id", "matches IS NOT NULL", "coalesce(matches, array())")
        .toDF(id_col, "contaminated", "matches")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **match_options,
) -> DataFrame:
    """Drop rows that contain a benchmark item. All other rows, including duplicates, are returned unchanged."""
    matches = find_benchmark_matches(docs, benchmark, id_col, text_col, **match_options)
    return unpack_documents(
        KeyTable(matches.select("key")).others(pack_documents(docs, id_col, text_col))
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, shingle_words: int
) -> tuple[DataFrame, dict]:
    """Return the distinct items with their window size and shingles grouped by weight, plus summary statistics."""
    items, stats = checkpoint_and_coalesce(
        with_column_evaluated_once(
            benchmark.select("item_id", "text"), "words", _tokenize("text")
        )
        .where("size(words) > 0")
        .selectExpr(
            "xxhash64(item_id, words) AS item",
            "item_id",
            "words",
            "size(words) AS item_words",
        )
        .distinct(),
        benchmark.count(),
    )
    shingles = items.select(
        "item",
        explode(array_distinct(_shingles("words", shingle_words))).alias("shingle"),
    )
    weights = (
        with_group_totals(shingles, ["shingle"], "item", n_holders=(F.sum, lit(1)))
        # Store IDF weights as integer thousandths, so sums don't depend on summation order.
        .groupBy(
            "item",
            ceil(1000 * log1p(stats["n_rows"] / col("n_holders"))).alias("weight"),
        )
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item")
        .agg(
            expr("collect_list((weight, shingles)) AS weighted"),
            expr("sum(weight * size(shingles)) AS total"),
        )
    )
    return checkpoint_and_coalesce(
        windows.with_window_size(items.join(weights, "item")),
        stats["n_rows"],
        window_sizes="collect_set(struct(tile_words, n_tiles))",
        n_windows="coalesce(sum(item_words - window_words + 1), 0)",
        n_bytes="coalesce(sum(octet_length(array_join(words, ' '))), 0)",
        longest="coalesce(max(item_words), 0)",
    )


def _chunk_documents(texts: DataFrame, overlap: int) -> DataFrame:
    """Split documents into (key, origin, words) chunks that overlap so every passage fits entirely in one."""
    stride = _CHUNK_WORDS * (4 * overlap // _CHUNK_WORDS + 1)
    return (
        texts.select("key", _tokenize("text").alias("words"))
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {overlap} - 1, 0), {stride})) AS origin",
        )
        .selectExpr(
            "key", "origin", f"slice(words, origin + 1, {stride + overlap}) AS words"
        )
    )


def _expand_probe_buckets(blocks: DataFrame, radius: int) -> DataFrame:
    return blocks.withColumn("flip", explode(lit(_bit_flip_masks(radius)))).withColumn(
        "bucket", expr("bucket ^ flip")
    )


def _find_candidates(probes: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Find window pairs within the Hamming radius. ``first`` is the item's implied start offset in the chunk."""
    when_clauses = " ".join(
        f"WHEN bit_count({_block_bits_sql('fingerprint ^ indexed', block)}) <= {radius // _BLOCKS} THEN {block}"
        for block in range(_BLOCKS)
    )
    # Deduplicate pairs that match in several blocks by keeping only the first matching block.
    is_candidate = f"bit_count(fingerprint ^ indexed) <= {radius} AND block = CASE {when_clauses} END"
    return (
        probes.join(index, "bucket")
        .where(is_candidate)
        .withColumn("first", expr("start - offset"))
    )


def _with_document_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the full document's words onto shuffled candidates, making ``first`` relative to the document."""
    positions = candidates.groupBy("key").agg(
        expr("collect_set((item, item_words, origin + first AS first)) AS places")
    )
    tokenized = with_column_evaluated_once(
        KeyTable(positions).beside(texts), "words", _tokenize("text")
    )
    return tokenized.selectExpr("key", "0 AS origin", "words", "inline(places)")


def _score_candidates(
    candidates: DataFrame, weights: DataFrame, shingle_words: int
) -> DataFrame:
    """Score each item against its aligned passage. Most candidates are false positives and get filtered locally."""
    passages = (
        candidates.withColumn("begin", expr("greatest(first, 0)"))
        .withColumn(
            "passage", expr("slice(words, begin + 1, first + item_words - begin)")
        )
        .selectExpr("key", "item", "origin + begin AS first_word", "passage")
    )
    shingled = with_column_evaluated_once(
        passages.join(weights, "item"), "own", _shingles("passage", shingle_words)
    )
    matched_weight = "aggregate(weighted, 0L, (found, part) -> found + part.weight * size(array_intersect(own, part.shingles)))"
    scored = with_column_evaluated_once(
        shingled, "similarity", expr(f"{matched_weight} / total")
    )
    return scored.selectExpr(
        "key", "item_id", "first_word", "size(passage) AS n_words", "similarity"
    )


def _with_blocks(fingerprints: DataFrame) -> DataFrame:
    """Explode each window into four rows with a ``block`` index and a ``bucket`` key of window size, index and bits."""
    buckets = ", ".join(
        f"shiftleft(window_words * {_BLOCKS} + {block}, {_BLOCK_BITS}) | {_block_bits_sql('fingerprint', block)}"
        for block in range(_BLOCKS)
    )
    return fingerprints.selectExpr(
        "*", f"posexplode(array({buckets})) AS (block, bucket)"
    )


def _block_bits_sql(bits: str, block: int) -> str:
    return f"(shiftrightunsigned({bits}, {block * _BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1})"


def _bit_flip_masks(radius: int) -> list[int]:
    """Return all XOR masks within the per-block Hamming radius."""
    bit_sets = (
        bits
        for n_flips in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_sets]


def _shingles(words_col: str, shingle_words: int) -> Column:
    """Return all word n-grams of the given length. A shorter sequence becomes a single shingle."""
    word_exprs = ", ".join(
        f"get({words_col}, i + {offset})" for offset in range(shingle_words)
    )
    last_start = f"greatest(size({words_col}) - {shingle_words}, 0)"
    return expr(
        f"transform(sequence(0, {last_start}), i -> concat_ws(' ', {word_exprs}))"
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(empty_if_null(text_col)), lit(_WORD_PATTERN), 0)
