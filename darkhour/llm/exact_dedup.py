"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space.
Null text is treated as an empty string, and hash collisions never merge different texts.

Hashes are grouped first, without the text. Text is then fetched for comparison only for rows that share
a hash with another row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    md5,
    regexp_replace,
    row_number,
    sha2,
    unhex,
)

from darkhour.llm.documents import (
    deduplicate_by_key,
    empty_if_null,
    pack_documents,
    salt,
    unpack_documents,
    with_group_totals,
)
from darkhour.llm.key_table import KeyTable
from darkhour.sources.scratch import materialize_to_parquet

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def hash_128(content: Column) -> Column:
    """Compute the default content hash (MD5). It need not be secure, since matches are verified byte for byte."""
    return unhex(md5(content))


def exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Return (id, keep_id, group_size, kept, text_sha256) for every input row.

    Exactly one row per group is marked as kept, even if the smallest id is duplicated. ``keep_id`` is null
    only if every id in the group is null. Empty input produces empty output, and other columns are dropped.
    """
    packed_df = pack_documents(docs.select(id_col, text_col), id_col, text_col)
    digest = sha2("content", 256).alias("text_sha256")
    hashes_df = materialize_to_parquet(
        _with_hash(packed_df, text_col, content_hash).select("key", "hash", digest)
    )
    candidate_keys = _find_keys_with_shared_hash(hashes_df)
    unique_df = candidate_keys.others(hashes_df).selectExpr(
        "key.id", "key.id AS keep_id", "1L", "true", "text_sha256"
    )

    candidates_df = materialize_to_parquet(
        _with_hash(candidate_keys.beside(packed_df), text_col, content_hash).select(
            "key.id", "hash", "content"
        )
    )
    aggregations = {"keep_id": (F.min, "id"), "group_size": (F.sum, lit(1))}
    group_stats_df = with_group_totals(
        candidates_df, ["hash", "content"], "id", **aggregations
    ).select("id", "hash", *aggregations, digest)
    is_first_for_id = (
        row_number().over(Window.partitionBy("id", "text_sha256").orderBy("hash")) == 1
    )
    is_kept = expr("id <=> keep_id") & is_first_for_id
    flagged_df = group_stats_df.select(
        "id", "keep_id", "group_size", is_kept, "text_sha256"
    )
    return unique_df.union(flagged_df).toDF(
        id_col, "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` marks as kept, with all columns unchanged.

    Each group is first deduplicated per salt value, so at most one row per salt value reaches the final
    pass, regardless of how many tasks read duplicates.
    """
    packed_df = pack_documents(docs, id_col, text_col)
    candidate_keys = _find_keys_with_shared_hash(
        materialize_to_parquet(
            _with_hash(packed_df, text_col, content_hash).select("key", "hash")
        )
    )
    candidates_df = _with_hash(
        candidate_keys.beside(packed_df), text_col, content_hash
    ).withColumn("slice", salt(packed_df, "key"))
    for group_cols in (["hash", "content", "slice"], ["hash", "content"]):
        candidates_df = deduplicate_by_key(candidates_df, group_cols, text_col)
    return unpack_documents(
        candidate_keys.others(packed_df).unionByName(
            candidates_df.select(*packed_df.columns)
        )
    )


def _with_hash(
    packed_df: DataFrame, text_col: str, content_hash: Callable[[Column], Column]
) -> DataFrame:
    """Add the normalised ``content`` and its ``hash`` to packed documents."""
    content = regexp_replace(
        empty_if_null(col("row")[text_col]), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    return packed_df.withColumn("content", content).withColumn(
        "hash", content_hash(col("content"))
    )


def _find_keys_with_shared_hash(hashes_df: DataFrame) -> KeyTable:
    counts_df = with_group_totals(
        hashes_df.select("key", "hash"), ["hash"], "key", n_rows=(F.sum, lit(1))
    )
    return KeyTable(counts_df.where("n_rows > 1").select("key").distinct())
