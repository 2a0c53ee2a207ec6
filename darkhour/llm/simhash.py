"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

Text is lowercased (A-Z only) and split on ASCII whitespace. Shingles are word n-grams of length
``shingle_words``, including duplicates; a shorter text forms a single shingle. A fingerprint bit is set if it
is set in the XXH64 hash of more than half the shingles, so null or blank text has fingerprint zero. Documents
within Hamming distance ``max_distance`` are linked, and each connected component is a duplicate group.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from xxhash import xxh64_intdigest

from darkhour.llm.documents import (
    document_key,
    deduplicate_by_key,
    pack_documents,
    salt,
    unpack_documents,
    to_utf8_bytes,
    with_group_totals,
)
from darkhour.llm.hamming import find_hamming_pairs
from darkhour.llm.key_table import KeyTable
from darkhour.operators.components import connected_components
from darkhour.sources.scratch import checkpoint, checkpoint_and_coalesce

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Batch size for counting shingle bits. Bounds memory use and keeps the counters within 16 bits.
_SHINGLES_PER_STEP = 65_535


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (id, fingerprint, component_id) for every row, including duplicates. Other columns are dropped.

    The fingerprint is a signed BIGINT. ``component_id`` is the smallest id in the row's group, and is null
    only if every id in the group is null. Empty input returns an empty DataFrame.
    """
    fingerprints = _compute_fingerprints(docs, id_col, text_col, shingle_words)
    return fingerprints.join(
        _select_representatives(fingerprints, max_distance), ["fingerprint", "salt"]
    ).select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each duplicate group, with all columns unchanged.

    Duplicates are filtered out by key, which avoids shuffling the text of unaffected rows.
    """
    fingerprints = _compute_fingerprints(docs, id_col, text_col, shingle_words)
    flagged = fingerprints.join(
        _select_representatives(fingerprints, max_distance), ["fingerprint", "salt"]
    ).selectExpr("key", "key = leader AS leads")
    duplicate_keys = KeyTable(
        flagged.groupBy("key", "leads")
        .count()
        .where("NOT leads OR count > 1")
        .drop("count")
    )
    duplicated_representatives = KeyTable(
        duplicate_keys.rows.where("leads").drop("leads")
    )
    documents = pack_documents(docs, id_col, text_col)
    deduplicated = duplicate_keys.others(documents)
    if duplicated_representatives.n_rows:
        deduplicated = deduplicated.unionByName(
            deduplicate_by_key(
                duplicated_representatives.beside(documents), ["key"], text_col
            )
        )
    return unpack_documents(deduplicated)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _compute_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    """Return (key, fingerprint, salt) for every row. Salting spreads copies of the same text across buckets."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = docs.select(
        document_key(id_col, text_col).alias("key"),
        fingerprint_udf(to_utf8_bytes(text_col)).alias("fingerprint"),
    )
    return checkpoint(fingerprints.withColumn("salt", salt(fingerprints, "key")))


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum key of each (fingerprint, salt) bucket as ``first``, and of its component as ``leader``."""
    components = connected_components(
        find_hamming_pairs(fingerprints.select("fingerprint"), max_distance)
    )
    buckets, _ = checkpoint_and_coalesce(
        fingerprints.groupBy("fingerprint", "salt")
        .agg(F.min("key").alias("first"))
        .join(components.toDF("fingerprint", "component"), "fingerprint", "left")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    return with_group_totals(buckets, ["component"], "first", leader=(F.min, "first"))
