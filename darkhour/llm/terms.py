"""Bag-of-words tokenisation. A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from darkhour.llm.documents import to_utf8_bytes

# Lowercases term bytes and maps delimiters to zero. Safe for UTF-8, as multi-byte sequences contain no ASCII bytes.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
# Texts are processed in sub-batches of roughly this size to bound memory use per task.
_SUB_BATCH_BYTES = 1_000_000


def term_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each row's ``id``, its ``length`` in terms, its distinct ``terms`` and their ``counts``."""
    source = docs.select(id_col, to_utf8_bytes(text_col)).toDF("id", "text")
    counts_schema = StructType.fromDDL(
        "length BIGINT, terms ARRAY<BINARY>, counts ARRAY<INT>"
    )

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch(
                batch, pc.binary_length(batch["text"]), _SUB_BATCH_BYTES
            ):
                yield pa.record_batch(
                    [sub_batch["id"], *_count_terms(sub_batch["text"].to_pylist())],
                    ["id", *counts_schema.names],
                )

    return source.mapInArrow(
        count_partition_terms, StructType([source.schema["id"], *counts_schema])
    )


def split_batch(
    batch: pa.RecordBatch, row_sizes: pa.Array, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices. A slice may exceed ``target_size`` by less than the size of its first row."""
    _, starts = np.unique(
        row_sizes.to_numpy().cumsum() // target_size, return_index=True
    )
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(batch)])
    )


def _count_terms(texts: list[bytes]) -> tuple[pa.Array, pa.Array, pa.Array]:
    normalized = np.frombuffer(
        b"\0".join([b"", *texts, b""]).translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    in_term = normalized != 0
    starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    term_offsets = np.concatenate([[0], (ends - starts).cumsum()]).astype(np.int32)
    buffers = [None, pa.py_buffer(term_offsets), pa.py_buffer(normalized[in_term])]
    encoded_terms = pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    ).dictionary_encode()

    lengths = np.diff(
        starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    doc_keys = np.arange(len(texts) + 1) << 32
    doc_term_keys, counts = np.unique(
        doc_keys[:-1].repeat(lengths) | encoded_terms.indices.to_numpy(),
        return_counts=True,
    )
    list_offsets = doc_term_keys.searchsorted(doc_keys).astype(np.int32)
    terms = pa.ListArray.from_arrays(
        list_offsets, encoded_terms.dictionary.take(doc_term_keys & 0xFFFFFFFF)
    )
    return (
        pa.array(lengths),
        terms,
        pa.ListArray.from_arrays(list_offsets, counts.astype(np.int32)),
    )
