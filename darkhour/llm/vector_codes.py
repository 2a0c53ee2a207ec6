"""Product quantisation (Jegou, Douze and Schmid, PAMI 2011): compress vectors to one byte per subvector.

Components are first scaled and floored to integers. Integer sums are order-independent, so the codebooks are
deterministic across partitionings and task retries. Nearest-centroid search is implemented in ``slicing``.

A vector is invalid if it is null or empty, contains a null or non-finite component, or does not match the codebook
dimension. Invalid rows are excluded from training and encoding. A component large enough for a squared distance to
overflow 64 bits raises an error; with the defaults and 64 dimensions, the limit is about 46,000.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    expr,
    size,
)

from darkhour.errors import InputError
from darkhour.llm.model_files import load_arrays, save_arrays
from darkhour.llm.slicing import BitSlicedIndex

MAX_ENTRIES = 256
# Approximate cap on candidate components per block during centroid assignment, to bound task memory.
_BLOCK_COMPONENTS = 4_000_000


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in ``entries``, shaped (subspace, centroid, component). A value x maps to floor(scale * x)."""

    entries: np.ndarray
    scale: int

    @property
    def length(self) -> int:
        """The vector dimension."""
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """Return the SHA-256 of the comma-joined components. Store it with codes to identify their codebooks."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield integer subvectors, nearest centroid ids and squared distances for each block of valid vectors.

        Each array is indexed by subspace, then by vector.
        """
        indexes = (
            [BitSlicedIndex(centroids) for centroids in self.entries]
            if len(vectors)
            else []
        )
        block_size = _BLOCK_COMPONENTS // max(self.entries.size, 1) + 1
        for start in range(0, len(vectors), block_size):
            components = vectors.slice(start, block_size).flatten().to_numpy()
            subvectors = _to_integer_subvectors(
                components.reshape(-1, self.length), len(self.entries), self.scale
            )
            yield subvectors, *map(
                np.stack,
                zip(
                    *(
                        index.nearest(points)
                        for index, points in zip(indexes, subvectors)
                    )
                ),
            )


def fit_codebooks(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    n_parts: int = 8,
    n_centroids: int = 16,
    n_iterations: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train a codebook for each of ``n_parts`` equal-sized subspaces on all valid vectors, using Lloyd's algorithm.

    The dimension is the most frequent vector length divisible by ``n_parts``, with ties going to the shortest.
    Centroids are initialised from the vectors with the smallest ids (nulls last, ties broken by vector).
    Each iteration moves a centroid to the floored mean of its subvectors; an empty cluster keeps its centroid.
    Rows are not deduplicated. With fewer than ``n_centroids`` vectors, there is one centroid per vector, if any.
    """
    if not 1 <= n_centroids <= MAX_ENTRIES:
        raise InputError(
            f"A part's code is one byte, so a codebook has from 1 to {MAX_ENTRIES} entries."
        )
    finite_df = (
        vectors.where(_is_finite(vector_col))
        .select(id_col, _as_double_array(vector_col))
        .toDF("id", "vector")
    )
    length_counts = (
        finite_df.groupBy(size("vector").alias("length"))
        .count()
        .where(f"length % {n_parts} = 0")
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if not most_common:
        return Codebooks(np.zeros((n_parts, 0, 0), np.int64), scale)

    valid_df = finite_df.where(size("vector") == most_common.length)
    seeds = [
        row.vector
        for row in valid_df.orderBy(asc_nulls_last("id"), "vector").take(n_centroids)
    ]
    codebooks = Codebooks(
        _to_integer_subvectors(np.array(seeds), n_parts, scale), scale
    )
    for _ in range(n_iterations):
        codebooks = _update_centroids(codebooks, valid_df.select("vector"))
    return codebooks


def with_codes(
    vectors: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Keep rows with a valid vector, adding ``code`` (one byte per subvector) and squared ``error`` in scaled units.

    Existing columns with these names are replaced. Distance ties go to the first centroid. Rows, including
    duplicates, are encoded independently, so there is no shuffle and empty input produces empty output.
    """
    result_type = pa.struct({"code": pa.binary(), "error": pa.int64()})

    @arrow_udf("code BINARY, error BIGINT")
    def encode(batch: pa.Array) -> pa.Array:
        results = []
        for _, centroid_ids, distances in codebooks.assign(batch):
            results += zip(
                map(bytes, centroid_ids.T.tolist()), distances.sum(axis=0).tolist()
            )
        return pa.array(results, result_type)

    encoded = encode(_as_double_array(vector_col))
    valid_df = vectors.where(
        _is_finite(vector_col) & (size(vector_col) == codebooks.length)
    )
    return valid_df.withColumns({"code": encoded.code, "error": encoded.error})


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, in the original units. Return null for a null code."""
    centroids = codebooks.entries / codebooks.scale
    subspaces = np.arange(len(codebooks.entries))

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        vectors = [
            centroids[subspaces, list(encoded)].ravel() if encoded else None
            for encoded in codes.to_pylist()
        ]
        return pa.array(vectors, pa.list_(pa.float64()))

    return decode(code)


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Save codebooks to a new path so that other sessions can decode existing codes or encode more vectors."""
    save_arrays(
        spark, {"entries": codebooks.entries, "scale": np.array(codebooks.scale)}, path
    )


def load_codebooks(
    spark: SparkSession, path: str, digest: str | None = None
) -> Codebooks:
    """Load codebooks from a path. Raise ``InputError`` if ``digest`` is given and does not match."""
    centroids, scale = load_arrays(spark, path, ["entries", "scale"], "codebooks")
    codebooks = Codebooks(centroids, scale.item())
    if digest not in (None, codebooks.digest()):
        raise InputError(
            f"The codebooks at {path} are not those with the digest {digest}."
        )
    return codebooks


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one Lloyd iteration. Each task emits one partial sum per codebook component, regardless of input size."""
    shape = codebooks.entries.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        counts = np.zeros(shape[:2], np.int64)
        for batch in batches:
            for subvectors, centroid_ids, _ in codebooks.assign(batch["vector"]):
                centroid_index = (np.arange(shape[0])[:, None], centroid_ids)
                np.add.at(totals, centroid_index, subvectors)
                np.add.at(counts, centroid_index, 1)
        yield pa.record_batch(
            {
                "place": np.arange(totals.size),
                "total": totals.ravel(),
                "n": counts.repeat(shape[2]),
            }
        )

    partial_sums = vectors.mapInArrow(
        sum_partition, "place BIGINT, total BIGINT, n BIGINT"
    ).where("n > 0")
    centroids = codebooks.entries.flatten()
    for index, total, n in (
        partial_sums.groupBy("place")
        .agg(expr("sum(CAST(total AS DECIMAL(38)))"), F.sum("n"))
        .collect()
    ):
        centroids[index] = int(total) // n
    return Codebooks(centroids.reshape(shape), codebooks.scale)


def _to_integer_subvectors(vectors: np.ndarray, n_parts: int, scale: int) -> np.ndarray:
    """Scale to integers shaped (subspace, vector, component). Raise if a squared distance could overflow 64 bits."""
    scaled = np.floor(vectors * scale)
    limit = isqrt((2**63 - 1) // vectors.shape[1]) // 2
    if np.abs(scaled).max() > limit:
        raise ValueError(
            f"A component exceeds {limit / scale:g}. Normalise the vectors or choose a smaller scale."
        )
    return scaled.astype(np.int64).reshape(len(vectors), n_parts, -1).swapaxes(0, 1)


def _as_double_array(vector_col: str) -> Column:
    return col(vector_col).cast("array<double>")


def _is_finite(vector_col: str) -> Column:
    """Check that every component is non-null and finite.

    Spark sorts NaN above infinity, so checking the min and max is enough. Both are null for an empty vector.
    """
    has_no_nulls = size(array_compact(vector_col)) == size(vector_col)
    return (
        has_no_nulls
        & (array_min(vector_col) > float("-inf"))
        & (array_max(vector_col) < float("inf"))
    )
