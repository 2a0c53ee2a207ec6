"""Hamming similarity join on 64-bit fingerprints using the general pigeonhole principle (Qin et al., ICDE 2018).

The bits are split into m partitions with thresholds of at least -1 that sum to radius - m + 1. Any two
fingerprints within the radius are then within the threshold in at least one partition. Each fingerprint is indexed
by its value in every partition, selects its lowest-cost thresholds, and probes the buckets within them.
Correlated bits are grouped together, concentrating skew in partitions that a threshold of -1 can skip.

Cost estimates affect performance only. Oversized buckets are split on the remaining bits using the same
principle, which bounds the number of candidates per probe without missing any pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    when,
)

from darkhour.llm.documents import with_group_totals
from darkhour.sources.scratch import checkpoint_and_coalesce

FINGERPRINT_BITS = 64
# Maximum number of bits covered by each exact histogram used to estimate candidate counts.
HISTOGRAM_BITS = 11
# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 20


@dataclass(frozen=True)
class DistanceHistogram:
    """Fingerprint counts by Hamming distance from each observed value, considering only the masked bits."""

    mask: int
    values: np.ndarray
    at_distance: np.ndarray


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions and the histograms that cover them."""

    bits: list[int]
    histograms: list[DistanceHistogram]

    def costs(
        self, fingerprints: np.ndarray, radius: int, n_fingerprints: int
    ) -> np.ndarray:
        """Estimate each fingerprint's cost for thresholds -1 to ``radius``, assuming independent histograms."""
        counts = np.zeros((len(fingerprints), radius + 1))
        counts[:, 0] = n_fingerprints
        for histogram in self.histograms:
            indices = histogram.values.searchsorted(fingerprints & histogram.mask)
            distance_probs = histogram.at_distance[indices] / n_fingerprints
            counts = np.stack(
                [
                    (counts[:, : d + 1] * distance_probs[:, d::-1]).sum(axis=1)
                    for d in range(radius + 1)
                ],
                axis=1,
            )
        probe_counts = np.array(
            [
                _hamming_ball_size(len(self.bits), threshold)
                for threshold in range(radius + 1)
            ]
        )
        return np.pad(
            counts.cumsum(axis=1) + PROBE_COST * probe_counts, ((0, 0), (1, 0))
        )


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int, n_partitions: int = 0, max_bucket: int = 256
) -> DataFrame:
    """The pairs (a, b) of different values in a BIGINT column that are within the radius. A pair may come twice.

    The number of bit partitions follows from the number of values unless it is given.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"The radius must be from 0 to {FINGERPRINT_BITS - 1}.")
    distinct_df, metrics = checkpoint_and_coalesce(
        fingerprints.toDF("fingerprint").dropna().distinct()
    )
    n_fingerprints = metrics["n_rows"]
    if n_fingerprints < 2:
        return distinct_df.selectExpr("fingerprint AS a", "fingerprint AS b").limit(0)
    bit_groups = group_correlated_bits(
        _compute_bit_correlations(distinct_df),
        n_partitions or _choose_partition_count(n_fingerprints, radius),
    )
    partitions = _build_bit_partitions(distinct_df, bit_groups, radius)

    def emit_index_and_probe_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(
                [part.costs(values, radius, n_fingerprints) for part in partitions]
            )
            for partition, threshold in zip(partitions, thresholds):
                yield _build_bucket_batch(
                    partition.bits, values, values, threshold >= 0
                )
                for distance in range(1, threshold.max(initial=0) + 1):
                    flip_masks = np.array(
                        [
                            bit_mask(flipped_bits)
                            for flipped_bits in combinations(partition.bits, distance)
                        ]
                    )
                    probe_values = values[threshold >= distance]
                    targets = (probe_values[:, None] ^ flip_masks).ravel()
                    yield _build_bucket_batch(
                        partition.bits,
                        probe_values.repeat(len(flip_masks)),
                        targets,
                        np.ones(len(targets), bool),
                    )

    entries_df = distinct_df.mapInArrow(
        emit_index_and_probe_rows,
        "mask BIGINT, fingerprint BIGINT, target BIGINT, probes BOOLEAN",
    )
    return reduce(
        DataFrame.union,
        _search_buckets(
            entries_df, n_fingerprints * len(partitions), radius, max_bucket
        ),
    )


def group_correlated_bits(correlations: np.ndarray, n_groups: int) -> list[list[int]]:
    """Greedily cluster bits into groups of nearly equal size.

    Each group starts from the most correlated unassigned pair and repeatedly adds the bit most correlated with it.
    """
    abs_correlations = np.abs(correlations) * ~np.eye(FINGERPRINT_BITS, dtype=bool)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in _split_evenly(FINGERPRINT_BITS, n_groups):
        group = [
            unassigned.pop(
                abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Choose the per-partition thresholds that minimise each row's total cost.

    Uses dynamic programming over ``costs[partition][row, threshold + 1]``. Each row must allocate a budget of
    exactly radius + 1 units, and a threshold of t uses t + 1 of them.
    """
    n_rows, n_options = costs[0].shape
    min_costs = np.full((n_rows, n_options), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for cost in costs:
        options = [
            cost[:, : units + 1] + min_costs[:, units::-1] for units in range(n_options)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)

    remaining_units = np.full(n_rows, n_options - 1)
    thresholds = []
    for choice in reversed(choices):
        units = choice[np.arange(n_rows), remaining_units]
        remaining_units -= units
        thresholds.insert(0, units - 1)
    return thresholds


def bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _search_buckets(
    entries_df: DataFrame, n_rows: int, radius: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield verified pairs from small buckets, then repeatedly split and search the oversized ones."""
    is_indexed = expr("target = fingerprint")
    needs_split = (col("n_filed") > max_bucket) & (
        FINGERPRINT_BITS - bit_count("mask") > radius
    )
    while True:
        buckets_df = with_group_totals(
            entries_df.withColumn("bucket", expr("target & mask")),
            ["bucket", "mask"],
            "fingerprint",
            n_filed=(F.sum, is_indexed.cast("long")),
            n_probes=(F.sum, col("probes").cast("long")),
        )
        matches_other_probe = (
            col("n_probes") > col("probes").cast("long")
        ) & is_indexed
        matches_other_indexed = (col("n_filed") > is_indexed.cast("long")) & col(
            "probes"
        )
        buckets_df, metrics = checkpoint_and_coalesce(
            buckets_df.where(matches_other_probe | matches_other_indexed),
            n_rows,
            masks=collect_set(when(needs_split, col("mask"))),
        )
        probes_df = buckets_df.where(~needs_split & col("probes")).selectExpr(
            "bucket", "mask", "fingerprint AS a"
        )
        indexed_df = buckets_df.where(~needs_split & is_indexed).selectExpr(
            "bucket", "mask", "fingerprint AS b"
        )
        yield probes_df.join(indexed_df, ["bucket", "mask"]).where(
            f"a < b AND bit_count(a ^ b) <= {radius}"
        ).select("a", "b")
        if not metrics["masks"]:
            return
        extended_masks = coalesce(
            *(
                when(col("mask") == mask, lit(_extend_mask(mask, radius)))
                for mask in metrics["masks"]
            )
        )
        entries_df = buckets_df.where(needs_split).select(
            explode(extended_masks).alias("mask"), "fingerprint", "target", "probes"
        )
        n_rows = metrics["n_rows"] * (radius + 1)


def _extend_mask(mask: int, radius: int) -> np.ndarray:
    """Distribute the unmasked bits across radius + 1 extended masks.

    Fingerprints within the radius agree on the added bits of at least one mask.
    """
    unmasked_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    return np.array(
        [
            mask | bit_mask(unmasked_bits[offset :: radius + 1])
            for offset in range(radius + 1)
        ],
        np.int64,
    )


def _compute_bit_correlations(fingerprints: DataFrame) -> np.ndarray:
    """Compute the bit correlation matrix over all fingerprints. Constant bits have zero correlation."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # An extra, always-set bit provides the row count.
        cooccurrences = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
        for batch in batches:
            bits = np.ones((len(batch), FINGERPRINT_BITS + 1))
            bits[:, :FINGERPRINT_BITS] = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
                & 1
            )
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {"bit": np.arange(FINGERPRINT_BITS + 1), "counts": list(cooccurrences)}
        )

    totals_df = (
        fingerprints.mapInArrow(count_cooccurrences, "bit BIGINT, counts ARRAY<DOUBLE>")
        .groupBy("bit")
        .agg(
            *(
                expr(f"sum(counts[{other_bit}])")
                for other_bit in range(FINGERPRINT_BITS + 1)
            )
        )
    )
    cooccurrences = np.array(sorted(totals_df.collect()))[:, 1:]
    joint_probs = (
        cooccurrences[:FINGERPRINT_BITS, :FINGERPRINT_BITS]
        / cooccurrences[FINGERPRINT_BITS, FINGERPRINT_BITS]
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _build_bit_partitions(
    fingerprints: DataFrame, bit_groups: list[list[int]], radius: int
) -> list[BitPartition]:
    masks = [
        [
            bit_mask(chunk.tolist())
            for chunk in np.array_split(bits, ceil(len(bits) / HISTOGRAM_BITS))
        ]
        for bits in bit_groups
    ]
    counts = np.array(
        sorted(
            fingerprints.withColumn("mask", explode(lit(np.concatenate(masks))))
            .groupBy("mask", expr("fingerprint & mask"))
            .count()
            .collect()
        )
    )

    def build_histogram(mask: int) -> DistanceHistogram:
        _, values, n_rows = counts[counts[:, 0] == mask].T
        distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
        return DistanceHistogram(
            mask,
            values,
            np.stack([(distances == d) @ n_rows for d in range(radius + 1)], axis=1),
        )

    return [
        BitPartition(bits, [build_histogram(mask) for mask in group_masks])
        for bits, group_masks in zip(bit_groups, masks)
    ]


def _choose_partition_count(n_fingerprints: int, radius: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly distributed values.

    Wider partitions need more probes but have smaller buckets.
    """

    def estimate_cost(n_partitions: int) -> float:
        allocations = zip(
            _split_evenly(FINGERPRINT_BITS, n_partitions),
            _split_evenly(radius + 1, n_partitions),
        )
        return sum(
            _hamming_ball_size(width, units - 1)
            * (PROBE_COST + n_fingerprints / 2**width)
            for width, units in allocations
        )

    return min(range(1, radius + 2), key=estimate_cost)


def _build_bucket_batch(
    bits: list[int], fingerprints: np.ndarray, targets: np.ndarray, is_probe: np.ndarray
) -> pa.RecordBatch:
    masks = np.full(len(targets), bit_mask(bits), np.int64)
    return pa.record_batch(
        {
            "mask": masks,
            "fingerprint": fingerprints,
            "target": targets,
            "probes": is_probe,
        }
    )


def _hamming_ball_size(width: int, distance: int) -> int:
    return sum(comb(width, n_flipped) for n_flipped in range(distance + 1))


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [len(range(offset, total, n_parts)) for offset in range(n_parts)]
