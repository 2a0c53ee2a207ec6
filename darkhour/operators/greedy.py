"""Parallel greedy algorithms that produce exactly the same results as their sequential versions.

A candidate that outranks every conflicting candidate is eventually selected, regardless of other choices
(Preis, STACS 1999). Each round therefore selects all such locally dominant candidates and drops the rows they rule
out. Most rows are resolved in the first round. A chain of increasingly better candidates needs one round per two
links, so once the remaining row count is small enough, a single task processes the rest sequentially.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from darkhour.operators.rows import first_per_key, skew_aware_join
from darkhour.sources.scratch import materialize_to_parquet

TAIL_ROWS = 50_000

# Pickle the task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def greedy_matching(candidates: DataFrame, tail_rows: int = TAIL_ROWS) -> DataFrame:
    """Select from distinct (left, right, cost) rows in ascending cost order, skipping any with a matched endpoint.

    Ties are broken by left and then by right. All three columns may be of any orderable type.
    """
    sort_cols = ["cost", "left", "right"]
    endpoint_cols = ["left", "right"]

    def run_round(remaining: DataFrame) -> tuple[DataFrame, DataFrame]:
        best_by_left, best_by_right = (
            first_per_key(remaining, [endpoint], *sort_cols)
            for endpoint in endpoint_cols
        )
        matched = materialize_to_parquet(
            best_by_left.join(best_by_right, endpoint_cols, "semi")
        )
        return matched, remaining.join(matched.select("left"), "left", "anti").join(
            matched.select("right"), "right", "anti"
        )

    def process_tail(remaining: DataFrame) -> DataFrame:
        return (
            remaining.repartition(1)
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(_match_sequentially, remaining.schema)
        )

    return _run_greedy_rounds(
        candidates.select(*endpoint_cols, "cost"), run_round, process_tail, tail_rows
    )


def greedy_cover(members: DataFrame, tail_rows: int = TAIL_ROWS) -> DataFrame:
    """Run greedy set cover on distinct (set_id, item) rows and return the (set_id, gain) of the selected sets.

    The set adding the most uncovered items is selected, with ties broken by lowest id, until no set adds any.
    Gains never increase, so sorting by descending gain and then ascending id gives the selection order.
    """

    def run_round(remaining: DataFrame) -> tuple[DataFrame, DataFrame]:
        gains = remaining.groupBy("set_id").agg(count("*").alias("gain"))
        best_by_item = first_per_key(
            skew_aware_join(remaining, gains, "set_id"),
            ["item"],
            desc("gain"),
            "set_id",
        )
        selected = materialize_to_parquet(
            best_by_item.groupBy("set_id", "gain")
            .count()
            .where("count = gain")
            .drop("count")
        )
        return selected, remaining.join(
            remaining.join(selected, "set_id", "semi").select("item"), "item", "anti"
        )

    def process_tail(remaining: DataFrame) -> DataFrame:
        return remaining.repartition(1).mapInArrow(
            _cover_sequentially,
            remaining.selectExpr("set_id", "BIGINT(NULL) AS gain").schema,
        )

    return _run_greedy_rounds(
        members.select("set_id", "item"), run_round, process_tail, tail_rows
    )


def _run_greedy_rounds(
    df: DataFrame,
    run_round: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    process_tail: Callable[[DataFrame], DataFrame],
    tail_rows: int,
) -> DataFrame:
    remaining = materialize_to_parquet(df)
    round_results = []
    while not round_results or remaining.count() > tail_rows:
        selected, remaining = run_round(remaining)
        remaining = materialize_to_parquet(remaining)
        round_results.append(selected)
    return reduce(
        DataFrame.unionByName,
        round_results,
        materialize_to_parquet(process_tail(remaining)),
    )


def _match_sequentially(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matched = set()
    for batch in batches:
        mask = []
        for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
            endpoints = {("left", repr(left)), ("right", repr(right))}
            mask.append(matched.isdisjoint(endpoints))
            if mask[-1]:
                matched |= endpoints
        yield batch.filter(pa.array(mask, pa.bool_()))


def _cover_sequentially(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run lazy greedy set cover, recomputing a set's gain only at the top of the heap (Minoux, 1978)."""
    items_by_set = defaultdict(set)
    covered = set()
    selected_gains = {}
    for batch in batches:
        for set_id, item in zip(batch["set_id"].to_pylist(), batch["item"].to_pylist()):
            items_by_set[set_id].add(repr(item))
    heap = [(-len(items), set_id) for set_id, items in items_by_set.items()]
    heapify(heap)
    while heap:
        negated_gain, set_id = heappop(heap)
        uncovered = items_by_set[set_id] = items_by_set[set_id] - covered
        if len(uncovered) == -negated_gain:
            selected_gains[set_id] = len(uncovered)
            covered |= uncovered
        elif uncovered:
            heappush(heap, (-len(uncovered), set_id))
    if selected_gains:
        yield pa.record_batch(
            {
                "set_id": pa.array(list(selected_gains), batch["set_id"].type),
                "gain": list(selected_gains.values()),
            }
        )
