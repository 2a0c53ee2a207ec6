"""Build each small template subtree in a single task, using the rules that ``url_filter`` applies level by level."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for generalising, merging and blocking branches of the template tree."""

    # Segments with fewer URLs than this are rare; those with fewer labels are too uncertain to merge.
    min_support: int = 5
    # Rare segments are treated as variable when their parent has at least this many children.
    min_fanout: int = 8
    # A branch is merged if its bad-label rate is within this many standard errors of its siblings' rate.
    merge_z: float = 1.96
    # If set, segments beyond this depth are collapsed into a single ``**`` wildcard. Otherwise full paths are used.
    max_depth: int | None = None
    # Additive smoothing: the pseudocount added to each template's good and bad label counts.
    smoothing: float = 1.0
    min_purity: float = 0.8
    # Deep subtrees with at most this many segments are built by one task in one step. Does not affect the templates.
    max_subtree_segments: int = 500_000


def grow_small_subtrees(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Resolve each shape's remaining segments (``rest``) into its ``template``. The caller must ensure subtrees are small."""

    def grow_partition_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer = []
        for (_, template), node_shapes in groupby(rows, itemgetter("host", "template")):
            buffer += _grow_subtree(template, list(node_shapes), settings)
            if len(buffer) >= 10_000:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema)

    schema = to_arrow_schema(shapes.schema)
    partitioned = shapes.repartition("host", "template").sortWithinPartitions(
        "host", "template"
    )
    return partitioned.mapInArrow(grow_partition_subtrees, shapes.schema)


def _grow_subtree(
    template: str, shapes: list[dict], settings: TreeSettings
) -> Iterator[dict]:
    stack = [(template, 0, shapes)]
    while stack:
        template, level, shapes = stack.pop()
        children, branches = defaultdict(list), defaultdict(list)
        for shape in shapes:
            if level < len(shape["rest"]):
                children[shape["rest"][level]].append(shape)
            else:
                yield shape | {"template": template, "rest": []}
        for segment, branch in _assign_branches(children, settings):
            branches[branch] += children[segment]
        stack += [
            (f"{template}/{branch}", level + 1, branch_shapes)
            for branch, branch_shapes in branches.items()
        ]


def _assign_branches(
    children: dict[str, list[dict]], settings: TreeSettings
) -> Iterator[tuple[str, str]]:
    label_counts = {
        segment: _sum_pairs(map(itemgetter("n_labelled", "n_bad"), shapes))
        for segment, shapes in children.items()
    }
    node_totals = _sum_pairs(label_counts.values())
    segments_by_direction = defaultdict(list)
    for segment, shapes in children.items():
        is_rare = sum(shape["n_urls"] for shape in shapes) < settings.min_support
        is_variable = segment == "*" or (
            is_rare and len(children) >= settings.min_fanout
        )
        segments_by_direction[
            (
                0
                if is_variable
                else _z_test_direction(label_counts[segment], node_totals, settings)
            )
        ].append(segment)
    for direction, peers in segments_by_direction.items():
        peer_totals = _sum_pairs(map(label_counts.get, peers))
        merged_name = f"{min(peers)}|..."
        for segment in peers:
            should_merge = (
                direction is not None
                and _z_test_direction(label_counts[segment], peer_totals, settings) == 0
            )
            yield segment, (
                "*" if direction == 0 else merged_name if should_merge else segment
            )


def _z_test_direction(
    child_counts: tuple[int, int], group_counts: tuple[int, int], settings: TreeSettings
) -> int | None:
    (n_child, n_child_bad), (n_labelled, n_bad) = child_counts, group_counts
    n_siblings = n_labelled - n_child
    if min(n_child, n_siblings) < settings.min_support:
        return None
    if not n_child or not n_siblings:
        return 0
    rate_diff = n_child_bad / n_child - (n_bad - n_child_bad) / n_siblings
    pooled_rate = n_bad / n_labelled
    variance = pooled_rate * (1 - pooled_rate) * (n_labelled / (n_child * n_siblings))
    return (
        (1 if rate_diff > 0 else -1)
        if rate_diff * rate_diff > settings.merge_z**2 * variance
        else 0
    )


def _sum_pairs(pairs: Iterable[tuple[int, int]]) -> tuple[int, int]:
    return tuple(map(sum, zip(*pairs)))
