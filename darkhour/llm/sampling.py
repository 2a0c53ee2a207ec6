"""Size-bounded sampling of labelled texts for training small models."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    expr,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from darkhour.errors import InputError
from darkhour.llm.documents import to_utf8_bytes
from darkhour.operators.rows import first_per_key
from darkhour.sources.scratch import checkpoint

MAX_CLASSES = 1000
_TEXTS_PER_FILE = 1000


class Example(NamedTuple):
    """A labelled text and the row count of its class before sampling."""

    text: bytes
    label: object
    class_size: int


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[Example]:
    """Sample up to ``max_rows`` full texts totalling at most ``max_bytes`` from (id, text) and (id, label) inputs.

    Classes are balanced as far as their sizes allow, so rare classes stay represented. Selection and order are
    determined by a hash of the id and are independent of partitioning. Each id yields at most one example. Rows
    with a null id or label are excluded, as are texts larger than 1/16 of ``max_bytes``.
    """
    labels = labels.toDF("id", "label").dropna()
    class_counts = labels.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise InputError(f"The labels have more than {MAX_CLASSES} different values.")
    if not class_counts:
        return []

    class_size = create_map(*(lit(value) for row in class_counts for value in row))[
        col("label")
    ]
    sampled_labels = (
        labels.withColumns(
            {
                "class_size": class_size,
                "draw": shiftrightunsigned(xxhash64("id"), 1) / 2.0**63,
            }
        )
        .withColumn("priority", expr("draw * class_size"))
        # Priority approximates a row's rank within its class. Without this filter, every task would emit max_rows rows.
        .where(col("priority") <= 2 * max_rows + 100)
        .orderBy("priority", "label")
        .limit(max_rows)
    )
    texts = (
        texts.toDF("id", "text")
        .select("id", to_utf8_bytes("text").alias("text"))
        .where(length("text") <= max_bytes // 16)
    )
    sampled = first_per_key(
        texts.join(broadcast(sampled_labels), "id"), ["id"], "label", "text"
    )
    sampled = checkpoint(sampled.repartition(max_rows // _TEXTS_PER_FILE + 1))

    sizes = sorted(sampled.select("priority", length("text")).collect())
    cumulative_bytes = accumulate(n_bytes for _, n_bytes in sizes)
    priority_cutoff = next(
        (
            priority
            for (priority, _), total in zip(sizes, cumulative_bytes)
            if total > max_bytes
        ),
        float("inf"),
    )
    rows = (
        sampled.where(col("priority") < priority_cutoff)
        .select("draw", *Example._fields)
        .collect()
    )
    return [Example(bytes(row.text), row.label, row.class_size) for row in sorted(rows)]
