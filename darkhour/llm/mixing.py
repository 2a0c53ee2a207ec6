"""Mixing sources to target weights by hash thresholds. Only built-in functions are used, and no document is sorted.

A source is taken whole as often as its target allows. For the rest of the target, each document has a
pseudo-random position, and those below the source's threshold are taken once more. A histogram of words by
position shows in which bucket the threshold lies, and only that bucket is looked at more closely, until it
holds one document. So each source comes within half a document of its target, and the mix for a smaller
budget is contained in that for a larger one.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from darkhour.llm.documents import (
    document_key,
    empty_if_null,
    pack_documents,
    unpack_documents,
)
from darkhour.operators.ordering import with_position, with_running_totals
from darkhour.operators.rows import skew_aware_join
from darkhour.sources.scratch import (
    checkpoint,
    checkpoint_and_coalesce,
    materialize_to_parquet,
)

# Adds a ``weight`` to a table with one row per source, in which ``source.name`` is the source's name.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POSITION_BITS = 62


def fixed_weights(
    by_source: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Weigh the named sources as given, and all others by the default."""
    listed = [
        when(col("source.name").eqNullSafe(name), float(weight))
        for name, weight in by_source.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*listed, lit(float(default)))
    )


def round_robin_weights(*cycle: float) -> WeightFunction:
    """Deal the weights out in turn to the sources in code-point order, with the null source last."""
    weight = get(
        lit([float(value) for value in cycle]), expr(f"int((place - 1) % {len(cycle)})")
    )
    return (
        lambda sources: with_position(sources, "place", ["source"])
        .withColumn("weight", weight)
        .drop("place")
    )


@dataclass(frozen=True)
class SourceMixer:
    """Shares ``budget`` times the corpus's words among its sources, taking none more than ``max_epochs`` times.

    What a capped source can't supply is shared among the others by weight. Null is a source like any other,
    and a null text has no words. A position is a hash of seed, id and text, so reruns agree, a null id
    needs no special care, and repeated rows all count and are taken together. No rows give no rows.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"
    n_buckets: int = 1024
    max_broadcast_bytes: int = 32_000_000

    def report(self, docs: DataFrame) -> DataFrame:
        """(id, size, source_size, target, copies) for every row, sizes in words. Other columns are left out."""
        sizes = self._sizes(docs)
        return self._with_copies(sizes, sizes).select(
            col("id").alias(self.id_col), "size", "source_size", "target", "copies"
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Each row as often as the mix takes it, with ``epoch`` added or replaced to number its copies from 1."""
        rows = self._with_copies(
            pack_documents(docs, self.id_col, self.text_col, **self._placing()),
            self._sizes(docs),
        )
        taken = rows.where("copies > 0").withColumn(
            "epoch", expr("explode(sequence(1, int(copies)))")
        )
        return unpack_documents(taken, {"epoch": col("epoch")})

    def _placing(self) -> dict[str, Column]:
        position = xxhash64(lit(self.seed), document_key(self.id_col, self.text_col))
        return {
            "source": struct(
                isnull(self.source_col).alias("unnamed"),
                col(self.source_col).alias("name"),
            ),
            "position": shiftrightunsigned(position, 64 - _POSITION_BITS),
        }

    def _sizes(self, docs: DataFrame) -> DataFrame:
        size = regexp_count(empty_if_null(self.text_col), lit(_WORD_PATTERN)).cast(
            "long"
        )
        rows = pack_documents(
            docs, self.id_col, self.text_col, size=size, **self._placing()
        )
        return materialize_to_parquet(
            rows.select("key.id", "source", "position", "size")
        )

    def _with_copies(self, rows: DataFrame, sizes: DataFrame) -> DataFrame:
        sources, measured = checkpoint_and_coalesce(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            n_words="coalesce(sum(source_size), 0)",
            n_bytes="coalesce(sum(128 + nvl(octet_length(string(source.name)), 0)), 0)",
        )

        def by_source(left: DataFrame, per_source: DataFrame) -> DataFrame:
            if measured["n_bytes"] <= self.max_broadcast_bytes:
                return left.join(broadcast(per_source), "source")
            return skew_aware_join(left, per_source, "source")

        targets = checkpoint(
            _with_targets(
                self.weights(sources),
                self.budget * measured["n_words"],
                self.max_epochs,
            )
            .withColumn(
                "epochs", expr("bigint(round(target)) DIV greatest(source_size, 1)")
            )
            .withColumn("wanted", expr("bigint(round(target)) - epochs * source_size"))
        )
        thresholds = _compute_sampling_thresholds(
            sizes,
            targets.where("wanted > 0"),
            measured["n_rows"],
            self.n_buckets,
            by_source,
        )
        quotas = targets.join(thresholds, "source", "left")
        return by_source(rows, quotas).withColumn(
            "copies", expr("epochs + IF(position < threshold, 1, 0)")
        )


def _with_targets(sources: DataFrame, n_words: float, max_epochs: int) -> DataFrame:
    """Add ``target``: the source's weight times one level for all, but no more than its cap.

    Sources reach their caps in the order of cap to weight. Capping the first k of them and sharing the rest
    gives a level that is too low unless k is right, so the true level is the highest of these.
    """
    sources = checkpoint(sources.withColumn("cap", col("source_size") * max_epochs))
    weighted = sources.where("weight > 0")
    from_last = [desc(col("cap") / col("weight")), "source"]
    uncapped = with_running_totals(
        weighted, from_last, {"open_cap": col("cap"), "open_weight": col("weight")}
    )
    all_caps = weighted.agg(F.sum("cap")).first()[0] or 0
    level = (
        uncapped.agg(
            F.max((n_words - (all_caps - col("open_cap"))) / col("open_weight"))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(col("cap").cast("double"), greatest("weight", lit(0.0)) * level)
    )


def _compute_sampling_thresholds(
    sizes: DataFrame,
    targets: DataFrame,
    n_sources: int,
    n_buckets: int,
    by_source: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """(source, threshold) such that the words at lower positions come nearest to the source's ``wanted``."""
    ranges = targets.selectExpr(
        "source", "wanted", "0L AS low", f"{(1 << _POSITION_BITS) - 1} AS high"
    )
    so_far = Window.partitionBy("source").orderBy("bucket")
    while True:
        histogram = (
            by_source(
                sizes.where("size > 0"),
                ranges.select("source", "wanted", "low", "high"),
            )
            .where("position BETWEEN low AND high")
            .withColumn(
                "bucket",
                expr(f"(position - low) DIV ((high - low) DIV {n_buckets} + 1)"),
            )
            .groupBy("source", "wanted", "bucket")
            .agg(
                F.sum("size").alias("n_words"),
                F.min("position").alias("low"),
                F.max("position").alias("high"),
            )
        )
        still_wanted = col("wanted") - (F.sum("n_words").over(so_far) - col("n_words"))
        ranges, boundaries = checkpoint_and_coalesce(
            histogram.withColumn("wanted", still_wanted).where(
                "wanted >= 0 AND wanted < n_words"
            ),
            n_sources,
            n_open="count_if(low < high)",
        )
        if not boundaries["n_open"]:
            return ranges.selectExpr(
                "source", "low + IF(2 * wanted >= n_words, 1, 0) AS threshold"
            )
