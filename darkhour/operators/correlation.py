"""Pearson and Spearman correlation between columns ``a`` and ``b`` of a DataFrame of pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    isnotnull,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from darkhour.operators.ordering import with_running_totals
from darkhour.sources.scratch import checkpoint, materialize_to_parquet


def pearson(a: Column, b: Column) -> Column:
    """Aggregate the Pearson correlation of non-null pairs; null for fewer than two pairs or a constant column.

    Spark's built-in ``corr`` raises an error on a constant column.
    """
    a, b = when(isnotnull(b), a), when(isnotnull(a), b)
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return when(both_vary, try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b))))


def spearman(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact Spearman correlation of each group's non-null pairs; ties get their average rank.

    Only distinct values are sorted, so even a heavily repeated value is ranked only once.
    """
    pair_counts = checkpoint(_count_cells(pairs, group_cols))
    value_counts = (
        pair_counts.selectExpr(
            *group_cols, "n", "posexplode(array(a, b)) AS (side, value)"
        )
        .groupBy(*group_cols, "side", "value")
        .agg(F.sum("n").alias("n_tied"))
    )
    ranked = with_running_totals(
        value_counts, ["value"], {"n_up_to": col("n_tied")}, [*group_cols, "side"]
    )
    for side, name in enumerate("ab"):
        ranks = ranked.where(f"side = {side}").selectExpr(
            *group_cols, f"value AS {name}", f"2 * n_up_to - n_tied AS rank_{name}"
        )
        pair_counts = pair_counts.join(ranks, [*group_cols, name])
    return _correlate_ranks(pair_counts, group_cols).drop("n_pairs")


def approximate_spearman(
    pairs: DataFrame, group_col: str, n_bins: int = 200
) -> DataFrame:
    """Approximate each group's Spearman correlation to within 2 / n_bins, without sorting the pairs.

    Both columns are binned by approximate quantiles, and the resulting contingency table is ranked exactly.
    Each cut point gets its own bin, so heavy ties lose no precision and a constant column stays constant.
    """
    percentiles = ", ".join(f"{step / n_bins}D" for step in range(n_bins + 1))
    cut_points = materialize_to_parquet(
        pairs.dropna(subset=["a", "b"])
        .groupBy(group_col)
        .agg(
            *(
                expr(
                    f"array_distinct(approx_percentile({s}, array({percentiles}))) AS cuts_{s}"
                )
                for s in "ab"
            )
        )
    )
    # The bin index is twice the value's position among the sorted cut points, plus one if it equals a cut point.
    bin_exprs = [f"""2 * array_position(sort_array(concat(cuts_{s}, array({s}))), {s})
            + INT(array_contains(cuts_{s}, {s})) AS {s}""" for s in "ab"]
    binned = (
        _count_cells(pairs, [group_col])
        .join(cut_points, group_col)
        .selectExpr(group_col, "n", *bin_exprs)
    )
    bin_counts = binned.groupBy(group_col, "a", "b").agg(F.sum("n").alias("n"))
    for side in "ab":
        # Each window partition has at most (2 * n_bins + 3) ** 2 rows, regardless of the number of pairs.
        window = Window.partitionBy(group_col).orderBy(side)
        n_up_to = F.sum("n").over(window.rangeBetween(Window.unboundedPreceding, 0))
        n_below = F.sum("n").over(window.rangeBetween(Window.unboundedPreceding, -1))
        bin_counts = bin_counts.withColumn(
            f"rank_{side}", n_up_to + zeroifnull(n_below)
        )
    return _correlate_ranks(bin_counts, [group_col])


def _count_cells(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    non_null_pairs = pairs.dropna(subset=["a", "b"]).selectExpr(
        *group_cols, "DOUBLE(a) AS a", "DOUBLE(b) AS b"
    )
    return non_null_pairs.groupBy(*group_cols, "a", "b").agg(count("*").alias("n"))


def _correlate_ranks(pair_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Correlate ranks encoded as 2 * average rank - 1, weighting each row by its pair count ``n``.

    With this encoding, ranks are integers whose mean is the number of pairs, so the moments are exact.
    """

    def comoment(x: str, y: str) -> Column:
        n_pairs = "CAST(sum(n) AS DECIMAL(20))"
        sum_of_products = f"sum(CAST(n AS DECIMAL(20)) * rank_{x} * rank_{y})"
        return expr(
            f"DOUBLE({sum_of_products} - {n_pairs} * {n_pairs} * {n_pairs}) AS {x}{y}"
        )

    return (
        pair_counts.groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_pairs"),
            comoment("a", "b"),
            comoment("a", "a"),
            comoment("b", "b"),
        )
        .withColumn("ratio", expr("try_divide(ab, sqrt(aa * bb))"))
        .selectExpr(
            *group_cols, "n_pairs", "IF(abs(ratio) > 1, sign(ratio), ratio) AS spearman"
        )
    )
