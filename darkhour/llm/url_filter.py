"""URL filtering using explicit rules and a per-host tree of path templates.

The tree is built level by level. A segment becomes the wildcard ``*`` if it is variable: it looks like a
number or an id, or it is rare and has many siblings. It is also merged into the wildcard branch if its label
distribution is not significantly different from its siblings'. Siblings that deviate in the same direction and
are similar to each other share a branch, written ``ads|...``. Merged branches then form a single subtree. After
the first few levels, only subtrees too large for one task are still built level by level, so a crawler trap
with endlessly branching paths needs no extra passes.

A template is blocked if the smoothed fraction of bad URLs among its labelled URLs is high. This propagates a
few labels to all the pages that a site generates from the same template.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    signum,
    size,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from darkhour.llm.documents import empty_if_null, unpack_documents, with_group_totals
from darkhour.llm.url_subtrees import TreeSettings, grow_small_subtrees
from darkhour.operators.rows import skew_aware_join
from darkhour.sources.scratch import checkpoint_and_coalesce, materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches a number, a date or a hexadecimal id containing a digit, with an optional file extension.
_ID_SEGMENT_PATTERN = r"(?i)^(\d[\d_-]*|(?=[a-f-]*\d)[\da-f-]{8,})(\.[a-z\d]{1,5})?\z"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
# Up to this depth, building levels directly is cheaper than computing subtree sizes and searching for forks.
_SHALLOW_TREE_LEVELS = 2


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if absent."""
    return translate(
        regexp_extract(empty_if_null(url), _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL has no ``://``."""
    return regexp_extract(empty_if_null(url), _HOST_AND_PATH_PATTERN, 2)


def url_contains_keyword(url: Column | str, keywords: Sequence[str]) -> Column:
    """Return a weak label: true if the host or path contains a keyword, otherwise null.

    Keywords must be lowercase and match only whole tokens, delimited by non-letters.
    """
    tokens = split(lower(concat(url_host(url), url_path(url))), "[^a-z]+")
    return when(arrays_overlap(tokens, lit(list(keywords))), True)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    url_col: str = "url",
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each URL, adding or replacing the host, path, rule, template, purity and verdict columns.

    ``rules`` maps prefixes such as ``example.org/es/`` to allow or block. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match takes precedence, and block rules win
    ties. Unmatched URLs are blocked if their template is blocked. The tree is trained on ``is_bad``, a boolean
    column that is null for unlabelled rows; those rows fall back to the rule verdict as their label.

    A URL that is null or has no ``://`` gets an empty host and path. Duplicate rows are all counted,
    paths may be of any length, and empty input returns an empty DataFrame.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}.")
    parsed_urls = (
        pages.select(
            struct("*").alias("row"),
            url_host(url_col).alias("host"),
            url_path(url_col).alias("path"),
            (lit(None) if is_bad is None else is_bad).cast("boolean").alias("is_bad"),
        )
        .withColumns(
            {
                "fit": _match_longest_prefix(rules),
                "shape": _shape(col("path"), settings.max_depth),
            }
        )
        .withColumn("is_bad", coalesce("is_bad", col("fit.verdict") == BLOCK))
    )
    template_verdict = when(col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return unpack_documents(
        skew_aware_join(
            parsed_urls,
            _learn_templates(parsed_urls, settings),
            ["host", "shape"],
            "left",
        ),
        {
            "host": col("host"),
            "path": col("path"),
            "rule": col("fit.rule"),
            "template": col("template"),
            "purity": col("purity"),
            "verdict": coalesce("fit.verdict", template_verdict),
        },
    )


def _match_longest_prefix(rules: Mapping[str, str]) -> Column:
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] == ALLOW, rule)
    ):
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        matches.append(
            when(host_matches & col("path").startswith(slash + path), rule_struct)
        )
    return coalesce(*matches, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>"))


def _shape(path: Column, max_depth: int | None) -> Column:
    """Split a path into segments, replacing those that look like numbers, dates or ids with wildcards."""
    segments = array_remove(split(path, "/"), "")
    if max_depth is not None:
        tail = when(size(segments) > max_depth, lit(["**"])).otherwise(array())
        segments = concat(F.slice(segments, 1, max_depth), tail)
    return transform(
        segments, lambda segment: regexp_replace(segment, _ID_SEGMENT_PATTERN, "*")
    )


def _learn_templates(parsed_urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return (host, shape, template, purity). The tree is built from per-shape counts, not individual URLs."""
    depth_expr = "coalesce(max(size(rest)), 0)"
    shapes, metrics = checkpoint_and_coalesce(
        parsed_urls.groupBy("host", "shape")
        .agg(
            F.count("*").alias("n_urls"),
            F.count("is_bad").alias("n_labelled"),
            count_if("is_bad").alias("n_bad"),
        )
        .withColumns({"template": lit(""), "rest": col("shape")}),
        depth=depth_expr,
    )
    can_compress_paths = settings.min_fanout > 1 and settings.min_support > 0
    completed = []
    level_counter = count()
    while metrics["depth"]:
        if next(level_counter) >= _SHALLOW_TREE_LEVELS:
            with_sizes = with_group_totals(
                shapes, ["host", "template"], "shape", n_segments=(F.sum, size("shape"))
            )
            # A checkpoint would retain the planner's size estimate, whose digit count multiplies with each level's joins.
            with_sizes = materialize_to_parquet(with_sizes)
            is_small = col("n_segments") <= settings.max_subtree_segments
            completed.append(
                materialize_to_parquet(
                    grow_small_subtrees(
                        with_sizes.where(is_small).drop("n_segments"), settings
                    )
                )
            )
            shapes = with_sizes.where(~is_small).drop("n_segments")
            if shapes.isEmpty():
                break
            shapes = (
                materialize_to_parquet(_advance_to_next_fork(shapes))
                if can_compress_paths
                else shapes
            )
        completed.append(shapes.where("size(rest) = 0"))
        next_level_cols = {
            "segment": get("rest", 0),
            "rest": F.slice("rest", 2, size("rest")),
        }
        pending = shapes.where("size(rest) > 0").withColumns(next_level_cols)
        expanded = skew_aware_join(
            pending,
            _assign_branches(pending, metrics["n_rows"], settings),
            ["host", "template", "segment"],
        )
        expanded = expanded.withColumn(
            "template", concat_ws("/", "template", "branch")
        ).drop("segment", "branch")
        shapes, metrics = checkpoint_and_coalesce(
            expanded, metrics["n_rows"], depth=depth_expr
        )

    label_aggs = {"all_labelled": (F.sum, "n_labelled"), "all_bad": (F.sum, "n_bad")}
    with_totals = with_group_totals(
        reduce(DataFrame.unionByName, completed, shapes),
        ["host", "template"],
        "shape",
        **label_aggs,
    )
    purity = (col("all_bad") + settings.smoothing) / (
        col("all_labelled") + 2 * settings.smoothing
    )
    template = expr("IF(template = '', '/', template) AS template")
    return with_totals.select("host", "shape", template, purity.alias("purity"))


def _advance_to_next_fork(shapes: DataFrame) -> DataFrame:
    """Move the common prefix of each node's shapes from ``rest`` to the template, leaving each shape's last segment.

    This compresses a non-branching path of any length into one step. A node hash collision only makes it stop early.
    """
    nodes = shapes.withColumn("node", xxhash64("host", "template"))
    forks = (
        nodes.select("node", posexplode("rest").alias("level", "segment"))
        .groupBy("node", "level")
        .agg((F.min("segment") != F.max("segment")).alias("differs"))
        .where("differs")
        .groupBy("node")
        .agg(F.min("level").alias("fork"))
    )
    prefix_length = greatest(least("fork", size("rest") - 1), lit(0))
    updated_cols = {
        "template": concat_ws("/", "template", F.slice("rest", 1, prefix_length)),
        "rest": F.slice("rest", prefix_length + 1, size("rest")),
    }
    return (
        skew_aware_join(nodes, forks, "node", "left")
        .withColumns(updated_cols)
        .drop("node", "fork")
    )


def _assign_branches(
    shapes: DataFrame, n_shapes: int, settings: TreeSettings
) -> DataFrame:
    """Assign a ``branch`` name to each child (host, template, segment) at the current level."""
    node_cols = ["host", "template"]
    label_aggs = {"all_labelled": (F.sum, "n_labelled"), "all_bad": (F.sum, "n_bad")}
    children = shapes.groupBy(*node_cols, "segment").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    is_variable = (col("n_urls") < settings.min_support) & (
        col("fanout") >= settings.min_fanout
    )
    with_direction, _ = checkpoint_and_coalesce(
        with_group_totals(
            children, node_cols, "segment", fanout=(F.sum, lit(1)), **label_aggs
        )
        .withColumn(
            "side",
            when(is_variable | (col("segment") == "*"), 0).otherwise(
                _z_test_direction(settings)
            ),
        )
        .drop(*label_aggs),
        n_shapes,
    )
    with_peer_totals = with_group_totals(
        with_direction,
        [*node_cols, "side"],
        "segment",
        first_peer=(F.min, "segment"),
        **label_aggs,
    )
    should_merge = isnotnull("side") & (_z_test_direction(settings) == 0)
    branch = when(col("side") == 0, "*").when(
        should_merge, concat("first_peer", lit("|..."))
    )
    return with_peer_totals.select(
        *node_cols, "segment", coalesce(branch, "segment").alias("branch")
    )


def _z_test_direction(settings: TreeSettings) -> Column:
    """Compare a child's bad-label rate with the rest of its group using a two-proportion z-test.

    Return 1 if significantly higher, -1 if significantly lower and 0 otherwise, or null if either has too few labels.
    """
    n_child = col("n_labelled")
    n_siblings = col("all_labelled") - col("n_labelled")
    rate_diff = try_divide("n_bad", n_child) - try_divide(
        col("all_bad") - col("n_bad"), n_siblings
    )
    pooled_rate = try_divide("all_bad", "all_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * try_divide("all_labelled", n_child.cast("double") * n_siblings)
    )
    direction = when(
        rate_diff * rate_diff > settings.merge_z**2 * variance,
        signum(rate_diff).cast("int"),
    ).otherwise(0)
    return when(least(n_child, n_siblings) >= settings.min_support, direction)
