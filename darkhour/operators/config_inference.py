"""Infer the field mappings of a source's config from its payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    lit,
    posexplode,
)

from darkhour.functions import payloads
from darkhour.functions.numbers import parse_grouped_count
from darkhour.functions.text import county_name_key
from darkhour.operators.platforms import CountyFeed, FeatureLayer
from darkhour.operators.platforms.base import with_body
from darkhour.operators.platforms.feature_layer import PAGE_KEY
from darkhour.operators.rows import first_per_key, skew_aware_join
from darkhour.sources.scratch import checkpoint

_FIELD_KEY = ["utility_id", "platform", "records_key", "field"]

# Field name patterns that hint at a role. They only choose among fields whose values already qualify.
_NAME_SUGGESTS_AFFECTED = "INT(field RLIKE '(?i)cust|affect|out|impact')"
_NAME_SUGGESTS_SERVED = "INT(field RLIKE '(?i)serv|total|track')"
_NAME_SUGGESTS_ID = "INT(field RLIKE '(?i)id$|ticket|incident|event')"

_IS_FEED = f"platform = '{CountyFeed.name}'"
_COUNTY_SHARE = "try_divide(sum(IF(is_county IS NULL, 0, n)), sum(n))"

# Maps each setting to SQL expressions: (eligibility predicate, ranking score, reported support).
FIELD_ROLE_RULES = {
    "county_field": (
        f"{_IS_FEED} AND county_share >= 0.5",
        "county_share",
        "county_share",
    ),
    "customers_field": (
        f"count_share >= 0.5 AND {_NAME_SUGGESTS_ID} = 0",
        f"""count_share + 2 * {_NAME_SUGGESTS_AFFECTED} - 3 * {_NAME_SUGGESTS_SERVED} - position_share + unique_share / 2
            - INT({_IS_FEED} AND is_largest)""",
        "count_share",
    ),
    "served_field": (
        f"{_IS_FEED} AND is_largest",
        f"count_share + {_NAME_SUGGESTS_SERVED}",
        "count_share",
    ),
    # A row number within a response is not a stable ID across passes.
    "id_field": (
        f"NOT {_IS_FEED} AND unique_share >= 0.5",
        f"unique_share + 2 * {_NAME_SUGGESTS_ID} - position_share / 2",
        "unique_share",
    ),
}


def extract_candidate_records(polls: DataFrame, feature_pages: DataFrame) -> DataFrame:
    """Extract candidate records: the elements of top-level arrays in poll responses, and feature attributes."""
    body = col("body")
    poll_cols = ["utility_id", "poll_id", "observed_at"]
    members = coalesce(payloads.as_map(body), create_map(lit(""), body))
    feed_records = (
        with_body(polls)
        .select(*poll_cols, explode(members).alias("records_key", "member"))
        .select(
            *poll_cols,
            "records_key",
            posexplode(payloads.as_array(col("member"))).alias("place", "object"),
        )
        .withColumn("platform", lit(CountyFeed.name))
    )
    layer_records = (
        with_body(
            first_per_key(feature_pages, PAGE_KEY, desc("response_id")).join(
                polls.select(*poll_cols), "poll_id"
            )
        )
        .select(
            *poll_cols,
            "page_offset",
            posexplode(payloads.as_array(body, "$.features")).alias("place", "feature"),
        )
        .select(
            *poll_cols,
            lit("features").alias("records_key"),
            expr("page_offset + place AS place"),
            payloads.member(col("feature"), "$.attributes").alias("object"),
            lit(FeatureLayer.name).alias("platform"),
        )
    )
    return feed_records.unionByName(layer_records)


def profile_fields(candidate_records: DataFrame, counties: DataFrame) -> DataFrame:
    """Profile the values of each field in a source's latest record array.

    Statistics cover all polls, but fields removed by a schema change are excluded.
    """
    value_counts = (
        candidate_records.select(
            "*", explode(payloads.as_map(col("object"))).alias("field", "value")
        )
        .withColumn("text", payloads.as_string(col("value")))
        .groupBy(*_FIELD_KEY, "poll_id", "observed_at", "text")
        .agg(
            expr("count(text) AS n"),
            expr("count_if(text = STRING(place + 1)) AS n_positions"),
        )
        .withColumns(
            {
                "number": parse_grouped_count(col("text")),
                "name_key": county_name_key("text"),
            }
        )
    )
    known_names = counties.select(
        county_name_key("county_name").alias("name_key"), lit(1).alias("is_county")
    )
    values = checkpoint(
        skew_aware_join(value_counts, known_names.distinct(), "name_key", "left").drop(
            "text", "name_key"
        )
    )
    window_clause = "OVER (PARTITION BY utility_id, records_key)"
    is_largest = f"count(magnitude) {window_clause} > 1 AND magnitude <=> max(magnitude) {window_clause}"
    return (
        values.groupBy(*_FIELD_KEY)
        .agg(
            expr("sum(n) AS n_values"),
            expr("max(observed_at) AS last_seen"),
            expr("try_divide(sum(IF(number IS NULL, 0, n)), sum(n)) AS count_share"),
            expr(
                "try_divide(sum(n * log1p(greatest(number, 0))), sum(n)) AS magnitude"
            ),
            expr(f"{_COUNTY_SHARE} AS county_share"),
            expr("try_divide(count_if(n > 0), sum(n)) AS unique_share"),
            expr("try_divide(sum(n_positions), sum(n)) AS position_share"),
        )
        .join(_current_fields(values), _FIELD_KEY, "semi")
        .withColumn("magnitude", expr("IF(count_share >= 0.5, magnitude, NULL)"))
        .withColumn("is_largest", expr(is_largest))
    )


def _current_fields(values: DataFrame) -> DataFrame:
    """Return the fields of each source's latest record array. Feeds require county names, to skip error arrays."""
    fields = values.groupBy(*_FIELD_KEY, "poll_id", "observed_at").agg(
        expr(f"{_COUNTY_SHARE} AS county_share"), F.sum("n").alias("n_values")
    )
    record_fields = fields.where(f"NOT {_IS_FEED} OR county_share >= 0.5")
    order_by = [
        *map(desc, ("observed_at", "poll_id", "county_share", "n_values")),
        "records_key",
    ]
    latest = first_per_key(record_fields, ["utility_id"], *order_by)
    return fields.join(
        latest, ["utility_id", "platform", "records_key", "poll_id"], "semi"
    )


def propose_config(profiles: DataFrame, configs: DataFrame) -> DataFrame:
    """Propose the top-scoring field per utility and setting, and compare it with the effective config.

    ``support`` is the fraction of the field's values that fit the role. The proposed records key is the
    key of the array containing the county names; a feed whose root is an array needs none.
    """
    rules = [(setting, "field", *rule) for setting, rule in FIELD_ROLE_RULES.items()]
    predicate, score, support = FIELD_ROLE_RULES["county_field"]
    rules.append(
        (
            "records_key",
            "records_key",
            f"{predicate} AND records_key != ''",
            score,
            support,
        )
    )
    candidate_structs = ", ".join(
        f"struct('{setting}' AS setting, {name} AS proposed, {predicate} AS ok, {score} AS score, {support} AS support)"
        for setting, name, predicate, score, support in rules
    )
    best = first_per_key(
        profiles.selectExpr(
            "utility_id",
            "platform",
            "n_values",
            "last_seen",
            f"inline(array({candidate_structs}))",
        ).where("ok"),
        ["utility_id", "setting"],
        desc("score"),
        desc("n_values"),
        "proposed",
    )
    configured = configs.unpivot(
        "utility_id", [setting for setting, *_ in rules], "setting", "configured"
    )
    status = "CASE WHEN configured IS NULL THEN 'new' WHEN configured = proposed THEN 'confirmed' ELSE 'changed' END"
    return best.join(configured, ["utility_id", "setting"], "left").selectExpr(
        "utility_id",
        "platform",
        "setting",
        "proposed",
        "configured",
        f"{status} AS verdict",
        "support",
        "n_values",
        "last_seen",
    )
