"""Evaluate a feature layer's SQL filter against the attributes of its features.

A filter may use attribute names, signed decimal numbers, single-quoted strings, = <> < <= > >=, [NOT] IN,
[NOT] BETWEEN, [NOT] LIKE, IS [NOT] NULL, NOT, AND, OR and parentheses. Logic is three-valued. A missing attribute is
null, and a comparison is unknown unless both operands are numbers or both are strings by their JSON type.

Filters come from a manually maintained file, so their raw text never reaches Spark's parser. Each is split into
operands, which are treated as data, and a template (``shape``), such as ``v IN ( v , v ) OR v < v``. Only valid
templates are compiled to expressions over those operands, leaving operator precedence and boolean logic to Spark.
Filters with the same template share one expression.
"""

import re
from functools import reduce
from itertools import accumulate, count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substr,
    transform,
    try_element_at,
    upper,
    when,
)

from darkhour.functions import payloads
from darkhour.operators.rows import skew_aware_join, with_column_evaluated_once
from darkhour.sources.scratch import materialize_to_parquet

REJECTED = "rejected"
# Templates are evaluated in batches of this size, one scan per batch, to bound the expression size.
SHAPES_PER_SCAN = 200
# Filters nested deeper than this are rejected, since a stack overflow would fail all other filters too.
MAX_DEPTH = 100

_KEYWORD = r"(?i)\A(?:AND|OR|NOT|IN|BETWEEN|LIKE|IS|NULL|TRUE|FALSE)\z"
_VALUE = r"'(?:[^']++|'')*+'|[+-]?(?:\d++\.?+\d*+|\.\d++)(?![\p{L}\d_.])|[\p{L}_][\p{L}\d_]*+"
_TOKEN = rf"{_VALUE}|<>|<=|>=|\S"

# These patterns match templates in which every token is followed by a space and each operand is replaced by its index.
_BRACKETED_VALUE = re.compile(r"(?<!IN )\( (\d+ )\) ")
_PREDICATE = re.compile(
    r"\d+ (?:(?P<operator><>|[<>]=?|=) \d+|IS (?P<present>NOT )?NULL"
    r"|(?P<negated>NOT )?(?:(?P<list>IN) \( \d+(?: , \d+)* \)|(?P<range>BETWEEN) \d+ AND \d+|(?P<pattern>LIKE) \d+))"
)
_FACTOR = r"(?:NOT |\( )*p (?:\) )*"
_CONDITION = re.compile(rf"{_FACTOR}(?:(?:AND|OR) {_FACTOR})*")


def with_filter_result(features: DataFrame, row_filter: Column, name: str) -> DataFrame:
    """Add a column with the result of each row's filter on its ``attributes``: 'true', 'false', 'unknown' or 'rejected'.

    ``features`` is scanned more than once, so materialize it first.
    """
    rows = features.withColumn("_filter", coalesce(row_filter, lit("")))
    tokens = regexp_extract_all("_filter", lit(_TOKEN), 0)
    filters = rows.select("_filter").distinct().withColumn("_tokens", tokens)
    template = array_join(transform("_tokens", _token_type), " ")
    operands = F.filter("_tokens", lambda t: _token_type(t) == "v")
    filters = materialize_to_parquet(
        filters.withColumns({"_shape": template, "_tokens": operands})
    )
    templates = (
        row[0] for row in filters.select("_shape").distinct().toLocalIterator()
    )

    def evaluate_batch(batch: list[str]) -> DataFrame:
        result = when(lit(False), REJECTED)
        for template in batch:
            if condition := template_to_sql(template):
                result = result.when(
                    col("_shape") == template,
                    expr(f"coalesce(STRING({condition}), 'unknown')"),
                )
        batch_rows = skew_aware_join(
            rows, filters.where(col("_shape").isin(batch)), "_filter"
        )
        with_values = with_column_evaluated_once(
            batch_rows, "_values", transform("_tokens", _token_value)
        )
        return with_values.select(
            *features.columns, result.otherwise(REJECTED).alias(name)
        )

    batch_results = [
        evaluate_batch(batch)
        for batch in iter(lambda: list(islice(templates, SHAPES_PER_SCAN)), [])
    ]
    return reduce(DataFrame.union, batch_results or [evaluate_batch([])])


def template_to_sql(shape: str) -> str | None:
    """Compile a template to an SQL condition on the ``_values`` array, or return None if it is invalid."""
    tokens = shape.split()
    depths = [0, *accumulate((token == "(") - (token == ")") for token in tokens)]
    if (
        min(depths) < 0
        or depths[-1]
        or max(depths) > MAX_DEPTH
        or "NOT " * MAX_DEPTH in shape
    ):
        return None
    indices = count()
    text = "".join(f"{next(indices) if token == 'v' else token} " for token in tokens)
    for _ in range(max(depths)):
        text = _BRACKETED_VALUE.sub(r"\1", text)
    return (
        _PREDICATE.sub(_predicate_to_sql, text)
        if _CONDITION.fullmatch(_PREDICATE.sub("p", text))
        else None
    )


def _predicate_to_sql(found: re.Match) -> str:
    left, *right_operands = (
        f"_values[{index}]" for index in re.findall(r"\d+", found[0])
    )

    def build_comparison(operator: str, right: str) -> str:
        comparisons = (
            f"{left}.{field} {operator} {right}.{field}"
            for field in ("whole", "number", "text")
        )
        return f"coalesce({', '.join(comparisons)})"

    if found["operator"]:
        condition = build_comparison(found["operator"], right_operands[0])
    elif found["list"]:
        condition = f"exists(array({', '.join(right_operands)}), listed -> {build_comparison('=', 'listed')})"
    elif found["range"]:
        condition = f"({build_comparison('>=', right_operands[0])} AND {build_comparison('<=', right_operands[1])})"
    elif found["pattern"]:
        condition = f"({left}.text LIKE replace({right_operands[0]}.text, '!', '!!') ESCAPE '!')"
    else:
        condition = f"({left}.present = {bool(found['present'])})"
    return f"(NOT {condition})" if found["negated"] else condition


def _token_type(token: Column) -> Column:
    """Map a token to its template symbol. Unrecognized tokens become '?', which makes the template invalid."""
    is_symbol = token.isin("(", ")", ",", "=", "<>", "<", "<=", ">", ">=")
    is_value = token.rlike(rf"\A(?:{_VALUE})\z")
    return (
        when(token.rlike(_KEYWORD) | is_symbol, upper(token))
        .when(is_value, "v")
        .otherwise("?")
    )


def _token_value(token: Column) -> Column:
    """Resolve a token to a typed struct. ``whole`` stores integers exactly, since a double would round long ids."""

    def build_struct(text: Column, numeric_text: Column, is_present: Column) -> Column:
        integer = when(
            numeric_text.rlike(r"\A[+-]?\d+\z"), numeric_text.try_cast("decimal(38)")
        )
        fields = {
            "whole": integer,
            "number": numeric_text.try_cast("double"),
            "text": text,
            "present": is_present,
        }
        return struct(*(value.alias(field) for field, value in fields.items()))

    null_string = lit(None).cast("string")
    attribute = try_element_at("attributes", token)
    unquoted = replace(substr(token, lit(2), length(token) - 2), lit("''"), lit("'"))
    attribute_text = payloads.as_string(attribute)
    numeric_text = when(isnotnull(payloads.number_or_null(attribute)), attribute_text)
    return (
        when(token.startswith("'"), build_struct(unquoted, null_string, lit(True)))
        .when(token.rlike(r"\A[-+.\d]"), build_struct(null_string, token, lit(True)))
        .otherwise(
            build_struct(
                payloads.string_or_null(attribute),
                numeric_text,
                isnotnull(attribute_text),
            )
        )
    )
