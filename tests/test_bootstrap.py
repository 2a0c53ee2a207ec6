"""Test bootstrap confidence intervals against the exact resampling distribution and a known true ratio."""

from itertools import product
from math import exp, factorial, prod

import numpy as np
import pytest

from darkhour.operators.bootstrap import bootstrap_agreement_intervals, poisson_weights
from tests.builders import at, make_df, collect_sorted_rows

PAIRS_SCHEMA = "fips STRING, time_block TIMESTAMP, customers_scraped BIGINT, customers_reference DOUBLE, verdict STRING"


def test_weights_are_poisson_and_independent_between_days():
    weights = poisson_weights(np.arange(-20, 20), 5000)
    frequencies = np.bincount(weights.ravel())[:5] / weights.size
    assert frequencies == pytest.approx(
        [exp(-1) / factorial(n) for n in range(5)], abs=0.004
    )
    assert np.abs(np.corrcoef(weights) - np.eye(40)).max() < 0.06


def test_bounds_match_quantiles_of_exact_resampling_distribution(spark):
    daily_values = [
        (10, 40.0, "both"),
        (300, 250.5, "false"),
        (7, None, "neither"),
        (90, 20.0, "missed"),
    ]
    rows = [
        ("01001", at(24 * day + 23), *day_values)
        for day, day_values in enumerate(daily_values)
    ]
    county, overall = collect_sorted_rows(
        bootstrap_agreement_intervals(make_df(spark, PAIRS_SCHEMA, rows))
    )
    assert county[1:] == overall[1:] and (county[1], county[2], county[5]) == (
        4,
        407 / 310.5,
        0.5,
    )

    weights = np.array(list(product(range(9), repeat=4)))
    unnormalised_probs = np.array(
        [prod(1 / factorial(n) for n in resample) for resample in weights]
    )
    metrics = [
        ([10, 300, 7, 90], [40, 250.5, 0, 20], county[3:5]),
        ([1, 0, 1, 0], [1] * 4, county[6:]),
    ]
    for numerators, denominators, bounds in metrics:
        is_defined = weights @ denominators != 0
        ratios = weights[is_defined] @ numerators / (weights[is_defined] @ denominators)
        probs = unnormalised_probs[is_defined] / unnormalised_probs[is_defined].sum()
        for quantile, bound in zip([0.025, 0.975], bounds):
            assert (
                probs[ratios < bound].sum() - 0.01
                <= quantile
                <= probs[ratios <= bound].sum() + 0.01
            )


def test_intervals_have_nominal_coverage_and_are_independent_of_row_order(spark):
    rng, rows = np.random.default_rng(0), []
    for county, day in product(range(300), range(60)):
        # All hours in a day share the same error, so resampling individual pairs would give far too narrow intervals.
        reference, daily_ratio = rng.uniform(500, 1500), rng.normal(0.8, 0.1)
        rows += [
            (
                str(county),
                at(24 * day + hour),
                round(daily_ratio * reference),
                reference,
                "both",
            )
            for hour in range(4)
        ]
    intervals = collect_sorted_rows(
        bootstrap_agreement_intervals(make_df(spark, PAIRS_SCHEMA, rows))
    )
    assert 0.91 <= np.mean([row[3] <= 0.8 <= row[4] for row in intervals]) <= 0.98
    assert (
        collect_sorted_rows(
            bootstrap_agreement_intervals(
                make_df(spark, PAIRS_SCHEMA, rows[::-1]).repartition(5)
            )
        )
        == intervals
    )


def test_bounds_are_null_for_single_date_or_undefined_metric_and_empty_input_returns_no_rows(
    spark,
):
    rows = [("A", at(0), 5, 10.0, "neither")] * 2 + [
        ("B", at(0), 5, None, "neither"),
        ("B", at(24), 5, 0.0, "neither"),
    ]
    assert collect_sorted_rows(
        bootstrap_agreement_intervals(make_df(spark, PAIRS_SCHEMA, rows)).where(
            "fips != 'ALL'"
        )
    ) == [
        ("A", 1, 0.5, None, None, 1.0, None, None),
        ("B", 2, None, None, None, 1.0, 1.0, 1.0),
    ]
    assert bootstrap_agreement_intervals(make_df(spark, PAIRS_SCHEMA, [])).isEmpty()
