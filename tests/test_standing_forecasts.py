"""Tests for selecting the latest valid forecast per county, hour and lead, and for shuffles in the label join."""

from darkhour.operators import forecast
from darkhour.operators.labels import LABEL_KEY
from darkhour.sources import schemas
from tests.builders import at, make_df, collect_sorted_rows


def count_shuffles(df) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def test_forecast_label_join_shuffles_each_side_once(spark, many_partitions):
    forecasts = make_df(
        spark,
        schemas.FORECASTS,
        [(1, "01001", at(0), 1, 1, 0.5), (2, "01001", at(0), 13, 0, 0.5)],
    )
    labels = make_df(spark, schemas.LABELS, [("01001", at(0), 900, 1)])
    joined = forecast.standing(forecasts).join(labels, LABEL_KEY)
    assert count_shuffles(joined) == 2
    assert collect_sorted_rows(
        joined, "lead_hours", "forecast_flag", "outage_flag"
    ) == [(1, 1, 1), (13, 0, 1)]


def test_selects_latest_valid_forecast_among_duplicates_nulls_and_malformed_rows(spark):
    rerun = (7, "1001", at(0), 1, 1, 1.5)
    invalid = (9, "01001", at(0), 1, None, 0.1)
    rows = [
        rerun,
        rerun,
        invalid,
        (3, "01001", at(0), 1, 0, 0.2),
        (None, "01001", at(0), 2, 0, None),
    ]
    rows += [
        (4, None, at(0), 1, 1, 0.3),
        (5, "01001", None, 1, 1, 0.3),
        (6, "01001", at(0), None, 1, 0.3),
    ]
    rows += [
        (8, "01001", at(0.5), 1, 1, 0.3),
        (2, "", at(1), 48, 1, 0.4),
        (None, "", at(1), 48, 0, 0.9),
    ]
    assert collect_sorted_rows(
        forecast.standing(make_df(spark, schemas.FORECASTS, rows))
    ) == [
        ("00000", at(1), 48, 2, 1, 0.4),
        ("01001", at(0), 1, 7, 1, None),
        ("01001", at(0), 2, None, 0, None),
    ]
    assert forecast.standing(make_df(spark, schemas.FORECASTS, [])).count() == 0


def test_county_hour_aggregation_preserves_outcome_counts_with_one_shuffle(
    spark, many_partitions
):
    flags = {
        (0, 1): 1,
        (0, 2): 1,
        (0, 3): 0,
        (1, 1): 0,
        (1, 2): 1,
        (2, 1): 1,
        (2, 2): 0,
        (3, 1): 0,
    }
    forecasts = [
        (None, "01001", at(hour), lead, flag, None)
        for (hour, lead), flag in flags.items()
    ]
    labels = [
        ("01001", at(0), 0, 0),
        ("01001", at(0), 900, 1),
        ("01001", at(1), 0, 0),
        ("01001", at(1), 0, 0),
    ]
    labels += [
        ("01001", at(2), None, None),
        ("01003", at(0), 900, 1),
        (None, at(3), 900, 1),
        ("01001", None, 900, 1),
    ]
    aggregated = forecast.aggregate_by_county_hour(
        make_df(spark, schemas.FORECASTS, forecasts),
        make_df(spark, schemas.LABELS, labels),
    )
    assert count_shuffles(aggregated) == 1
    assert collect_sorted_rows(
        forecast.count_outcomes(aggregated, ["fips"], copies="n_forecasts")
    ) == [("01001", 2, 1, 1, 1, 3)]
