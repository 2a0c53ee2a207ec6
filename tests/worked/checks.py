"""Worked examples for the cross-check, cadence audit and forecast verification queries."""

from statistics import correlation

from darkhour.plans import cadence, crosscheck, forecasts, workflows
from tests.builders import at, record, snapshot_name
from tests.worked import NAN, register_example, series, make_county_records


def listed(*hours: float) -> list[tuple]:
    return [(1, snapshot_name(at(hour)), at(hour)) for hour in hours]


def make_forecasts(*rows: tuple) -> list[tuple]:
    """Build forecasts from (fips, hour, lead, flag[, probability]) tuples; IDs increase, so later rows are newer."""
    return [
        (forecast_id, fips, at(hour), *rest)
        for forecast_id, (fips, hour, *rest) in enumerate(rows)
    ]


@register_example(crosscheck.crosscheck_by_county)
def a_ratio_of_four_fifths_is_well_covered():
    tables = {
        "outage_records": make_county_records("01001", {0: 100, 1: 200, 2: 500})
        + make_county_records("01003", {0: 5}),
        "reference_series": series("1001", {0: 400, 1: 50, 2: 550})
        + series("1003", {0: NAN}),
    }
    return tables, [
        (
            "01001",
            3,
            correlation([100, 200, 500], [400, 50, 550]),
            0.5,
            0.8,
            2 / 3,
            0,
            1,
            True,
        ),
        ("01003", 1, None, None, None, 1.0, 0, 0, False),
    ]


@register_example(crosscheck.crosscheck_absent_hours)
def only_the_scraped_period_counts():
    tables = {
        "outage_records": make_county_records("01001", {0: 100, 2: 50}),
        "reference_series": series("1001", {-1: 900, 1: 100, 2: 200, 3: 900})
        + series("1003", {0: 5}),
    }
    return tables, [("01001", 1, 1, 1, 1, 1, 0.5), ("01003", 0, 0, 1, 0, 0, 0.0)]


@register_example(crosscheck.crosscheck_daily_trend)
def the_trailing_week_is_one_of_calendar_days():
    tables = {
        "outage_records": make_county_records(
            "01001", {0: 100, 6 * 24: 50, 7 * 24: 10}
        ),
        "reference_series": series("1001", {0: 100, 6 * 24: 200, 7 * 24: 0})
        + series("01001", {0: 100}),
    }
    return tables, [
        ("01", at(0).date(), 2, 1.0, 1.0, 1.0, 1.0),
        ("01", at(6 * 24).date(), 1, 0.25, 0.0, 250 / 400, 2 / 3),
        ("01", at(7 * 24).date(), 1, None, 1.0, 60 / 200, 1 / 2),
    ]


@register_example(crosscheck.crosscheck_clock_shift)
def of_equal_shifts_the_negative_one_wins():
    tables = {
        "outage_records": make_county_records("01001", {10: 100, 11: 100})
        + make_county_records("01003", {0: 100})
        + make_county_records("02001", {0: 100}),
        "reference_series": series("1001", dict.fromkeys([5, 6, 10, 15, 16], 100))
        + series("1003", {13: 100}),
    }
    return tables, [("01001", 2, -5, 2, 1), ("01003", 1, 0, 0, 0)]


@register_example(crosscheck.crosscheck_label_definitions)
def the_reference_keeps_its_own_threshold():
    tables = {
        "outage_records": [record(at(0), 60), record(at(0), 60), record(at(1), 30)],
        "reference_series": series("1001", {0: 100, 1: 20}),
    }
    too_low = (1, 0, 1, 0, 0.5)
    matching = (1, 0, 0, 1, 1.0)
    too_high = (0, 1, 0, 1, 0.5)
    peak_metrics = {
        25: too_low,
        50: matching,
        100: too_high,
        200: too_high,
        500: too_high,
    }
    expected = [
        ("peak", threshold, *metrics, 90 / 120)
        for threshold, metrics in peak_metrics.items()
    ]
    expected += [
        ("summed", threshold, *metrics, 150 / 120)
        for threshold, metrics in (peak_metrics | {100: matching}).items()
    ]
    return tables, expected


@register_example(cadence.pass_listing)
def delays_are_rounded_down():
    filenames = [snapshot_name(at(hour)) for hour in range(3)]
    tables = {
        "snapshot_files": [
            (1, filenames[0], at(0, seconds=1.9)),
            (1, filenames[1], at(1, seconds=-0.5)),
            (1, "notes", at(0)),
        ],
        "outage_records": [record(at(0), 1), record("never", 1), record(at(2), 1)],
    }
    return tables, [
        (1, "notes", None, 0, "ignored", None),
        (1, filenames[0], at(0), 2, "ok", 1),
        (1, filenames[1], at(1), 0, "empty", -1),
        (1, filenames[2], at(2), 1, "unlisted", None),
    ]


@register_example(cadence.gap_lost_outages)
def only_whole_hours_of_the_collectors_counties_are_lost():
    tables = {
        "snapshot_files": listed(0.5, 4, 5.5, 8),
        "outage_records": [record(at(0), 1)],
        "reference_series": series("1001", {0: 500, 1: 100, 2: 99, 3: 150.5, 4: 900})
        + series("1003", {1: 900}),
    }
    return tables, [(1, at(0.5), at(4), 2, 1, 250.5), (1, at(5.5), at(8), 0, 0, 0.0)]


@register_example(cadence.hourly_schedule_loss)
def an_hourly_schedule_keeps_each_hours_first_pass():
    records = make_county_records("01001", {0: 50, 0.5: 150}) + make_county_records(
        "01003", {0.5: 50}
    )
    return {"snapshot_files": listed(0, 0.5, 1), "outage_records": records}, [
        ("01", 2, 1, 1, 0, 0.25)
    ]


@register_example(forecasts.forecast_baseline_verification)
def a_case_needs_both_its_hours_observed():
    tables = {
        "outage_records": make_county_records(
            "01001", {0: 100, 1: 100, 3: 5, 5: 5, 6: 100}
        ),
        "snapshot_files": listed(2),
    }
    leads_without_cases = [
        (lead, 0, 0, 0, 0, None, None, None) for lead in (12, 24, 48)
    ]
    return tables, [
        (1, 1, 1, 1, 1, 0.5, 0.5, 1 / 3),
        (6, 1, 0, 0, 0, 1.0, 0.0, 1.0),
        *leads_without_cases,
    ]


@register_example(forecasts.forecast_verification)
def the_newest_usable_forecast_is_scored_on_observed_hours():
    valid_rows = [
        ("01001", 0, 6, 0),
        ("1001", 0, 6, 1),
        ("1001", 1, 6, 1),
        ("1001", 3, 48, 0),
        ("2001", 0, 6, 0),
    ]
    invalid_rows = [
        ("1001", 0, 6, 2),
        ("1001", 0, 0, 1),
        ("1001", 0, 49, 1),
        ("1001", 0.5, 6, 1),
        (None, 0, 6, 1),
    ]
    tables = {
        "outage_records": make_county_records("01001", {0: 100, 3: 100})
        + make_county_records("02001", {0: 1}),
        "snapshot_files": listed(1, 4),
        "forecasts": make_forecasts(
            *valid_rows, *invalid_rows, ("1001", 2, 7, 1), ("1001", 4, 7, 1)
        )
        * 2,
    }
    return tables, [
        ("all", "ALL", 0, 1, 1, 1, 1, 0.5, 0.5, 1 / 3),
        ("lead", "ALL", 6, 1, 0, 1, 1, 1.0, 0.5, 0.5),
        ("lead", "ALL", 48, 0, 1, 0, 0, 0.0, None, 0.0),
        ("state", "01", 0, 1, 1, 1, 0, 0.5, 0.5, 1 / 3),
        ("state", "02", 0, 0, 0, 0, 1, None, None, None),
        ("state_lead", "01", 6, 1, 0, 1, 0, 1.0, 0.5, 0.5),
        ("state_lead", "01", 48, 0, 1, 0, 0, 0.0, None, 0.0),
        ("state_lead", "02", 6, 0, 0, 0, 1, None, None, None),
    ]


@register_example(forecasts.forecast_retrospective_verification)
def absent_archive_hours_are_quiet_and_equal_probabilities_count_half():
    hourly_forecasts = [
        (0, 1, 0.9),
        (1, 1, 0.5),
        (2, 0, 0.1),
        (3, 0, NAN),
        (4, 0, 0.5),
        (5, 1, 1.0),
    ]
    rows = [
        ("1001", hour, 6, flag, probability)
        for hour, flag, probability in hourly_forecasts
    ]
    tables = {
        "reference_series": series("1001", {0: 100, 4: 100}),
        "forecasts": make_forecasts(
            *rows, ("1001", 0, 12, 1, 90.0), ("1003", 0, 24, 1, 0.5)
        ),
    }
    brier = (0.01 + 0.25 + 0.01 + 0.25) / 4
    climatology = (0.864**2 + 0.136**2) / 2
    return tables, [
        (6, 5, 2, 1 / 3, 4, brier, 1 - brier / climatology, 3.5 / 4),
        (12, 1, 1, 1.0, 0, None, None, None),
    ]


@register_example(forecasts.forecast_reliability)
def bins_whose_outage_rate_falls_are_pooled():
    hourly_forecasts = [
        (1, 0.0),
        (0, 0.2),
        (2, 0.5),
        (3, 0.58),
        (4, 0.51),
        (5, 1.0),
        (6, 0.9),
    ]
    rows = [
        ("1001", hour, 12, 0, probability) for hour, probability in hourly_forecasts
    ]
    unscored_rows = [
        ("1001", 0, 1, 1, 90.0),
        ("1001", 1, 1, 1, NAN),
        ("1003", 0, 1, 1, 0.5),
    ]
    tables = {
        "reference_series": series("1001", {0: 100, 3: 99, 4: 100, 5: 100}),
        "forecasts": make_forecasts(
            *rows, *unscored_rows, ("1001", 1, 13, 0, 0.1), ("1001", 1, 13, 1, 0.95)
        ),
    }
    return tables, [
        (12, 0, 1, 0, 0.0, 0.0, 0.0),
        (12, 2, 1, 1, 0.2, 1.0, 0.5),
        (12, 5, 3, 1, 0.53, 1 / 3, 0.5),
        (12, 9, 1, 1, 1.0, 1.0, 1.0),
        (24, 9, 1, 0, 0.95, 0.0, 0.0),
    ]


@register_example(forecasts.forecast_episode_warning)
def only_forecasts_issued_before_an_episode_can_warn():
    warned_rows = [
        ("1001", 0, 12, 0),
        ("1001", 1, 13, 1),
        ("1001", 0, 6, 0),
        ("1001", 1, 3, 1),
        ("1001", 1, 1, 0),
    ]
    other_rows = [
        ("1001", 3, 9, 1),
        ("1001", 3, 2, 0),
        ("1001", 5, 4, 1),
        ("1001", 5, 4, 0),
        ("1001", 8, 1, 1),
    ]
    tables = {
        "outage_records": make_county_records(
            "01001", {0: 100, 1: 300, 2: 99, 3: 110, 5: 120, 7: 130, 8: 100}
        ),
        "forecasts": make_forecasts(*warned_rows, *other_rows),
    }
    return tables, [
        ("01001", at(0), 2, 300, 3, 2, 12, "warned"),
        ("01001", at(3), 1, 110, 2, 1, 9, "withdrawn"),
        ("01001", at(5), 1, 120, 1, 0, None, "missed"),
        ("01001", at(7), 2, 130, 0, 0, None, "unforecast"),
    ]


@register_example(workflows.snapshots_to_scorecard)
def a_trusted_case_needs_a_covered_county_and_an_observed_issue_hour():
    customers_by_hour = {0: 100, 1: 100, 3: 100}
    rows = [
        ("1001", 0, 1, 1),
        ("1001", 1, 1, 1),
        ("1001", 2, 1, 0),
        ("1001", 3, 1, 0),
        ("1003", 1, 1, 1),
    ]
    tables = {
        "outage_records": make_county_records("01001", customers_by_hour)
        + make_county_records("01003", {0: 10, 1: 10})
        + make_county_records("02001", {0: 1}),
        "reference_series": series("1001", customers_by_hour)
        + series("1003", {0: 320}),
        "snapshot_files": listed(2),
        "forecasts": make_forecasts(*rows),
    }
    metrics = (0.5, 0.75, 5, 2 / 4, 3, 1 / 2, 1 / 3)
    return tables, [
        ("01", 2, 1, *metrics),
        ("02", 1, 0, None, None, 0, None, 0, None, None),
        ("ALL", 3, 1, *metrics),
    ]
