"""Examples for the utility comparison, collector comparison and coverage-weighted verification queries."""

from darkhour.plans import forecasts, snapshots, utilities
from tests.builders import at, entry, record, snapshot_name
from tests.worked import NAN, register_example, series, make_county_records


@register_example(utilities.utility_marginal_coverage)
def the_second_largest_utility_adds_nothing():
    records = make_county_records("1", {0: 1, 1: 1, 2: 1}, "BIG") + make_county_records(
        "1", {0: 1, 1: 1}, "INSIDE"
    )
    records += make_county_records("1", {2: 1, 3: 1, 5: 1}, "a") + make_county_records(
        "1", {3: 1, 4: 0}, "Z"
    )
    reference_rows = series("1", {0: 100, 1: 100, 2: 100, 3: 100, 4: 100, 5: 99})
    return {"outage_records": records, "reference_series": reference_rows}, [
        ("BIG", 1, 3, 3, 3, 0.6),
        ("Z", 2, 1, 1, 4, 0.8),
    ]


@register_example(utilities.utility_interruption_minutes)
def a_pass_holds_across_midnight_but_not_through_a_gap():
    snapshot_files = [
        (1, snapshot_name(at(hour)), at(99)) for hour in (23, 23.5, 30, 30.25)
    ]
    records = [record(at(23.5), 10)] * 2 + [
        record(at(23.5), -5),
        record(at(30), 4),
        record(at(30.25), 999),
    ]
    records += [record(at(5), 999), record(at(23), 1, "V")]
    registry = [
        entry(1, "U") | {"customers_served": 1},
        entry(2, "U") | {"customers_served": 100},
    ]
    return {
        "outage_records": records,
        "snapshot_files": snapshot_files,
        "registry": registry,
    }, [
        (1, "U", at(0).date(), 600.0, 20, 60.0, 6.0),
        (1, "U", at(24).date(), 1260.0, 20, 75.0, 12.6),
        (1, "V", at(0).date(), 30.0, 1, 60.0, None),
    ]


@register_example(snapshots.outage_sighting_matches)
def the_nearer_standby_sighting_takes_the_one_main_sighting():
    primary = [
        record(at(0), 5, raw_id="A"),
        record(at(0), 9, raw_id=""),
        record(at(1), 1, raw_id=""),
    ]
    standby = [
        record(at(0.25), 7, latitude=0.5005),
        record(at(0), 8, latitude=0.501),
        record(at(1), 2, raw_id=""),
    ]
    return {
        "outage_records": primary,
        "standby_records": [*standby, record(at(0), 1, latitude=NAN)],
    }, [
        ("U", at(0), 1, 0.501, 0.5, 8, None, None, None, None, None),
        ("U", at(0.25), 1, 0.5005, 0.5, 7, at(0), 1, 9, 0.0005, True),
        ("U", at(1), 1, 0.5, 0.5, 2, at(1), 1, 1, 0.0, False),
    ]


@register_example(forecasts.coverage_weighted_verification)
def a_quarter_covered_an_overcovered_and_an_unchecked_county():
    tables = {
        "outage_records": make_county_records("1", {0: 50})
        + make_county_records("2", {0: 300})
        + make_county_records("3", {0: 100}),
        "reference_series": series("1", {0: 200}) + series("2", {0: 100}),
        "snapshot_files": [],
        "forecasts": [
            (1, "1", at(0), 6, 1),
            (2, "2", at(0), 6, 1),
            (3, "3", at(0), 12, 0),
            (4, "3", at(9), 24, 0),
        ],
    }
    scores = (2, 1.0, 0.0, 0.25, 0.0, 1.0, 0.2, 0.8)
    return tables, [
        (0, 3, *scores),
        (6, 2, *scores),
        (12, 1, 0, 0.0, 0.0, 0.0, 0.0, None, None, None),
    ]
