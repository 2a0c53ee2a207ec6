"""Examples for the snapshot record, county assignment and label queries."""

from darkhour.plans import events, labels, placement, snapshots
from tests.builders import at, box, county, entry, record, snapshot_name
from tests.worked import (
    NAN,
    NULL_COORDINATES,
    THREE_COUNTIES,
    register_example,
    series,
    make_county_records,
)

# Centred on (-2, 5), which in Web Mercator metres is about (-222639, 557305).
WESTERN_COUNTY = county("01001", box(-3, 4, -1, 6))


def point(longitude: float, latitude: float, customers: int, hour: float = 0) -> dict:
    return record(
        at(hour), customers, longitude=float(longitude), latitude=float(latitude)
    )


@register_example(snapshots.snapshot_summary)
def every_row_counts():
    rows = [
        *[record(at(0), 5)] * 2,
        record("never", -2),
        record(at(0), 0, "V"),
        record(at(0), 1, collector_id=2),
    ]
    name = snapshot_name(at(0))
    return {"outage_records": rows}, [
        (1, name, "U", 3, 8),
        (1, name, "V", 1, 0),
        (2, name, "U", 1, 1),
    ]


@register_example(snapshots.double_count_audit)
def only_one_id_in_one_visit_is_doubled():
    outages = [
        ("A", 5),
        ("A", 7),
        ("A", 7),
        ("a", 1),
        (None, 2),
        (None, 2),
        ("", 3),
        ("", 3),
    ]
    rows = [record(at(0), n, raw_id=raw_id) for raw_id, n in outages] + [
        record(at(0), 4, collector_id=2)
    ] * 2
    rows += [record(at(1), 9), record("never", 100), record(at(0), 1, "V")]
    return {"outage_records": rows}, [("U", 11, 47, 3, 16, 1), ("V", 1, 1, 0, 0, 0)]


@register_example(snapshots.frozen_feed_runs)
def a_run_needs_four_visits_three_rows_and_two_hours():
    def make_poll_records(
        utility_id: str, hours: list[float], counts: list[int]
    ) -> list[dict]:
        return [
            record(at(hour), n, utility_id, latitude=NAN)
            for hour in hours
            for n in counts
        ]

    rows = (
        make_poll_records("U", [0, 0.5, 1], [1, 2, 2])
        + make_poll_records("U", [2], [2, 1, 2])
        + make_poll_records("U", [3], [1, 1, 2])
    )
    rows += make_poll_records(
        "BRIEF", [0, 0.5, 1, 1.99], [1, 2, 3]
    ) + make_poll_records("RARE", [0, 1, 5], [1, 2, 3])
    return {
        "outage_records": rows + make_poll_records("SMALL", [0, 1, 2, 3], [1, 2])
    }, [(1, "U", at(0), at(2), 4, 3)]


@register_example(snapshots.collector_agreement)
def everyone_is_compared_with_the_least_collector():
    def make_records(collector_id: int, hour: float, *outages: tuple) -> list[dict]:
        return [
            record(at(hour), n, raw_id=raw_id, collector_id=collector_id)
            for raw_id, n in outages
        ]

    primary = (
        make_records(5, 0, ("A", 5), ("B", 2), (None, -1))
        + make_records(5, 0.5, ("A", 9))
        + make_records(5, 1, ("A", 1))
    )
    standby = make_records(
        2, 0.25, ("A", 9), ("B", 3), ("b", 1), ("b", 1)
    ) + make_records(7, 0, ("", 4))
    standby += make_records(2, 2, (None, 1)) + make_records(7, 2, ("", 2))
    return {"outage_records": primary, "standby_records": standby}, [
        ("U", at(0), 2, 5, 1, 2, 14, 9, 2, 1, 0, 1, 2 / 3),
        ("U", at(0), 2, 7, 1, 1, 14, 4, 0, 3, 0, 0, 0.0),
        ("U", at(2), 2, 7, 1, 1, 1, 2, 0, 0, 0, 0, None),
    ]


@register_example(labels.standby_failover_labels)
def standbys_fill_only_the_hours_without_any_readable_main_record():
    primary = [
        record(at(0), 60),
        record(at(2), 5, **NULL_COORDINATES),
        record("unreadable", 500, "V"),
    ]
    redundant = [
        record(at(0.5), 900),
        record(at(2), 900),
        *make_county_records("01003", {0: 900}),
    ]
    failover = [
        record(at(0), 40, "V"),
        record(at(1), 70, collector_id=2),
        record(at(1.5), 80, collector_id=3),
    ]
    tables = {
        "outage_records": primary,
        "standby_records": [
            *redundant,
            *failover,
            record(at(3), 900, **NULL_COORDINATES),
        ],
    }
    return tables, [("01001", at(0), 100, 1, 1), ("01001", at(1), 80, 0, 1)]


@register_example(events.outage_lifecycles)
def an_id_is_reused_after_more_than_six_hours():
    reused_at = at(12, microseconds=1)
    rows = [
        record(at(0), 5),
        record(at(0), 9, collector_id=2),
        record(at(6), 3),
        record(reused_at, 4),
    ]
    rows += [
        record(at(9), 1, raw_id=""),
        record(at(9), 1, source_platform="countyjson"),
    ]
    return {"outage_records": rows}, [
        ("U", "A", at(0), at(6), 21600, 2, 9, 3),
        ("U", "A", reused_at, reused_at, 0, 1, 4, 4),
    ]


@register_example(events.county_outage_episodes)
def an_unflagged_or_absent_hour_ends_an_episode():
    tables = {
        "outage_records": make_county_records(
            "01001", {0: 100, 1: 300, 2: 99, 3: 150, 5: 120}
        ),
        "reference_series": series("1001", {0: 99.5, 1: 100})
        + series("1003", {3: 500}),
    }
    return tables, [
        ("01001", at(0), at(1), 2, 300, 400, 1),
        ("01001", at(3), at(3), 1, 150, 150, 0),
        ("01001", at(5), at(5), 1, 120, 120, 0),
    ]


@register_example(events.storm_footprints)
def storms_spread_by_hour_or_by_border_but_not_by_both_at_once():
    rows = make_county_records(
        "01003", {0: 100, 1: 200, 2: 99, 3: 500}
    ) + make_county_records("01001", {1: 150, 2: 100})
    return {"outage_records": rows + make_county_records("99999", {1: 100})}, [
        (at(0), "01003", at(2), 2, 4, 550, 350),
        (at(1), "99999", at(1), 1, 1, 100, 100),
        (at(3), "01003", at(3), 1, 1, 500, 500),
    ]


@register_example(labels.county_hour_summed)
def a_visit_is_summed_and_visits_are_not():
    same_poll_rows = [
        record(at(0), 30),
        record("2024-08-29T19:00:00-05:00", 30),
        record(at(0), -5),
    ]
    other_poll_rows = [
        record(at(0.5), 50),
        record(at(0), 54, collector_id=2),
        record(at(0), 45, "V"),
    ]
    return {"outage_records": same_poll_rows + other_poll_rows}, [
        ("01001", at(0), 100, 1)
    ]


@register_example(labels.utility_hour_peak)
def the_earliest_of_equal_peaks_counts():
    rows = [record(at(0), 5), record(at(0.5), 9, collector_id=2), record(at(0.25), 9)]
    rows += [record(at(0), -3, "V"), record(at(0.5), -1, "V")]
    return {"outage_records": rows}, [
        ("01001", at(0), "U", 9, at(0.25), 3),
        ("01001", at(0), "V", -1, at(0.5), 2),
    ]


@register_example(labels.label_rate_rollup)
def september_begins_at_hour_48():
    rows = (
        make_county_records("01001", {0: 100, 48: 100})
        + make_county_records("01003", {47: 1})
        + make_county_records("02001", {0: 1})
    )
    groups = [
        ("all", "ALL", "ALL", 4, 2, 3, 1 / 2),
        ("month", "ALL", "2024-08", 3, 1, 3, 1 / 3),
        ("month", "ALL", "2024-09", 1, 1, 1, 1.0),
        ("state", "01", "ALL", 3, 2, 2, 2 / 3),
        ("state", "02", "ALL", 1, 0, 1, 0.0),
        ("state_month", "01", "2024-08", 2, 1, 2, 1 / 2),
        ("state_month", "01", "2024-09", 1, 1, 1, 1.0),
        ("state_month", "02", "2024-08", 1, 0, 1, 0.0),
    ]
    return {"outage_records": rows}, [(*group, group[-1] / 0.136) for group in groups]


@register_example(labels.coverage_map)
def a_peak_of_zero_is_no_gap():
    rows = make_county_records("01001", {0: -1, 1: 0, 2: 0}) + make_county_records(
        "99999", {0: 5}
    )
    return {"outage_records": rows}, [
        ("01001", "QA", "St. Dova", 0, at(1), 3),
        ("01003", "QA", "Brel", None, None, 0),
    ]


@register_example(labels.area_crosswalk_labels)
def an_area_counts_once_in_each_of_its_counties():
    crosswalk = [("U", " SÜD", "1001"), ("U", "süd", "01001"), ("U", "Süd", "1003")]
    crosswalk += [("u", "mills", "1001"), ("U", "mills", None), ("U", "", "1001")]
    areas = [("Süd", 120), ("Süd", 120), ("mills", 800), ("", 700)]
    rows = [record(at(0), n, area_name=name, **NULL_COORDINATES) for name, n in areas]
    rows += [
        record(at(0), 900, area_name="Süd", longitude=50.0),
        record(at(0), 5, "V"),
        record(at(1), 7),
    ]
    expected = [
        ("01001", at(0), 125, 1, 2),
        ("01001", at(1), 7, 0, 0),
        ("01003", at(0), 120, 1, 2),
    ]
    return {"outage_records": rows, "area_crosswalk": crosswalk}, expected


@register_example(labels.coordinate_repair_labels)
def the_first_repair_that_fits_counts_and_none_is_combined():
    # Swapping (2.5, 5.5) matches two overlapping eastern counties, so no sign correction is applied.
    eastern_counties = [
        county("02001", box(5.25, 2.25, 6, 3)),
        county("02003", box(5.25, 2.25, 7, 3)),
    ]
    rows = [
        point(-2, 5, 1),
        point(5, -2, 100),
        point(5, -2, 100),
        point(2, 5, 2, hour=1),
    ]
    rows += [
        point(-222639, 557305, 3, hour=2),
        point(2.5, 5.5, 4, hour=3),
        point(-2, 5, 5, hour=4),
    ]
    rows += [
        point(5, 2, 900, hour=4),
        point(-5.5, 2.5, 900, hour=4),
        point(float("inf"), 5, 900, hour=4),
    ]
    return {"outage_records": rows, "counties": [WESTERN_COUNTY, *eastern_counties]}, [
        ("01001", at(0), 100, 1, 2),
        ("01001", at(1), 2, 0, 1),
        ("01001", at(2), 3, 0, 1),
        ("01001", at(4), 5, 0, 0),
        ("02001", at(3), 4, 0, 1),
        ("02003", at(3), 4, 0, 1),
    ]


@register_example(placement.coordinate_fault_audit)
def each_fault_is_named():
    rows = [
        point(5, -2, 1),
        point(5, -2, 2),
        point(2, 5, 4),
        point(-222639, 557305, 8),
        point(0, 0, 16),
    ]
    return {
        "outage_records": [*rows, point(50, 50, 32), point(-2, 5, 64)],
        "counties": [WESTERN_COUNTY],
    }, [
        ("U", "projected", 1, 1, 8),
        ("U", "sign_lost", 1, 1, 4),
        ("U", "swapped", 1, 2, 3),
        ("U", "unexplained", 1, 1, 32),
        ("U", "zeroed", 1, 1, 16),
    ]


@register_example(placement.placement_audit)
def an_overlap_does_not_hide_a_point_on_a_border():
    rows = (
        make_county_records("1001", {0: 1})
        + make_county_records("99999", {0: 2})
        + [point(NAN, 0.5, 4), record("never", 64)]
    )
    rows += [point(0.5, 0.5, 8), point(1.75, 0.5, 16), point(1, 0.5, 32)]
    return {"outage_records": rows, "counties": THREE_COUNTIES}, [
        ("U", 6, 2, 1, 2, 1, 1, 1, 36)
    ]


@register_example(placement.area_crosswalk_inference)
def a_point_votes_once():
    area_longitudes = [
        *[("Süd", 0.5)] * 3,
        (" SÜD", 1.25),
        ("süd", 1.3),
        ("tie", 1.75),
        (" ", 0.5),
        ("at sea", 9.0),
    ]
    rows = [
        record(at(hour), 1, area_name=name, longitude=lon)
        for hour, (name, lon) in enumerate(area_longitudes)
    ]
    expected = [("U", "süd", "01003", 3, 2, 2 / 3), ("U", "tie", "01003", 2, 2, 1 / 2)]
    return {"outage_records": rows, "counties": THREE_COUNTIES}, expected


@register_example(placement.utility_territory)
def the_newest_entry_names_the_states():
    rows = (
        make_county_records("01001", {0: 1, 2: 1})
        + make_county_records("02001", {1: 1})
        + make_county_records("99999", {1: 1})
        + [record(at(0), 1, "V")]
    )
    registry = [
        entry(1, "U") | {"states": ["QB"]},
        entry(2, "U") | {"states": [" qa"], "enabled": False},
    ]
    return {"outage_records": rows, "registry": registry, "counties": THREE_COUNTIES}, [
        ("U", "01001", 2, 0.5, at(0), at(2), True),
        ("U", "02001", 1, 0.25, at(1), at(1), False),
        ("U", "99999", 1, 0.25, at(1), at(1), None),
        ("V", "01001", 1, 1.0, at(0), at(0), None),
    ]


@register_example(placement.root_quadkey_suggestions)
def tiles_are_columns_128_and_129_of_row_127():
    rows = [point(lon, 0.5, 1) for lon in (0.5, 0.5, 1.75, 9)] + [
        record(at(0), 1, "LAYER"),
        record(at(0), 1, "WORLD"),
    ]
    registry = [
        entry(1, "U", root_quadkeys=["12222223", "122222220"]),
        entry(2, "LAYER", "arcgis"),
        entry(3, "WORLD"),
    ]
    expected = [
        ("U", "12222222", 2, False),
        ("U", "12222223", 1, True),
        ("WORLD", "12222222", 1, True),
    ]
    return {
        "outage_records": rows,
        "registry": registry,
        "counties": THREE_COUNTIES,
    }, expected


@register_example(labels.county_quarter_hour_labels)
def nothing_is_carried_into_an_empty_quarter():
    records = make_county_records(
        "1", {0: 150, 0.2: 20, 0.5: 30}
    ) + make_county_records("1", {0.7: 70}, "V")
    return {"outage_records": records}, [
        ("00001", at(0), 150, 1),
        ("00001", at(0.5), 100, 1),
    ]


@register_example(labels.labels_incremental_refresh)
def a_late_file_raises_one_hour_and_an_unlisted_one_adds_another():
    snapshot_files = [
        (1, snapshot_name(at(hour)), at(arrival_hour))
        for hour, arrival_hour in [(0, 0), (1, 1), (0.5, 48.5)]
    ]
    return {
        "outage_records": make_county_records("1", {0: 5, 0.5: 200, 1: 7, 2: 9}),
        "snapshot_files": snapshot_files,
    }, [
        ("00001", at(0), 200, 1, 5, "updated"),
        ("00001", at(1), 7, 0, 7, "unchanged"),
        ("00001", at(2), 9, 0, None, "inserted"),
    ]


@register_example(placement.nearest_county_for_strays)
def a_point_on_a_border_one_offshore_and_one_far_out():
    points = [(0.5, 0.5), (0.5, 1.0), (0.5, 1.0), (1.03, 1.5), (1.06, 1.5)]
    records = [record(at(0), 1, latitude=lat, longitude=lon) for lat, lon in points]
    expected = [
        (0.5, 1.0, 2, "01001", 0.0),
        (1.03, 1.5, 1, "01003", 0.03),
        (1.06, 1.5, 1, None, None),
    ]
    return {"outage_records": records}, expected
