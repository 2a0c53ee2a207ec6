"""Examples for the queries on ingested HTTP responses."""

from darkhour.plans import collection, payloads, workflows
from tests.builders import serialize_payload, at, box, county, entry, make_poll
from tests.worked import register_example

FEED = entry(1, "F", "countyjson", state_code=" qa")


def feed(*entries: tuple) -> list[dict]:
    return [
        dict(zip(["County Name", "Customers Out", "All"], values)) for values in entries
    ]


@register_example(payloads.county_name_map)
def the_last_county_of_a_name_wins():
    counties = [
        ("01001", "Saint Dova County", 1),
        ("01003", "St. Dova", 1),
        ("01005", "Ste Dova", 0),
    ]
    counties += [
        ("01007", "Sainte Dova", 0),
        ("01009", "Doña City and Borough", 0),
        ("02001", "St. Dova", 0),
    ]
    return {
        "counties": [
            county(fips, box(0, 0, 1, 1), name=name, file_row=row)
            for fips, name, row in counties
        ]
    }, [
        ("01", "doacityand", "01009", 1, ""),
        ("01", "saintedova", "01007", 1, ""),
        ("01", "stdova", "01003", 3, "01001,01005"),
        ("02", "stdova", "02001", 1, ""),
    ]


@register_example(payloads.county_name_lookup)
def states_come_as_letters_or_digits_and_nothing_is_guessed():
    registry = [
        FEED,
        entry(2, "G", "countyjson", state_code="1"),
        entry(3, "H", "countyjson", state_code="ZZ"),
    ]
    polls = [
        make_poll(
            1,
            "F",
            feed(("BREL County", 0), ("BREL County", "x"), ("Brell", 1), (None, 1)),
        )
    ]
    polls += [
        make_poll(2, "G", feed(("Saint Dova", 1))),
        make_poll(3, "H", feed(("Brel", 1))),
    ]
    return {"registry": registry, "polls": polls}, [
        ("F", "BREL County", "01", "brel", "01003", 2),
        ("F", "Brell", "01", "brell", None, 1),
        ("G", "Saint Dova", "01", "stdova", "01001", 1),
        ("H", "Brel", None, "brel", None, 1),
    ]


@register_example(payloads.county_name_suggestions)
def a_suggestion_is_at_most_two_edits_away():
    names = ["Brel", "Brell", "Brell", "St Dxxa", "Bxxx", "County"]
    return {
        "registry": [FEED],
        "polls": [make_poll(1, "F", feed(*((name, 1) for name in names)))],
    }, [
        ("F", "Brell", 2, "01003", 1),
        ("F", "Bxxx", 1, None, None),
        ("F", "County", 1, None, None),
        ("F", "St Dxxa", 1, "01001", 2),
    ]


@register_example(payloads.feed_outage_share)
def equal_peaks_take_the_larger_served_count():
    registry = [
        entry(
            ord(utility_id),
            utility_id,
            "countyjson",
            state_code="QA",
            served_field="All",
        )
        for utility_id in "GH"
    ]
    polls = [make_poll(1, "G", feed(("Brel", 10, 100)))]
    polls += [
        make_poll(2, "G", feed(("Brel", 10, "1,000"), ("Brel", 50, 0)), hours=0.5)
    ]
    polls += [
        make_poll(3, "H", feed(("Brel", 1500, 10))),
        make_poll(4, "F", feed(("Brel", 7, 7))),
    ]
    return {"registry": [FEED, *registry], "polls": polls}, [
        ("01003", at(0), 2, 1510, 1010, 1510 / 1010)
    ]


@register_example(collection.endpoint_drift)
def zero_counts_and_empty_lists_are_healthy():
    bodies = [None, "<html>", feed(("Brel", "<5")), feed(("Brel", 0)), [], None]
    polls = [
        *(make_poll(hour, "F", body, hours=hour) for hour, body in enumerate(bodies)),
        make_poll(9, "STRANGER"),
    ]
    poll_times = [at(hour, seconds=5) for hour in range(6)]
    return {"registry": [FEED], "polls": polls}, [
        (0, 1, "F", "failed", poll_times[0], poll_times[1], 2, False),
        (2, 1, "F", "unparsed", poll_times[2], poll_times[2], 1, False),
        (5, 1, "F", "failed", poll_times[5], poll_times[5], 1, True),
    ]


@register_example(collection.host_load)
def retries_count_and_second_deliveries_do_not():
    arcgis_entry = entry(
        3, "L", "arcgis", metadata_url="", service_url="http://A.example:80?x"
    )
    tables = {
        "registry": [
            FEED,
            entry(2, "T", metadata_url="https://A.example:80/m"),
            arcgis_entry,
        ],
        "polls": [
            make_poll(1, "T", http_status=429),
            make_poll(2, "L", http_status=None),
            make_poll(3, "F", http_status=404),
        ],
        "tile_payloads": [(1, 1, "0", 503), (1, 1, "0", 503), (2, 1, "0", 200)],
        "feature_pages": [(1, 2, 0, 500)],
    }
    return tables, [("", 1, 1, 0), ("A.example:80", 2, 4, 3)]


@register_example(payloads.tile_cluster_reconciliation)
def clusters_are_compared_with_all_items_of_their_children():
    items_by_quadkey = {
        "0": [(10, True), (99, False)],
        "00": [(4, False)],
        "01": [(6, True)],
    }
    items_by_quadkey |= {"1": [("?", True)], "10": [(2, False)]}
    tiles = [
        (
            payload_id,
            1,
            quadkey,
            200,
            serialize_payload(
                [
                    {"desc": {"cust_a": n, "cluster": is_cluster}}
                    for n, is_cluster in items
                ]
            ),
        )
        for payload_id, (quadkey, items) in enumerate(items_by_quadkey.items())
    ]
    tiles += [(8, 1, "02", 404), (9, 1, "03", 500)]
    tables = {
        "registry": [entry(1, "T")],
        "polls": [make_poll(1, "T", {"directory": "d"})],
        "tile_payloads": tiles,
    }
    return tables, [
        (1, "0", 10, 10, 1, "balanced"),
        (1, "01", 6, 0, 4, "lost"),
        (1, "1", 0, 2, 3, "excess"),
    ]


@register_example(workflows.area_feature_labels)
def the_crosswalk_comes_before_the_outline():
    def make_page(poll_id: int, *features: tuple) -> tuple:
        feature_dicts = [
            {"attributes": {"CustomersAffected": n, "A": area}, "geometry": geometry}
            for n, area, geometry in features
        ]
        return poll_id, poll_id, 0, 200, serialize_payload({"features": feature_dicts})

    west_polygon = {"rings": [box(0.25, 0.25, 0.75, 0.75)]}
    offshore_polygon = {"rings": [box(8, 8, 9, 9)]}
    first_page = make_page(
        1,
        (150, "Süd", west_polygon),
        (40, "other", west_polygon),
        (40, None, west_polygon),
        (7, None, {"x": 0.5, "y": 0.5}),
    )
    second_page = make_page(
        2,
        (5, None, {"x": 0.5, "y": 0.5}),
        (900, "Süd", {"x": 9, "y": 9}),
        (900, None, offshore_polygon),
    )
    tables = {
        "registry": [entry(1, "L", "arcgis", area_field="A")],
        "polls": [make_poll(1, "L"), make_poll(2, "L", hours=1)],
        "feature_pages": [first_page, second_page],
        "area_crosswalk": [("L", "süd", "1003"), ("L", "SÜD", "2001")],
    }
    return tables, [
        ("01001", at(0), 40, 0, 0, 2),
        ("01001", at(1), 5, 0, 0, 0),
        ("01003", at(0), 150, 1, 1, 0),
        ("02001", at(0), 150, 1, 1, 0),
    ]


@register_example(workflows.payloads_to_dense_labels)
def a_failed_source_leaves_an_hour_unobserved():
    responses = [
        ("F", 0, feed(("Brel", 100))),
        ("G", 0, None),
        ("F", 1, []),
        ("F", 1.5, None),
        ("F", 2, []),
    ]
    responses += [
        ("G", 2, None),
        ("ELSEWHERE", 3, []),
        ("G", 4, feed(("Brel", 5))),
        ("F", 5, []),
    ]
    tables = {
        "registry": [
            FEED,
            *(
                entry(len(utility_id), utility_id, "countyjson", state_code="QA")
                for utility_id in ("G", "ELSEWHERE")
            ),
        ],
        "polls": [
            make_poll(poll_id, utility_id, body, hours=hour)
            for poll_id, (utility_id, hour, body) in enumerate(responses)
        ],
    }
    return tables, [
        ("01003", at(0), 100, 1, "reported", 1, 1),
        ("01003", at(1), 0, 0, "quiet", 1, 0),
        ("01003", at(2), None, None, "unobserved", 1, 1),
        ("01003", at(3), None, None, "unobserved", 0, 0),
        ("01003", at(4), 5, 0, "reported", 1, 0),
    ]
