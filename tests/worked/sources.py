"""Examples for the queries on the registry, the roster and the map pages."""

from darkhour.plans import registry, triage
from tests.builders import at, edit, entry
from tests.worked import THREE_COUNTIES, register_example, series, make_county_records


def make_entry_with_customers(
    entry_id: int,
    utility_id: str | None,
    customers: int | None,
    enabled: bool | None,
    **overrides: object,
) -> dict:
    return entry(entry_id, utility_id) | {
        "customers_served": customers,
        "enabled": enabled,
        **overrides,
    }


@register_example(registry.registry_effective_config)
def the_newest_entry_counts_with_its_platforms_defaults():
    entries = [
        entry(1, "OFF"),
        entry(2, "OFF") | {"enabled": None},
        entry(3, None),
        entry(4, "ODD", "other"),
    ]
    entries += [entry(5, "T", " Kubra", root_quadkeys=[None], id_field="x")]
    entries += [entry(6, "t", root_quadkeys=["2", "03", "2"])]
    entries += [
        entry(7, "L", "arcgis", area_field="A"),
        entry(8, "F", "countyjson") | {"config": None},
    ]
    return {"registry": entries}, [
        (
            "F",
            8,
            "countyjson",
            None,
            None,
            "Customers Out",
            None,
            None,
            None,
            "outages",
            "County Name",
            None,
            None,
        ),
        (
            "L",
            7,
            "arcgis",
            None,
            None,
            "CustomersAffected",
            "OBJECTID",
            "1=1",
            "A",
            None,
            None,
            None,
            None,
        ),
        ("T", 5, "kubra", 14, "0,1,2,3", *[None] * 8),
        ("t", 6, "kubra", 14, "03,2", *[None] * 8),
    ]


@register_example(registry.registry_status)
def repeated_and_null_ids_are_entries_but_not_utilities():
    entries = [
        entry(1, "A"),
        entry(2, "A", " KUBRA") | {"enabled": None},
        entry(3, None),
        entry(4, "a"),
    ]
    entries += [entry(5, "B", None), entry(6, "C", "Other")]
    return {"registry": entries}, [
        ("", False, 1, 1, 1),
        ("kubra", True, 4, 3, 2),
        ("other", False, 1, 1, 1),
    ]


@register_example(registry.registry_config_check)
def every_problem_of_an_enabled_entry_is_listed():
    entries = [
        entry(1, None, None),
        entry(2, "A", "arcgis", service_url="FILL-ME"),
        entry(3, "A", "other") | {"enabled": False},
        entry(
            4,
            "B",
            metadata_url="m",
            tile_url_template="t/{quadkey}",
            root_quadkeys=["0", "4"],
        ),
        entry(5, "C", metadata_url="m", tile_url_template=""),
        entry(6, "D", "countyjson", feed_url="f", state_code="QZ"),
        entry(7, "E", "countyjson", feed_url="f", state_code="1"),
    ]
    return {"registry": entries}, [
        (1, "no_id", None),
        (1, "unknown_platform", None),
        (2, "no_endpoint", "A"),
        (2, "superseded", "A"),
        (4, "bad_root", "B"),
        (4, "bad_template", "B"),
        (5, "no_endpoint", "C"),
        (6, "bad_state", "D"),
    ]


@register_example(registry.registry_starter_merge)
def only_missing_utilities_are_added_each_by_its_best_row():
    utilities = [
        ("A", "Known", 9, "kubra"),
        ("B", "Bee", 5, "kubra"),
        ("B", "Big Bee", 7, "arcgis"),
    ]
    utilities += [("a", "Small", 1, "kubra")]
    roster = [
        (line, utility_id, name, None, "QA", *rest)
        for line, (utility_id, name, *rest) in enumerate(utilities)
    ]
    existing_fields = (None, "kubra", None, True, None)
    return {
        "registry": [entry(5, "A"), entry(2, None), entry(7, "A")],
        "roster": roster,
    }, [
        (1, "registry", None, *existing_fields),
        (2, "registry", "A", *existing_fields),
        (3, "registry", "A", *existing_fields),
        (4, "starter", "B", "Big Bee", "arcgis", 7000, False, 2),
        (5, "starter", "a", "Small", "kubra", 1000, False, 4),
    ]


@register_example(registry.served_coverage)
def equal_sizes_rank_by_code_point():
    entries = [
        make_entry_with_customers(1, "C", 900, True),
        make_entry_with_customers(2, "C", 50, None),
        make_entry_with_customers(3, "a", 25, True),
        make_entry_with_customers(4, "B", 25, False),
    ]
    return {
        "registry": [
            *entries,
            make_entry_with_customers(5, "D", -5, True),
            make_entry_with_customers(6, None, 900, True),
        ]
    }, [
        ("B", 2, 25, False, 0.75, 0.0),
        ("C", 1, 50, False, 0.5, 0.0),
        ("D", 4, 0, True, 1.0, 0.25),
        ("a", 3, 25, True, 1.0, 0.25),
    ]


@register_example(registry.registry_coverage_history)
def each_day_ends_with_its_last_edit():
    changes = [
        (1, 2, "B", 60, True),
        (2, 1, "B", 999, False),
        (3, 48, "A", 40, False),
        (4, 49, "NEW", 100, True),
    ]
    edits = [
        edit(edit_id, at(hour), utility_id, customers_served=n, enabled=enabled)
        for edit_id, hour, utility_id, n, enabled in changes
    ]
    tables = {
        "registry": [
            make_entry_with_customers(1, "A", 40, True),
            make_entry_with_customers(2, "B", 10, False),
        ],
        "registry_edits": edits * 2,
    }
    return tables, [(at(0).date(), 2, 100, 100, 1.0), (at(48).date(), 2, 160, 200, 0.8)]


@register_example(registry.registry_expansion_targets)
def only_outages_of_the_scraped_period_can_be_unseen():
    # QA has 80 + 40 unobserved customer-hours, allocated in a 100:300 ratio, and QB has 10.
    entries = [
        make_entry_with_customers(1, "BOTH", 200, False, states=["QA", "qb"]),
        make_entry_with_customers(2, "ONE", 300, None, states=["QA"]),
    ]
    tables = {
        "counties": THREE_COUNTIES,
        "registry": [
            *entries,
            make_entry_with_customers(3, "ON", 900, True, states=["QA"]),
        ],
        "outage_records": make_county_records("01001", {0: 20, 2: 500}),
        "reference_series": series("1001", {-1: 9000, 0: 100, 1: 40, 2: 100, 3: 9000})
        + series("2001", {1: 10}),
    }
    return tables, [("BOTH", 40.0, 2), ("ONE", 90.0, 1)]


@register_example(registry.roster_totals)
def only_the_exact_spelling_is_the_vendor():
    utilities = [("A", 1500, "kubra"), ("A", 1, "Kubra"), ("B", None, None)]
    roster = [
        (line, utility_id, None, None, None, *rest)
        for line, (utility_id, *rest) in enumerate(utilities)
    ]
    return {"roster": roster}, [(3, 1, 2, 1.501)]


@register_example(registry.sibling_utility_groups)
def owners_and_hosts_chain():
    utilities = [
        ("a", "Hold", 1, None),
        ("B", " hold ", 2, "https://M.example:80/b"),
        ("B", None, 8, None),
    ]
    utilities += [
        ("C", "", None, "http://m.example"),
        ("D", "", 16, "m.example"),
        ("E", "m.example", 32, ""),
    ]
    roster = [
        (line, utility_id, None, owner, None, n, None, url)
        for line, (utility_id, owner, n, url) in enumerate(utilities)
    ]
    expected = [
        ("B", "B", 3, 9),
        ("C", "B", 3, 9),
        ("D", "D", 1, 16),
        ("E", "E", 1, 32),
        ("a", "B", 3, 9),
    ]
    return {"roster": roster}, expected


def make_registry_with_probes() -> dict:
    urls = [
        "http://tiles",
        "http://tiles",
        "http://layer",
        "http://plain",
        "http://gone",
        "http://down",
        None,
    ]
    entries = [
        make_entry_with_customers(
            rank, f"U{rank}", 1999 * rank, False, priority_rank=rank, outage_map_url=url
        )
        | {"utility_name": ' Söhne, "Licht"', "states": ["QA", "QB"]}
        for rank, url in enumerate(urls, 1)
    ]
    responses = [(200, None, "kubra.io"), (200, None, "ArcGIS"), (200, None, "?")]
    responses += [(404, None, "kubra"), (None, "dns", None)]
    probes = [
        (probe_id, url, at(0), *response)
        for probe_id, (url, response) in enumerate(zip(urls[1:], responses))
    ]
    return {"registry": entries, "map_pages": probes}


@register_example(triage.triage_buckets)
def text_survives_the_worklist_file():
    rows = [
        (
            "arcgis",
            1,
            3,
            "http://layer",
            "arcgis detected - confirm endpoints in DevTools",
        ),
        ("dead", 1, 5, "http://gone", "URL returned 404 - find current URL"),
        ("dead", 2, 6, "http://down", "could not reach: dns"),
        ("dead", 3, 7, "", "no URL in starter list"),
        (
            "kubra",
            1,
            1,
            "http://tiles",
            "kubra detected - confirm endpoints in DevTools",
        ),
        (
            "kubra",
            2,
            2,
            "http://tiles",
            "kubra detected - confirm endpoints in DevTools",
        ),
        (
            "unknown",
            1,
            4,
            "http://plain",
            "platform not identifiable from HTML - DevTools needed",
        ),
    ]
    return make_registry_with_probes(), [
        (*row[:3], f"U{row[2]}", ' Söhne, "Licht"', "QA,QB", *row[3:]) for row in rows
    ]


@register_example(triage.triage_summary)
def alive_platforms_come_first_by_frequency():
    return make_registry_with_probes(), [
        (False, "unknown", 4, 3, 9 + 11 + 13, 3),
        (True, "arcgis", 2, 1, 5, 4),
        (True, "kubra", 1, 2, 1 + 3, 4),
        (True, "unknown", 3, 1, 7, 4),
    ]


@register_example(triage.unknown_platform_hosts)
def a_page_counts_once_per_foreign_host():
    pages = [
        ("http://a", 1, "http://CDN:80/x http://cdn/y http://a/own"),
        ("http://b", 1, "http://cdn http://a"),
    ]
    pages += [("http://c", 1, "kubra http://cdn"), ("http://c", 0, "http://a")]
    probes = [
        (probe_id, url, at(hour), 200, None, html)
        for probe_id, (url, hour, html) in enumerate(pages)
    ]
    return {"map_pages": probes}, [("cdn", 2, 3, 2 / 3)]
