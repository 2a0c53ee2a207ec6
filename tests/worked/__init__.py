"""Worked examples with expected results computed by hand from each query's definition. All data is synthetic."""

from collections.abc import Callable

from tests.builders import TWO_COUNTIES, at, box, county, record

# Maps each query to a function that returns its input tables and expected rows.
EXAMPLES: dict[Callable, Callable[[], tuple[dict, list[tuple]]]] = {}

NAN = float("nan")
NULL_COORDINATES = {"latitude": None, "longitude": None}
# The third county lies in another state and overlaps the second from longitude 1.5 to 2.
THREE_COUNTIES = [*TWO_COUNTIES, county("02001", box(1.5, 0, 3, 1), postal="QB")]


def register_example(query: Callable) -> Callable:
    return lambda example: EXAMPLES.setdefault(query, example)


def make_county_records(
    fips: str, customers_by_hour: dict[float, int], utility_id: str = "U"
) -> list[dict]:
    """Build one outage record per hour, with the county's FIPS code in ``area_name``."""
    return [
        record(at(hour), n, utility_id, area_name=f"FIPS:{fips}")
        for hour, n in customers_by_hour.items()
    ]


def series(fips: str, customers_by_hour: dict[float, float]) -> list[tuple]:
    return [(fips, at(hour), float(n)) for hour, n in customers_by_hour.items()]
