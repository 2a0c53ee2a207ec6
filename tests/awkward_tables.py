"""A small random dataset with low-cardinality values, so ties, duplicates, nulls and edge cases are common.

All data is synthetic, including the deliberately malformed payloads.
"""

import itertools
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.builders import at, box, county, encode_line, snapshot_name, write_tables

NAN, INFINITY = float("nan"), float("inf")
PLATFORM_SPELLINGS = {
    "T": ("kubra", " Kubra\t"),
    "L": ("arcgis", "ARCGIS"),
    "F": ("countyjson", "countyjson\xa0"),
}
PLATFORM_BY_UTILITY = {
    f"{prefix}{number}": spellings[number % 2]
    for prefix, spellings in PLATFORM_SPELLINGS.items()
    for number in range(8)
}
UTILITIES = ["T1", "T2", "L1", "L2", "F1", "F2", "t1", "Ü", "X", ""]
PARSEABLE_COUNTS = [0, 1, 7, 99, 100, 250, -3, 12.9, -0.5, "8", " 9\t", "1e2", "+5"]
COUNTS = [*PARSEABLE_COUNTS, "1,204", "<5", "", "12d", "NaN", True, None, []]
NAMES = [
    "Saint Dova",
    "ST. DOVA COUNTY",
    "Ste Dova",
    "Brel",
    "brell",
    "Doña",
    "Sainte Dova",
    "",
    "County",
    None,
    7,
]
URLS = [
    "https://a.example/m",
    "https://B.example:80/x?y",
    "http://b.example",
    "no url",
    "https://c.example",
    "",
    None,
]
FILTERS = [
    "1=1",
    "K > 1",
    "K<=2 and S='a'",
    "S <> 'b' AND K >= 1.5",
    "S LIKE 'a%'",
    "K = 1 OR K = 2",
    "",
    None,
]

COUNTIES = [
    county(
        "01001",
        box(-4, 0, -2, 2),
        box(-3.5, 0.5, -2.5, 1.5),
        box(-3.25, 0.75, -2.75, 1.25),
        name="St. Dova",
    ),
    county(
        "01003", [(-2, 0), (0, 0), (-1, 1), (0, 2), (-2, 2)], name="Brel", file_row=4
    ),
    county(
        "01005",
        [(0, 0), (0, 2), (-1, 1)],
        box(1, 1, 1.5, 1.5),
        name="Brel County",
        file_row=4,
    ),
    county("02001", [(-4, 2), (-4, 3), (-2, 3), (-2, 2)], name="Doña", postal="QB"),
    county("02003", box(-2.5, 1.5, -1, 2.75), name="Sainte Dova", postal="QB"),
]


class EdgeCaseTables:
    """Generates seeded random test data, with one method per table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = itertools.count(1)

    def write(self, data_dir: Path) -> str:
        polls = self.polls()
        return write_tables(
            data_dir,
            counties=COUNTIES,
            outage_records=self.with_copies([self.record() for _ in range(2500)])
            + self.frozen_records(),
            snapshot_files=self.snapshot_files(),
            reference_series=self.with_copies([self.series_row() for _ in range(700)]),
            area_crosswalk=[
                (self.pick(*UTILITIES, None), self.area(), self.code())
                for _ in range(60)
            ],
            polls=polls,
            tile_payloads=self.with_copies(
                [tile for row in polls for tile in self.tiles(row[0])]
            ),
            feature_pages=self.with_copies(
                [page for row in polls for page in self.pages(row[0])]
            ),
            registry=self.registry(),
            registry_edits=self.with_copies(
                [self.edit(edit_id) for edit_id in range(12)]
            ),
            roster=[self.roster_row(line_id) for line_id in range(30)],
            map_pages=[self.probe(probe_id) for probe_id in range(40)],
            standby_records=[
                (*self.record()[:8], self.pick(0, 2, 7), "f") for _ in range(800)
            ],
            forecasts=self.with_copies(
                [self.forecast(forecast_id) for forecast_id in range(2500)]
            ),
        )

    def pick(self, *values):
        return self.random.choice(values)

    def some(self, **fields) -> dict:
        return {
            key: value for key, value in fields.items() if self.random.random() < 0.7
        }

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def moment(self) -> datetime:
        return at(
            self.pick(*range(40, 54), 0, 1, 7, 20, 26, 60, 72),
            minutes=self.pick(0, 0, 30),
        )

    def code(self) -> str | None:
        return self.pick(
            "01001",
            "1001",
            "01003",
            "1005",
            "02001",
            "2003",
            "",
            "123456",
            "99999",
            None,
        )

    def area(self) -> str | None:
        return self.pick("Süd", " SÜD\t", "mills", "", " ", "fips:01001", None)

    def record(self) -> tuple:
        pass_at = self.moment()
        observed_at = pass_at + timedelta(microseconds=self.pick(0, 0, 0, 1, -1))
        iso_ts = observed_at.astimezone(
            timezone(timedelta(hours=self.pick(0, 0, -5, 5.5)))
        ).isoformat()
        return (
            self.pick(*UTILITIES),
            self.pick(
                *[iso_ts] * 20,
                iso_ts.replace("+00:00", "Z"),
                iso_ts[:19],
                iso_ts + "\n",
                "2024-02-30T00:00:00Z",
                "",
            ),
            self.pick(0, 1, 1, 2, 50, 50, 99, 100, -1),
            self.pick(
                *(y / 4 for y in range(13)), 3.03, 3.05, -1.5, None, NAN, INFINITY
            ),
            self.pick(*(x / 4 for x in range(-16, 7)), -4.04, None, NAN, 1e300),
            self.pick(self.area(), self.area(), f"FIPS:{self.code()}"),
            self.pick("kubra", "arcgis", "countyjson"),
            self.pick("A", "a", "B", "", None),
            self.pick(1, 2),
            snapshot_name(pass_at),
        )

    def frozen_records(self) -> list[tuple]:
        snapshot_rows = [
            (5, NAN, None, None, "kubra", "A"),
            (5, None, NAN, "A", "kubra", None),
        ]
        return [
            ("FROZEN", at(minutes=40 * visit).isoformat(), *row, 1, "f")
            for visit in range(60)
            for row in [*snapshot_rows, snapshot_rows[self.random.random() < 0.15]]
        ]

    def snapshot_files(self) -> list[tuple]:
        passes = {(self.pick(1, 2, 3), self.moment()) for _ in range(70)}
        invalid_names = [
            "snapshot_20240230T000000Z.parquet",
            "old_" + snapshot_name(at()),
            snapshot_name(at()) + "\n",
        ]
        return [(1, name, at()) for name in invalid_names] + [
            (
                collector_id,
                snapshot_name(pass_at),
                pass_at + timedelta(hours=self.pick(0.5, 2.5, 3, 3.001, 40, -0.0001)),
            )
            for collector_id, pass_at in sorted(passes)
        ]

    def series_row(self) -> tuple:
        value = self.pick(
            0.0, 1.0, 99.5, 100.0, 120.0, 250.0, -2.0, None, NAN, INFINITY
        )
        return self.code(), self.pick(*[self.moment()] * 9, at(-50), None), value

    def forecast(self, forecast_id: int) -> tuple:
        hour = self.pick(*[self.moment()] * 6, at(self.random.randrange(-60, 90)), None)
        lead_hours = self.pick(1, 2, 3, 12, 48, 0, 49, None)
        probability = self.pick(0.0, 0.2, 0.2, 0.7, 1.0, -0.1, 55.0, NAN, None)
        return (
            forecast_id,
            self.code(),
            hour,
            lead_hours,
            self.pick(0, 0, 0, 1, 1, 2, None),
            probability,
        )

    def response(self, body: object) -> tuple:
        payload = json.dumps(body)
        status = self.pick(*[200] * 24, 304, 404, 503, None)
        return status, self.pick(
            *[payload] * 40, payload[:-1], payload * 2, "null", "", None
        )

    def polls(self) -> list[tuple]:
        rows = []
        for poll_id in range(600):
            utility_id = self.pick(*UTILITIES, *PLATFORM_BY_UTILITY)
            timestamp = self.moment()
            metadata = self.some(
                directory=self.pick("d/1", "d/1", "", 5),
                data=self.pick({"directory": "d/2"}, []),
            )
            entries = [
                self.pick(*[self.feed_entry()] * 9, 3, None)
                for _ in range(self.pick(0, 1, 12, 12))
            ]
            feed = self.pick(
                entries,
                {"outages": entries, "a.b": entries},
                self.some(outages=None),
                "text",
            )
            body = feed if utility_id.startswith("F") else metadata
            rows.append(
                (
                    poll_id,
                    self.pick(1, 2),
                    timestamp,
                    utility_id,
                    timestamp,
                    *self.response(body),
                )
            )
        return rows

    def feed_entry(self) -> dict:
        fields = {"County Name": self.pick(*NAMES), "Customers Out": self.pick(*COUNTS)}
        return fields | self.some(served=self.pick(*COUNTS))

    def line(self) -> object:
        points = [
            (self.pick(0.25, 1.0, 2.25), self.pick(-3.75, -2.25, -1.5))
            for _ in range(self.pick(1, 3))
        ]
        encoded = encode_line(points)
        return self.pick(
            encoded,
            encoded,
            encoded,
            encoded[:-1],
            encoded + "?",
            encoded + " ",
            "_" * 12 + "??",
            "",
            5,
            None,
        )

    def item(self) -> object:
        count = self.pick(*COUNTS)
        details = self.some(
            cluster=self.pick(True, True, False, "true", 1),
            cust_a=self.pick(count, {"val": count}, {}),
            custOut=self.pick(*COUNTS),
            title=self.pick("Mills", 3, None),
        ) | self.pick({}, {}, {}, {"n_out": None}, {"numberOut": 4})
        geom = self.some(
            p=self.pick(self.line(), [self.line(), self.line()], []), a=[self.line()]
        )
        base_item = self.some(
            id=self.pick("T7", 7, "", None), geom=self.pick(geom, geom, None)
        )
        return self.pick(
            *[base_item | {"desc": details}] * 5,
            base_item | details,
            base_item | details | {"desc": "x"},
            1,
            None,
        )

    def tiles(self, poll_id: int) -> list[tuple]:
        rows = []
        for quadkey in self.random.choices(
            ["0", "0", "1", "00", "01", "01", "10", "010", "011", "0100", "04"], k=12
        ):
            items = [self.item() for _ in range(self.pick(0, 1, 2, 3))]
            nested = {"file_data": {"v": 1}, "data": {"outages": items}, "outages": []}
            payload_variants = [nested, {"clusters": items}, items, {}]
            rows.append(
                (
                    next(self.ids),
                    poll_id,
                    quadkey,
                    *self.response(self.pick(*payload_variants)),
                )
            )
        return rows

    def feature(self) -> object:
        attributes = {
            "CustomersAffected": self.pick(*COUNTS),
            "oms.n out": self.pick(*COUNTS),
        } | self.some(
            OBJECTID=self.pick(1, "x", None),
            K=self.pick(1, 2, 2.5, "2", None),
            S=self.pick("a", "b", "A", 1, None),
        )
        small_ring, large_ring = (
            [*ring, ring[0]]
            for ring in (box(-2.4, 2.1, -2.2, 2.3), box(-1.9, 0.2, -1.3, 1.9)[::-1])
        )
        rings = self.pick(
            [small_ring], [small_ring, large_ring], [[[0, 0], [1, 1], [0, 0]]], []
        )
        point = self.some(
            x=self.pick(-3.75, -3, "-3.75", True), y=self.pick(0.25, 1, None)
        )
        return self.pick(
            *[
                self.some(
                    attributes=attributes,
                    geometry=self.pick(point, point, {"rings": rings}),
                )
            ]
            * 9,
            0,
        )

    def pages(self, poll_id: int) -> list[tuple]:
        rows = []
        for offset in [
            0,
            *self.random.choices([0, 2000, 2000, 4000, 6000, 1000, -2000], k=4),
        ]:
            features = [self.feature() for _ in range(self.pick(0, 1, 5, 5))]
            has_more = self.pick(True, True, "true")
            body = self.some(
                features=self.pick(*[features] * 9, None),
                exceededTransferLimit=has_more,
            )
            rows.append((next(self.ids), poll_id, offset, *self.response(body)))
        return rows

    def entry(self, utility_id: str | None) -> dict:
        config = {
            "state_code": self.pick("QA", "QA", " qa", "1", "02", "ZZ", ""),
            "served_field": "served",
        }
        config |= self.some(
            metadata_url=self.pick(*URLS, "FILL-ME"),
            tile_url_template=self.pick(
                "https://t.example/{data_dir}/{quadkey}", "{quadkey}", ""
            ),
            max_zoom=self.pick(1, 2, 3, 14),
            root_quadkeys=self.pick(
                ["0", "01", "0"], ["01", None], ["0", "010", "04"], [None], []
            ),
            service_url=self.pick(*URLS),
            feed_url=self.pick(*URLS),
            area_field=self.pick("S", "K", ""),
            row_filter=self.pick(*FILTERS),
            records_key="a.b",
        )
        return {
            "utility_id": utility_id,
            "utility_name": self.name(),
            "platform": PLATFORM_BY_UTILITY.get(utility_id)
            or self.pick("kubra", "other", "", None),
            "states": self.pick(
                ["QA"], [" qb", None], ["QA", "QB", "qa"], [""], [], None
            ),
            "customers_served": self.pick(0, 999, 1000, 5500, -1, None),
            "enabled": self.pick(True, True, False, None),
            "priority_rank": self.pick(1, 2, 9999, 10000, None),
            "outage_map_url": self.pick(*URLS),
            "config": self.pick(
                *[
                    config
                    | {"customers_field": "oms.n out" if utility_id == "L2" else None}
                ]
                * 9,
                None,
            ),
        }

    def name(self) -> str | None:
        return self.pick(
            "Alt",
            "alt",
            "Élan",
            ' "Q", Inc. ',
            "two\nlines",
            "cr\r\nlf",
            "#1 \\",
            '""',
            "",
            None,
        )

    def registry(self) -> list[dict]:
        entries = [
            self.entry(self.pick(*UTILITIES, "R1", "R2", "R3", None)) for _ in range(40)
        ]
        entries += [
            self.entry(utility_id) | {"enabled": True}
            for utility_id in PLATFORM_BY_UTILITY
        ]
        return [{"entry_id": 3 * index, **row} for index, row in enumerate(entries)][
            ::-1
        ]

    def edit(self, edit_id: int) -> dict:
        submitted_at = at(self.pick(0, 1, 30, 50))
        return {
            "edit_id": edit_id,
            "submitted_at": submitted_at,
            **self.entry(self.pick("T1", "F1", "X", "NEW")),
        }

    def roster_row(self, line_id: int) -> tuple:
        return (
            line_id,
            self.pick(*UTILITIES, *"abcdefghijklmnop"),
            self.name(),
            self.pick("Hold", " hold\t", "Other", "", " ", None, None),
            self.pick("QA", "QA, QB", ",", "", None),
            self.pick(5, 5, 70, -1, None),
            self.pick("kubra", "Kubra", "arcgis", None),
            self.pick(*URLS, None, None, None),
        )

    def probe(self, probe_id: int) -> tuple:
        words = [
            "KUBRA.io",
            "StormCenter",
            "arcgis",
            "HTTPS://k.example/Kubra",
            "http://",
            "https:///x",
            "plain",
        ]
        links = [
            f"https://{host}.example/{path}"
            for host in "aVvw"
            for path in ("MapServer/1", "app.js", "b.css", "")
        ]
        html = self.pick(" ", "\xa0", '"').join(
            self.random.choices(words + links, k=self.pick(2, 2, 3, 12))
        )
        url = self.pick(
            *URLS[:-1], *(f"https://p{number}.example" for number in range(15))
        )
        status = self.pick(200, 200, 200, 399, 400, None)
        return (
            probe_id,
            url,
            at(self.pick(0, 1)),
            status,
            self.pick("Timeout", "", None),
            self.pick(*[html] * 9, None),
        )
