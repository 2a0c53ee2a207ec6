"""Build small input tables from plain Python rows. All utilities, places and URLs in the tests are fictional."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from darkhour.sources import schemas

START = datetime(2024, 8, 30, tzinfo=timezone.utc)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def snapshot_name(timestamp: datetime) -> str:
    return f"snapshot_{timestamp:%Y%m%dT%H%M%S}Z.parquet"


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first, with timestamps in UTC."""
    rows = [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write each named table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(getattr(schemas, name.upper()), rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def append_landing_files(data_dir: Path, **tables: list) -> str:
    """Append a Parquet part file to the landing directory of each named table."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(getattr(schemas, name.upper()), rows), path)
    return str(data_dir)


def write_snapshot(snapshot_dir: Path, timestamp: datetime, rows: list[dict]) -> None:
    """Write a snapshot file with an inferred schema, so all-null columns get the null type."""
    snapshot_dir.mkdir(parents=True, exist_ok=True)
    column_names = "utility_id observed_at customers_out latitude longitude area_name source_platform raw_id".split()
    pq.write_table(
        pa.table({name: [row.get(name) for row in rows] for name in column_names}),
        snapshot_dir / snapshot_name(timestamp),
    )


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    return [(west, south), (east, south), (east, north), (west, north)]


def county(
    fips: str,
    *rings: list[tuple],
    name: str = "Dova",
    postal: str = "QA",
    file_row: int = 0,
) -> dict:
    """Build a county row from rings given without their closing vertex."""
    return {
        "fips": fips,
        "file_row": file_row,
        "state_fp": fips[:2],
        "state_postal": postal,
        "county_name": name,
        "rings": [
            [{"x": float(x), "y": float(y)} for x, y in [*ring, ring[0]]]
            for ring in rings
        ],
    }


TWO_COUNTIES = [
    county("01001", box(0, 0, 1, 1), name="St. Dova"),
    county("01003", box(1, 0, 2, 1), name="Brel"),
]


def record(
    timestamp: datetime | str, customers: int, utility_id: str = "U", **columns: object
) -> dict:
    """Build a snapshot row, by default a point in the first of ``TWO_COUNTIES``."""
    return {
        "utility_id": utility_id,
        "observed_at": (
            timestamp if isinstance(timestamp, str) else timestamp.isoformat()
        ),
        "customers_out": customers,
        "latitude": 0.5,
        "longitude": 0.5,
        "source_platform": "kubra",
        "raw_id": "A",
        "collector_id": 1,
        "file_name": snapshot_name(START if isinstance(timestamp, str) else timestamp),
        **columns,
    }


def entry(
    entry_id: int,
    utility_id: str | None,
    platform: str | None = "kubra",
    **config: object,
) -> dict:
    return {
        "entry_id": entry_id,
        "utility_id": utility_id,
        "platform": platform,
        "enabled": True,
        "config": config,
    }


def edit(edit_id: int, timestamp: datetime, utility_id: str, **columns: object) -> dict:
    return {
        "edit_id": edit_id,
        "submitted_at": timestamp,
        "utility_id": utility_id,
        **columns,
    }


def serialize_payload(body: object) -> str | None:
    """Serialize ``body`` as JSON, passing strings and None through unchanged."""
    return body if body is None or isinstance(body, str) else json.dumps(body)


def make_poll(
    poll_id: int,
    utility_id: str,
    body: object = None,
    http_status: int | None = 200,
    hours: float = 0,
) -> tuple:
    return (
        poll_id,
        1,
        at(hours),
        utility_id,
        at(hours, seconds=5),
        http_status,
        serialize_payload(body),
    )


def encode_line(points: list[tuple[float, float]]) -> str:
    """Encode (latitude, longitude) points as a polyline string."""
    scaled_points = [
        (0, 0),
        *(
            (round(latitude * 1e5), round(longitude * 1e5))
            for latitude, longitude in points
        ),
    ]
    encoded = ""
    for previous, current in zip(scaled_points, scaled_points[1:]):
        for delta in (current[0] - previous[0], current[1] - previous[1]):
            zigzag = 2 * delta if delta >= 0 else -2 * delta - 1
            while zigzag >= 32:
                zigzag, chunk = divmod(zigzag, 32)
                encoded += chr(chunk + 95)
            encoded += chr(zigzag + 63)
    return encoded
