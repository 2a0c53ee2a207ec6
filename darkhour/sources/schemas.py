"""Explicit input schemas. Avoiding schema inference lets empty and all-null files be read correctly."""

OUTAGE_RECORDS = """
    utility_id STRING, observed_at STRING, customers_out BIGINT, latitude DOUBLE, longitude DOUBLE,
    area_name STRING, source_platform STRING, raw_id STRING, collector_id BIGINT, file_name STRING
"""

STANDBY_RECORDS = OUTAGE_RECORDS

LOADED_RECORDS = (
    OUTAGE_RECORDS.replace("observed_at STRING", "observed_at TIMESTAMP") + ", dt DATE"
)

SNAPSHOT_FILES = "collector_id BIGINT, file_name STRING, landed_at TIMESTAMP"

REFERENCE_SERIES = "fips STRING, time_block TIMESTAMP, customers_out DOUBLE"

COUNTIES = """
    fips STRING, file_row BIGINT, state_fp STRING, state_postal STRING, county_name STRING,
    rings ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>
"""

AREA_CROSSWALK = "utility_id STRING, area_name STRING, fips STRING"

POLLS = """
    poll_id BIGINT, collector_id BIGINT, pass_at TIMESTAMP, utility_id STRING, observed_at TIMESTAMP,
    http_status INT, payload STRING
"""

TILE_PAYLOADS = "response_id BIGINT, poll_id BIGINT, quadkey STRING, http_status INT, payload STRING"

FEATURE_PAGES = "response_id BIGINT, poll_id BIGINT, page_offset BIGINT, http_status INT, payload STRING"

# Supported config fields of a registry entry and their types. Null means the field is unset.
CONFIG_FIELDS = {
    "metadata_url": "STRING",
    "tile_url_template": "STRING",
    "min_zoom": "INT",
    "max_zoom": "INT",
    "root_quadkeys": "ARRAY<STRING>",
    "service_url": "STRING",
    "customers_field": "STRING",
    "area_field": "STRING",
    "id_field": "STRING",
    "row_filter": "STRING",
    "feed_url": "STRING",
    "records_key": "STRING",
    "county_field": "STRING",
    "served_field": "STRING",
    "state_code": "STRING",
}

_ENTRY = f"""
    utility_id STRING, utility_name STRING, platform STRING, states ARRAY<STRING>,
    customers_served BIGINT, enabled BOOLEAN, priority_rank BIGINT, outage_map_url STRING, remark STRING,
    config STRUCT<{", ".join(f"{name}: {data_type}" for name, data_type in CONFIG_FIELDS.items())}>
"""

REGISTRY = f"entry_id BIGINT, {_ENTRY}"

REGISTRY_EDITS = f"edit_id BIGINT, submitted_at TIMESTAMP, {_ENTRY}"

ROSTER = """
    line_id BIGINT, utility_id STRING, utility_name STRING, parent_company STRING, states STRING,
    customers_k BIGINT, platform_guess STRING, outage_map_url STRING
"""

MAP_PAGES = """
    probe_id BIGINT, url STRING, probed_at TIMESTAMP, http_status INT, error_kind STRING, html STRING
"""

LABELS = "fips STRING, time_block TIMESTAMP, customers_out BIGINT, outage_flag INT"

FORECASTS = """
    forecast_id BIGINT, fips STRING, time_block TIMESTAMP, lead_hours INT, forecast_flag INT, probability DOUBLE
"""

UNRESOLVED_NAMES = "poll_id BIGINT, utility_id STRING, n_unresolved BIGINT, customers_lost BIGINT, county_texts STRING"
