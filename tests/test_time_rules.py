"""Which queries count a time that is valid ISO-8601 but not in the collectors' own form."""

from concurrent.futures import ThreadPoolExecutor

from darkhour.plans import crosscheck, forecasts, labels, models, streams, workflows
from tests.builders import (
    TWO_COUNTIES,
    at,
    record,
    collect_sorted_rows,
    snapshot_name,
    write_tables,
)

# The second record makes a label, but it is not loaded, and so its collector watches no county.
TABLES = {
    "counties": TWO_COUNTIES,
    "outage_records": [
        record("2024-08-30T00:10:00Z", 150),
        record("2024-08-30T02:10Z", 900, collector_id=2),
    ],
    "snapshot_files": [(2, snapshot_name(at(1.5)), at(2))],
    "reference_series": [("01001", at(0), 150.0), ("01001", at(2), 900.0)],
    "forecasts": [(hour, "01001", at(hour), 1, 1) for hour in range(3)],
}
EXPECTED = {
    streams.stream_utility_status: (["customers_out"], [(150,)]),
    streams.stream_outage_lifecycles: (["peak_customers"], [(150,)]),
    workflows.aggregate_and_verify: (["n_loaded", "n_placed", "n_labels"], [(1, 1, 2)]),
    labels.county_hour_dense: (
        ["hour_state"],
        [("reported",), ("reported",), ("unobserved",)],
    ),
    crosscheck.crosscheck_label_definitions: (
        ["definition", "n_both + n_missed", "coverage_ratio"],
        [("peak", 2, 1.0)] * 5 + [("summed", 1, 1.0)] * 5,
    ),
    forecasts.forecast_verification: (["n_hits", "n_false_alarms"], [(2, 0)] * 4),
    forecasts.forecast_baseline_verification: (
        ["sum(n_misses + n_false_alarms)"],
        [(0,)],
    ),
    forecasts.coverage_weighted_verification: (["n_cases"], [(2,)] * 2),
    workflows.snapshots_to_scorecard: (["max(n_cases)"], [(2,)]),
    streams.stream_forecast_verification: (
        ["n_hits", "n_false_alarms", "n_unscored"],
        [(2, 0, 1)],
    ),
    models.coverage_calibration_model: (["count(*)"], [(2,)]),
    models.reference_flag_model: (["count(*)"], [(2,)]),
}


def test_each_query_follows_its_own_rule(spark, tmp_path):
    data_dir = write_tables(tmp_path, **TABLES)

    def run(query) -> tuple:
        options = (
            {"cutoff": "2024-08-01"} if query.__module__ == models.__name__ else {}
        )
        return query.__name__, collect_sorted_rows(
            query(spark, data_dir, **options).selectExpr(*EXPECTED[query][0])
        )

    with ThreadPoolExecutor(4) as pool:
        assert dict(pool.map(run, EXPECTED)) == {
            query.__name__: rows for query, (_, rows) in EXPECTED.items()
        }
