"""Test approximate aggregations against exact results, and models against held-out data."""

import math
import random
from collections import defaultdict
from statistics import fmean

import pandas as pd
import pytest

from darkhour.plans import crosscheck, models, snapshots
from tests.awkward_tables import EdgeCaseTables
from tests.builders import (
    TWO_COUNTIES,
    at,
    entry,
    record,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import expected_result

CUTOFF_HOUR = 48


def test_approx_distinct_outages_counts_each_id_once_per_period(spark, tmp_path):
    rng = random.Random(1)
    observations = [
        (at(rng.randrange(96)), rng.choice(["U", "U1"]), str(rng.randrange(30_000)))
        for _ in range(60_000)
    ]
    ignored_rows = [
        record(at(200), 1, raw_id=""),
        record(at(200), 1, source_platform="countyjson"),
        record("never", 1),
    ]
    rows = [
        record(observed_at, 1, utility, raw_id=raw_id)
        for observed_at, utility, raw_id in observations
    ]
    outages_by_period = defaultdict(list)
    for observed_at, *outage_key in observations:
        for period in (f"{observed_at:%Y-%m-%d}", f"{observed_at:%Y-%m}", "ALL"):
            outages_by_period[period].append(tuple(outage_key))
    assert collect_sorted_rows(
        snapshots.approx_distinct_outages(
            spark, write_tables(tmp_path, outage_records=rows + ignored_rows)
        )
    ) == [
        (period, len(outages), pytest.approx(len(set(outages)), rel=0.03))
        for period, outages in sorted(outages_by_period.items())
    ]


def test_approx_size_quantiles_are_within_rank_error_bound(spark, tmp_path):
    rng = random.Random(2)
    sizes = {
        "kubra": [int(rng.lognormvariate(4, 2)) - 2 for _ in range(60_000)],
        "arcgis": [3, 1],
        "other": [0],
    }
    rows = [
        record(at(rng.random()), size, source_platform=name)
        for name, values in sizes.items()
        for size in values
    ]
    data_dir = write_tables(tmp_path, outage_records=rows, counties=TWO_COUNTIES)
    quantiles_df = snapshots.approx_outage_size_quantiles(spark, data_dir)
    assert dict(collect_sorted_rows(quantiles_df, "source_platform", "n_records")) == {
        name: len(values) for name, values in sizes.items()
    }
    for platform, *estimates in collect_sorted_rows(
        quantiles_df, "source_platform", "p50", "p90", "p99"
    ):
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in sizes[platform]
            assert (
                fmean(size < estimate for size in sizes[platform]) <= quantile + 0.002
            )
            assert (
                fmean(size <= estimate for size in sizes[platform]) >= quantile - 0.002
            )


def test_rank_correlation_by_state_and_nationally(spark, tmp_path):
    data_dir = EdgeCaseTables(seed=3).write(tmp_path)
    pairs = expected_result(data_dir, "crosscheck_pairs").to_pandas().dropna()
    groups = pd.concat(
        [pairs.assign(state=pairs.fips.str[:2]), pairs.assign(state="ALL")]
    ).groupby("state")
    assert collect_sorted_rows(
        crosscheck.approx_spearman_by_state(spark, data_dir)
    ) == [
        (
            state,
            len(group),
            pytest.approx(
                group.customers_scraped.rank().corr(group.customers_reference.rank()),
                abs=0.01,
            ),
        )
        for state, group in groups
    ]


def write_partial_coverage_data(output_dir, later_factor: float = 1.0) -> str:
    """Write data with a fixed scrape coverage ratio per county, plus a county unseen before the training cutoff."""
    rng = random.Random(4)
    records = [record(at(CUTOFF_HOUR), -5, area_name="FIPS:99999")]
    series = []
    for fips in map(str, range(1001, 1031)):
        coverage = rng.uniform(0.15, 1.0)
        for hour in range(CUTOFF_HOUR - 70, CUTOFF_HOUR + 30):
            true_count = rng.lognormvariate(4, 1.3)
            records.append(
                record(
                    at(hour),
                    round(true_count * coverage * rng.uniform(0.9, 1.1)),
                    area_name=f"FIPS:{fips}",
                )
            )
            series.append(
                (
                    fips,
                    at(hour),
                    true_count * (later_factor if hour >= CUTOFF_HOUR else 1),
                )
            )
    return write_tables(
        output_dir,
        outage_records=records,
        reference_series=series,
        counties=TWO_COUNTIES,
    )


def test_calibration_outperforms_raw_labels_without_data_leakage(spark, tmp_path):
    rows = collect_sorted_rows(
        models.coverage_calibration_model(
            spark, write_partial_coverage_data(tmp_path / "a")
        )
    )
    assert len(rows) == 901 and all(0 <= row[4] < math.inf for row in rows)

    def rmsle(column_index: int) -> float:
        return math.sqrt(
            fmean(
                (math.log1p(row[column_index]) - math.log1p(row[3])) ** 2
                for row in rows[:-1]
            )
        )

    assert rmsle(4) < rmsle(2) / 4
    scaled_holdout_rows = collect_sorted_rows(
        models.coverage_calibration_model(
            spark, write_partial_coverage_data(tmp_path / "b", later_factor=50)
        )
    )
    assert [row[4] for row in scaled_holdout_rows] == pytest.approx(
        [row[4] for row in rows]
    )


def test_flag_model_outperforms_raw_label_and_base_rate(spark, tmp_path):
    rows = collect_sorted_rows(
        models.reference_flag_model(
            spark, write_partial_coverage_data(tmp_path), output=str(tmp_path / "model")
        )
    )
    assert (tmp_path / "model/regression/metadata").is_dir()
    assert len(rows) == 901 and all(0 <= row[4] <= 1 for row in rows)
    _, _, scraped_flags, reference_flags, probabilities = zip(*rows[:-1])

    def brier_score(predictions) -> float:
        return fmean(
            (prediction - flag) ** 2
            for prediction, flag in zip(predictions, reference_flags)
        )

    assert (
        brier_score(probabilities)
        < min(
            brier_score(scraped_flags),
            brier_score([fmean(reference_flags)] * len(reference_flags)),
        )
        / 2
    )


def test_models_fall_back_to_scraped_values_without_training_data(spark, tmp_path):
    rows = [record(at(CUTOFF_HOUR), 3), record(at(CUTOFF_HOUR + 5), 5000)]
    data_dir = write_tables(
        tmp_path, outage_records=rows, reference_series=[], counties=TWO_COUNTIES
    )
    estimates = collect_sorted_rows(
        models.coverage_calibration_model(spark, data_dir), "customers_estimated"
    )
    assert [estimate for (estimate,) in estimates] == pytest.approx([3, 5000])
    predictions = collect_sorted_rows(
        models.reference_flag_model(spark, data_dir), "outage_flag", "probability"
    )
    assert [round(probability) for _, probability in predictions] == [0, 1]


def test_page_platform_model_classifies_html_without_vendor_names(spark, tmp_path):
    rng = random.Random(5)
    widgets = {
        "kubra": "tile-canvas",
        "arcgis": "layer-list",
        "countyjson": "county-table",
    }
    entries = []
    probes = [
        (-1, "https://blank.example", at(), 200, None, ""),
        (-2, "https://x.example", at(), 200, None, "?"),
    ]
    for i in range(300):
        platform = rng.choice(list(widgets))
        url = f"https://u{i}.example"
        css_classes = [widgets[platform]] * 2 + [rng.choice(list(widgets.values()))]
        html = "".join(
            f'<div class="{name}">Our crews are at work.</div>' for name in css_classes
        )
        entries.append(entry(i, f"U{i}", platform) | {"outage_map_url": url})
        probes.append((i, url, at(CUTOFF_HOUR * (i >= 200)), 200, None, html))
    predictions = collect_sorted_rows(
        models.page_platform_model(
            spark, write_tables(tmp_path, registry=entries, map_pages=probes)
        )
    )
    assert len(predictions) == 101 and all(
        rule_based == "unknown" and predicted in widgets
        for *_, rule_based, predicted in predictions
    )
    assert (
        fmean(
            confirmed == predicted
            for _, confirmed, _, predicted in predictions
            if confirmed
        )
        > 0.95
    )
