-- uses: snapshot_load, placed_rows, county_hour_labels, coverage_map, crosscheck_report
SELECT (SELECT count(*) FROM snapshot_load) AS n_loaded,
       (SELECT count(*) FROM placed_rows) AS n_placed,
       (SELECT count(*) FROM county_hour_labels) AS n_labels,
       (SELECT avg(outage_flag) FROM county_hour_labels) AS positive_rate,
       (SELECT count(*) FROM coverage_map WHERE n_hours > 0) AS n_counties_observed,
       (SELECT count(*) FROM coverage_map WHERE n_hours = 0) AS n_counties_gap,
       coverage_ratio, flag_agreement
FROM crosscheck_report
