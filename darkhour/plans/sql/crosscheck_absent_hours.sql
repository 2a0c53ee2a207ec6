-- uses: county_hour_labels, reference_series_load
WITH in_period AS (
    SELECT * FROM reference_series_load
    WHERE time_block >= (SELECT min(time_block) FROM county_hour_labels)
      AND time_block <= (SELECT max(time_block) FROM county_hour_labels)
)
SELECT fips, count(l.outage_flag + r.outage_flag) AS n_both,
       count(l.outage_flag) - n_both AS n_only_scraped, count(r.outage_flag) - n_both AS n_only_reference,
       count(*) FILTER (l.outage_flag IS NULL AND r.outage_flag = 1) AS n_missed_absent,
       count(*) FILTER (r.outage_flag IS NULL AND l.outage_flag = 1) AS n_false_absent,
       coalesce(sum(l.customers_out), 0) / nullif(sum(r.customers_out), 0) AS full_coverage_ratio
FROM county_hour_labels l FULL JOIN in_period r USING (fips, time_block)
GROUP BY fips
