-- uses: standing_forecasts, county_hour_labels, county_hour_dense, crosscheck_pairs, crosscheck_by_county
WITH members AS (
    SELECT fips, well_covered, unnest([fips[:2], 'ALL']) AS state_fp
    FROM (SELECT DISTINCT fips FROM county_hour_labels) LEFT JOIN crosscheck_by_county USING (fips)
), agreement AS (
    SELECT state_fp, sum(customers_scraped) / nullif(sum(customers_reference), 0) AS coverage_ratio,
           avg((verdict IN ('both', 'neither'))::INT) AS flag_agreement
    FROM members JOIN crosscheck_pairs USING (fips)
    GROUP BY state_fp
), cases AS (
    SELECT state_fp, forecast_flag AS forecast, d.outage_flag AS observed, p.outage_flag AS persistence,
           well_covered AND persistence IS NOT NULL AS is_trusted
    FROM members m
    JOIN standing_forecasts f ON f.fips = m.fips
    JOIN county_hour_dense d ON d.fips = f.fips AND d.time_block = f.time_block AND d.outage_flag IS NOT NULL
    LEFT JOIN county_hour_dense p ON p.fips = f.fips AND p.time_block = f.time_block - to_hours(lead_hours)
), skill AS (
    SELECT state_fp, count(*) AS n_cases, count(*) FILTER (is_trusted) AS n_trusted,
           avg(forecast * observed) FILTER (forecast + observed > 0) AS success_index,
           avg(forecast * observed) FILTER (is_trusted AND forecast + observed > 0) AS trusted_success_index,
           avg(persistence * observed) FILTER (is_trusted AND persistence + observed > 0) AS persistence_success_index
    FROM cases
    GROUP BY state_fp
)
SELECT state_fp, count(*) AS n_counties, count(*) FILTER (well_covered) AS n_well_covered, coverage_ratio,
       flag_agreement, coalesce(n_cases, 0) AS n_cases, success_index, coalesce(n_trusted, 0) AS n_trusted,
       trusted_success_index, persistence_success_index
FROM members LEFT JOIN agreement USING (state_fp) LEFT JOIN skill USING (state_fp)
GROUP BY ALL
