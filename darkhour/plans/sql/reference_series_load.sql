-- uses: padded_series
SELECT fips, time_block, max(value) AS customers_out, (max(value) >= 100)::INT AS outage_flag,
       count(*) AS n_source_rows, count(DISTINCT value) > 1 AS conflicting
FROM padded_series
WHERE fips IS NOT NULL AND time_block = date_trunc('hour', time_block) AND value >= 0
GROUP BY ALL
