-- uses: county_hour_labels, placed_rows, listed_passes
WITH hours AS (
    SELECT fips, unnest(generate_series(min(time_block), max(time_block), INTERVAL 1 HOUR)) AS time_block
    FROM county_hour_labels
    GROUP BY fips
), watched AS (
    SELECT DISTINCT fips, date_trunc('hour', pass_at) AS time_block, 0 AS zero
    FROM (SELECT DISTINCT collector_id, fips FROM placed_rows) JOIN listed_passes USING (collector_id)
)
SELECT fips, time_block, coalesce(l.customers_out, zero) AS customers_out, coalesce(l.outage_flag, zero) AS outage_flag,
       CASE WHEN l.outage_flag IS NOT NULL THEN 'reported'
            WHEN zero = 0 THEN 'quiet' ELSE 'unobserved' END AS hour_state
FROM hours
LEFT JOIN county_hour_labels l USING (fips, time_block)
LEFT JOIN watched USING (fips, time_block)
