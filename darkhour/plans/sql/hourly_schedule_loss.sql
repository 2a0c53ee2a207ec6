-- uses: placed_rows, pass_listing, county_hour_labels
WITH first_files AS (
    SELECT collector_id, file_name
    FROM pass_listing
    WHERE file_state IN ('ok', 'empty')
    QUALIFY row_number() OVER (PARTITION BY collector_id, date_trunc('hour', pass_at) ORDER BY pass_at) = 1
), peaks AS (
    SELECT fips, time_block, utility_id, max(customers_out) AS peak
    FROM placed_rows JOIN first_files USING (collector_id, file_name)
    GROUP BY ALL
)
SELECT fips[:2] AS state_fp, count(*) AS n_labels, count(hourly) AS n_labels_hourly,
       sum(outage_flag)::BIGINT AS n_flagged, count(*) FILTER (hourly >= 100) AS n_flagged_hourly,
       coalesce(sum(hourly), 0) / nullif(sum(customers_out), 0) AS customer_share
FROM county_hour_labels
LEFT JOIN (SELECT fips, time_block, sum(peak) AS hourly FROM peaks GROUP BY ALL) USING (fips, time_block)
GROUP BY ALL
