-- uses: placed_rows, county_hour_labels
WITH first_peaks AS (
    SELECT fips, time_block, utility_id, max(customers_out) AS peak
    FROM placed_rows JOIN snapshot_files USING (collector_id, file_name)
    WHERE landed_at < TIMESTAMPTZ '2024-09-01 00:30:00+00'
    GROUP BY ALL
)
SELECT *, CASE WHEN previous_customers_out IS NULL THEN 'inserted'
               WHEN previous_customers_out = customers_out THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM county_hour_labels
LEFT JOIN (SELECT fips, time_block, sum(peak)::BIGINT AS previous_customers_out FROM first_peaks GROUP BY ALL)
    USING (fips, time_block)
