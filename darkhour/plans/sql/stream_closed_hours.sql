-- uses: placed_rows
WITH peaks AS (
    SELECT fips, time_block, utility_id,
           max(customers_out) FILTER (timezone('UTC', landed_at) <= time_block + INTERVAL 3 HOUR) AS peak,
           count(*) - count(*) FILTER (timezone('UTC', landed_at) <= time_block + INTERVAL 3 HOUR) AS n_late
    FROM placed_rows LEFT JOIN snapshot_files USING (collector_id, file_name)
    GROUP BY ALL
)
SELECT fips, time_block, sum(peak)::BIGINT AS customers_out, (sum(peak) >= 100)::INT AS outage_flag,
       sum(n_late)::BIGINT AS n_late
FROM peaks
GROUP BY ALL
