-- uses: placed_rows
SELECT fips, time_block, sum(peak)::BIGINT AS customers_out, (sum(peak) >= 100)::INT AS outage_flag
FROM (
    SELECT fips, time_block, utility_id, max(customers_out) AS peak
    FROM placed_rows
    WHERE observed_at BETWEEN TIMESTAMP '2024-08-28' AND TIMESTAMP '2024-09-01'
    GROUP BY ALL
)
GROUP BY ALL
