-- uses: placed_rows
SELECT fips, block AS time_block, sum(peak)::BIGINT AS customers_out, (sum(peak) >= 100)::INT AS outage_flag
FROM (
    SELECT fips, time_bucket(INTERVAL 15 MINUTE, observed_at) AS block, utility_id, max(customers_out) AS peak
    FROM placed_rows
    GROUP BY ALL
)
GROUP BY ALL
