-- uses: placed_rows
WITH visits AS (
    SELECT fips, time_block, utility_id, collector_id, observed_at, sum(customers_out) AS total
    FROM placed_rows
    GROUP BY ALL
)
SELECT fips, time_block, sum(peak)::BIGINT AS customers_out, (sum(peak) >= 100)::INT AS outage_flag
FROM (SELECT fips, time_block, utility_id, max(total) AS peak FROM visits GROUP BY ALL)
GROUP BY ALL
