-- uses: placed_collection
SELECT fips, time_block, sum(peak)::BIGINT AS customers_out, (sum(peak) >= 100)::INT AS outage_flag,
       sum(n)::BIGINT AS n_records
FROM (
    SELECT fips, time_block, utility_id, max(customers_out) AS peak, count(*) AS n FROM placed_collection GROUP BY ALL
)
GROUP BY ALL
