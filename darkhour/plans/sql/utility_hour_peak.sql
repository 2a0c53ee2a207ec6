-- uses: placed_rows
SELECT fips, time_block, utility_id, max(customers_out) AS customers_out,
       first(observed_at ORDER BY customers_out DESC, observed_at) AS peak_at, count(*) AS n_records
FROM placed_rows
GROUP BY ALL
