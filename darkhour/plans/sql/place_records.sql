-- uses: placed_rows
SELECT fips, placed_by, utility_id, observed_at, customers_out, latitude, longitude, raw_id, collector_id
FROM placed_rows
