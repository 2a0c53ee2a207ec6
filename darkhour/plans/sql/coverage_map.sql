-- uses: county_hour_labels
SELECT fips, state_postal, county_name, max(customers_out) AS peak_customers_out,
       first(time_block ORDER BY customers_out DESC, time_block) AS peak_time_block, count(time_block) AS n_hours
FROM counties LEFT JOIN county_hour_labels USING (fips)
GROUP BY ALL
