-- uses: parsed_feed_entries, county_name_lookup
SELECT poll_id, entry_no, utility_id, observed_at, customers_out, 'FIPS:' || fips AS area_name, county_text AS raw_id
FROM parsed_feed_entries JOIN county_name_lookup USING (utility_id, county_text)
WHERE customers_out > 0 AND fips IS NOT NULL
