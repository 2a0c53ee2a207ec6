-- uses: parsed_feed_entries, county_name_lookup
SELECT poll_id, utility_id, count(*) AS n_unresolved, sum(customers_out)::BIGINT AS customers_lost,
       string_agg(DISTINCT county_text, ', ' ORDER BY county_text) AS county_texts
FROM parsed_feed_entries JOIN county_name_lookup USING (utility_id, county_text)
WHERE customers_out > 0 AND fips IS NULL
GROUP BY ALL
