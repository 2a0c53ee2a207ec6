-- uses: judged_polls, tile_flatten, feature_flatten, county_feed_flatten
SELECT collector_id, pass_at, p.utility_id, p.observed_at, customers_out, latitude, longitude, area_name,
       platform AS source_platform, raw_id
FROM (FROM tile_flatten UNION ALL BY NAME FROM feature_flatten UNION ALL BY NAME FROM county_feed_flatten)
JOIN judged_polls p USING (poll_id)
