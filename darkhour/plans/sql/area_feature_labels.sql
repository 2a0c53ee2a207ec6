-- uses: placed_collection, tile_flatten, feature_flatten, polygon_feature_placement
WITH areas AS (
    SELECT DISTINCT utility_id, lower(regexp_replace(area_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS area_key,
           repeat('0', 5 - length(fips)) || fips AS listed
    FROM area_crosswalk
    WHERE fips IS NOT NULL AND area_key <> ''
), pointless AS (
    SELECT utility_id, date_trunc('hour', observed_at) AS time_block, r.customers_out, fips AS outlined,
           lower(regexp_replace(area_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS area_key
    FROM (FROM tile_flatten UNION ALL BY NAME FROM feature_flatten) r
    LEFT JOIN polygon_feature_placement USING (poll_id, page_offset, feature_no)
    WHERE r.latitude + r.longitude IS NULL AND NOT coalesce(starts_with(area_name, 'FIPS:'), false)
), all_rows AS (
    SELECT *, 'plain' AS way FROM placed_collection
    UNION ALL
    SELECT coalesce(listed, outlined), time_block, utility_id, customers_out, if(listed IS NULL, 'outline', 'crosswalk')
    FROM pointless LEFT JOIN areas USING (utility_id, area_key)
), peaks AS (
    SELECT fips, time_block, utility_id, max(customers_out) AS peak,
           count(*) FILTER (way = 'crosswalk') AS n_crosswalk, count(*) FILTER (way = 'outline') AS n_outline
    FROM all_rows
    WHERE fips IS NOT NULL
    GROUP BY ALL
)
SELECT fips, time_block, sum(peak)::BIGINT AS customers_out, (sum(peak) >= 100)::INT AS outage_flag,
       sum(n_crosswalk)::BIGINT AS n_crosswalk_records, sum(n_outline)::BIGINT AS n_outline_records
FROM peaks
GROUP BY ALL
