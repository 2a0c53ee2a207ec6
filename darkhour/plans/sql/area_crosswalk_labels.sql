-- uses: placed_rows, untagged_records
WITH areas AS (
    SELECT DISTINCT utility_id, lower(regexp_replace(area_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS area_key,
           repeat('0', 5 - length(fips)) || fips AS fips
    FROM area_crosswalk
    WHERE fips IS NOT NULL AND area_key <> ''
), all_rows AS (
    SELECT fips, time_block, utility_id, customers_out, 0 AS added FROM placed_rows
    UNION ALL
    SELECT fips, date_trunc('hour', observed_at), r.utility_id, customers_out, 1
    FROM untagged_records r
    JOIN areas a ON r.utility_id = a.utility_id
                AND lower(regexp_replace(area_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) = area_key
    WHERE NOT has_point
)
SELECT fips, time_block, sum(peak)::BIGINT AS customers_out, (sum(peak) >= 100)::INT AS outage_flag,
       sum(added)::BIGINT AS n_crosswalk_records
FROM (SELECT fips, time_block, utility_id, max(customers_out) AS peak, sum(added) AS added FROM all_rows GROUP BY ALL)
GROUP BY ALL
