-- uses: snapshot_load, point_counties
WITH classified AS (
    SELECT utility_id, customers_out, n_counties, repeat('0', 10 - length(area_name)) || area_name[6:] AS code,
           CASE WHEN starts_with(area_name, 'FIPS:') THEN 'tagged'
                WHEN coalesce(isnan(latitude) OR isnan(longitude), true) THEN 'no_geometry'
                WHEN n_counties > 0 THEN 'inside' ELSE 'outside' END AS class
    FROM snapshot_load
    LEFT JOIN (SELECT longitude, latitude, count(*) AS n_counties FROM point_counties GROUP BY ALL)
        USING (longitude, latitude)
)
SELECT utility_id, count(*) AS n_records,
       count(*) FILTER (class = 'tagged') AS n_tagged,
       count(*) FILTER (class = 'no_geometry') AS n_no_geometry,
       count(*) FILTER (class = 'inside') AS n_inside,
       count(*) FILTER (class = 'outside') AS n_outside,
       count(*) FILTER (class = 'tagged' AND code NOT IN (SELECT fips FROM counties)) AS n_unknown_tag,
       count(*) FILTER (class = 'inside' AND n_counties > 1) AS n_multi,
       coalesce(sum(customers_out) FILTER (class IN ('no_geometry', 'outside')), 0)::BIGINT AS customers_unplaced
FROM classified
GROUP BY utility_id
