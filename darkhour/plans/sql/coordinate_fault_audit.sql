-- uses: untagged_records, point_counties
WITH lost AS MATERIALIZED (
    SELECT utility_id, longitude AS x, latitude AS y, customers_out
    FROM untagged_records ANTI JOIN point_counties USING (longitude, latitude)
    WHERE has_point
), repaired AS MATERIALIZED (
    SELECT DISTINCT x, y, unnest([1, 2, 3]) AS attempt,
           unnest([y, -x, degrees(x / 6378137)]) AS longitude,
           unnest([x, y, degrees(2 * atan(exp(y / 6378137))) - 90]) AS latitude
    FROM lost
), explained AS (
    WITH outage_records AS (SELECT *, '2000-01-01T00:00:00Z' AS observed_at, '' AS area_name FROM repaired)
    SELECT x, y, ['swapped', 'sign_lost', 'projected'][min(attempt)] AS cause
    FROM repaired JOIN (${point_counties}) USING (longitude, latitude)
    GROUP BY x, y
)
SELECT utility_id, coalesce(cause, if(x = 0 AND y = 0, 'zeroed', 'unexplained')) AS fault,
       count(DISTINCT (x, y)) AS n_points, count(*) AS n_records, sum(customers_out)::BIGINT AS customers_out
FROM lost LEFT JOIN explained USING (x, y)
GROUP BY ALL
