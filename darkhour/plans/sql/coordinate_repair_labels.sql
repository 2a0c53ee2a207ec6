-- uses: placed_rows, untagged_records, point_counties
WITH strays AS MATERIALIZED (
    SELECT utility_id, date_trunc('hour', observed_at) AS time_block, customers_out, longitude AS x, latitude AS y
    FROM untagged_records ANTI JOIN point_counties USING (longitude, latitude)
    WHERE isfinite(longitude) AND isfinite(latitude)
), attempts AS MATERIALIZED (
    SELECT x, y, 1 AS attempt, y AS longitude, x AS latitude FROM strays
    UNION SELECT x, y, 2, -x, y FROM strays WHERE x > 0
    UNION SELECT x, y, 3, degrees(x / 6378137), degrees(2 * atan(exp(y / 6378137))) - 90
          FROM strays WHERE abs(x) > 180 OR abs(y) > 90
), repairs AS (
    WITH outage_records AS (SELECT *, '2000-01-01T00:00:00Z' AS observed_at, '' AS area_name FROM attempts)
    SELECT x, y, fips
    FROM attempts JOIN (${point_counties}) USING (longitude, latitude)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY x, y)
), all_rows AS (
    SELECT fips, time_block, utility_id, customers_out, 0 AS added FROM placed_rows
    UNION ALL
    SELECT fips, time_block, utility_id, customers_out, 1 FROM strays JOIN repairs USING (x, y)
)
SELECT fips, time_block, sum(peak)::BIGINT AS customers_out, (sum(peak) >= 100)::INT AS outage_flag,
       sum(added)::BIGINT AS n_repaired
FROM (SELECT fips, time_block, utility_id, max(customers_out) AS peak, sum(added) AS added FROM all_rows GROUP BY ALL)
GROUP BY ALL
