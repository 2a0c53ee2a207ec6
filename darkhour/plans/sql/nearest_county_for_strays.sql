-- uses: untagged_records, point_counties, county_boxes, county_edges
WITH strays AS (
    SELECT latitude AS y, longitude AS x, count(*) AS n_records
    FROM untagged_records ANTI JOIN point_counties USING (longitude, latitude)
    WHERE isfinite(latitude) AND isfinite(longitude)
    GROUP BY ALL
), nearby AS MATERIALIZED (
    SELECT x, y, fips
    FROM strays JOIN county_boxes ON x BETWEEN min_x - 0.1 AND max_x + 0.1 AND y BETWEEN min_y - 0.1 AND max_y + 0.1
), projected AS (
    SELECT *, bx - ax AS dx, "by" - ay AS dy,
           least(1, greatest(0, ((x - ax) * dx + (y - ay) * dy) / nullif(dx * dx + dy * dy, 0))) AS t
    FROM nearby JOIN county_edges USING (fips)
), nearest AS (
    SELECT x, y, fips, round(sqrt((ax + t * dx - x) ^ 2 + (ay + t * dy - y) ^ 2), 9) AS distance
    FROM projected
    WHERE distance <= 0.05
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY distance, fips) = 1
)
SELECT y AS latitude, x AS longitude, n_records, fips, distance
FROM strays LEFT JOIN nearest USING (x, y)
