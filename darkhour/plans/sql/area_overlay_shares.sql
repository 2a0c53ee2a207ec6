-- For rings that don't cross. An edge is an eastern border (+1) if an odd number of its shape's edges lie west of it.
-- The area common to two shapes is minus half the sum, over all pairs of their edges, of the signs times the area
-- between the two edges.
-- uses: parsed_features, county_edges
WITH areas AS MATERIALIZED (
    SELECT poll_id, page_offset, feature_no, utility_id, observed_at, customers_out,
           'area ' || row_number() OVER () AS shape, TRY_CAST(feature -> '$.geometry.rings' AS DOUBLE[][][]) AS rings
    FROM parsed_features
    WHERE customers_out IS NOT NULL AND len(rings) > 0
), edges AS MATERIALIZED (
    SELECT *, least(ay, "by") AS low, greatest(ay, "by") AS high, (bx - ax) / ("by" - ay) AS slope,
           min(least(ax, bx)) OVER (PARTITION BY shape) AS west, max(greatest(ax, bx)) OVER (PARTITION BY shape) AS east
    FROM (
        SELECT fips AS shape, ax, ay, bx, "by" FROM county_edges
        UNION ALL
        SELECT shape, a[1], a[2], b[1], b[2]
        FROM (
            SELECT shape, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
            FROM (SELECT shape, unnest(rings) AS ring FROM areas)
        )
    )
    WHERE ay <> "by"
), sided AS MATERIALIZED (
    SELECT e.*, count(*) FILTER (o.ax + o.slope * (y - o.ay) < e.ax + e.slope * (y - e.ay)) % 2 * 2 - 1 AS side
    FROM (SELECT *, (low + high) / 2 AS y FROM edges) e JOIN edges o ON o.shape = e.shape AND o.low <= y AND y < o.high
    GROUP BY ALL
), pairs AS (
    SELECT a.shape, c.shape AS fips, a.side * c.side AS sides,
           greatest(a.low, c.low) AS y0, least(a.high, c.high) AS y1,
           a.ax - c.ax + a.slope * (y0 - a.ay) - c.slope * (y0 - c.ay) AS d0,
           a.ax - c.ax + a.slope * (y1 - a.ay) - c.slope * (y1 - c.ay) AS d1
    FROM (FROM sided WHERE shape LIKE 'area %') a JOIN (FROM sided WHERE shape NOT LIKE 'area %') c
        ON a.low < c.high AND c.low < a.high AND a.west < c.east AND c.west < a.east
), common AS (
    SELECT shape, fips, -sum(sides * (y1 - y0) * if(d0 * d1 < 0, (d0 ** 2 + d1 ** 2) / abs(d0 - d1), abs(d0 + d1))) / 4
               AS part
    FROM pairs GROUP BY ALL
)
SELECT poll_id, page_offset, feature_no, fips, utility_id, observed_at, part / whole AS share,
       customers_out * share AS customers_allotted
FROM common JOIN areas USING (shape)
JOIN (SELECT shape, sum(side * (high - low) * ((ax - west) + (bx - west))) / 2 AS whole FROM sided GROUP BY ALL)
    USING (shape)
WHERE whole > 1e-15 AND share > 0.000001
