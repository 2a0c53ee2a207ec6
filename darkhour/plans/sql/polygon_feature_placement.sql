-- uses: parsed_features, county_edges, county_boxes
WITH areas AS MATERIALIZED (
    SELECT row_number() OVER () AS area_no, poll_id, page_offset, feature_no, customers_out,
           TRY_CAST(feature -> '$.geometry.rings' AS DOUBLE[][][]) AS rings
    FROM parsed_features
    WHERE customers_out IS NOT NULL AND json_array_length(feature, '$.geometry.rings') > 0
), sides AS (
    SELECT area_no, ring_no, origin, p[1] - origin[1] AS px, p[2] - origin[2] AS py,
           q[1] - origin[1] AS qx, q[2] - origin[2] AS qy, px * qy - qx * py AS wedge
    FROM (
        SELECT area_no, ring_no, ring[1] AS origin, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q
        FROM (SELECT area_no, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM areas)
    )
), centres AS MATERIALIZED (
    SELECT area_no, origin[1] + sum((px + qx) * wedge) / (3 * sum(wedge)) AS x,
           origin[2] + sum((py + qy) * wedge) / (3 * sum(wedge)) AS y
    FROM sides
    GROUP BY area_no, ring_no, origin
    HAVING sum(wedge) <> 0
    QUALIFY row_number() OVER (PARTITION BY area_no ORDER BY abs(sum(wedge)) DESC, ring_no) = 1
), candidates AS MATERIALIZED (
    SELECT area_no, x, y, fips FROM centres JOIN county_boxes ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
), containing AS (
    SELECT area_no, fips
    FROM candidates JOIN county_edges USING (fips)
    WHERE (ay > y) <> ("by" > y) AND x < ax + (bx - ax) * (y - ay) / ("by" - ay)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT poll_id, page_offset, feature_no, customers_out, x AS longitude, y AS latitude, min(fips) AS fips
FROM areas LEFT JOIN centres USING (area_no) LEFT JOIN containing USING (area_no)
GROUP BY ALL
