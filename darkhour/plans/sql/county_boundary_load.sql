-- uses: county_edges, county_boxes, county_neighbours
WITH ring_sizes AS (
    SELECT fips, ring_no, count(*) AS n_vertices, abs(sum((ax - bx) * (ay + "by" - 2 * min_y))) / 2 AS area
    FROM county_edges JOIN county_boxes USING (fips)
    GROUP BY ALL
), depths AS (
    SELECT v.fips, v.ring_no, count(*) % 2 = 1 AS is_hole
    FROM county_edges v
    JOIN county_edges e ON v.fips = e.fips AND v.ring_no <> e.ring_no
    WHERE v.edge_no = 1 AND (e.ay > v.ay) <> (e."by" > v.ay)
      AND v.ax < e.ax + (e.bx - e.ax) * (v.ay - e.ay) / (e."by" - e.ay)
    GROUP BY ALL
)
SELECT fips, count(*)::INT AS n_rings, (count(*) FILTER (is_hole))::INT AS n_holes,
       sum(n_vertices)::INT AS n_vertices, min_x, min_y, max_x, max_y, sum(if(is_hole, -area, area)) AS area,
       (SELECT count(*) FROM county_neighbours n WHERE n.fips = ring_sizes.fips)::INT AS n_neighbours
FROM ring_sizes
LEFT JOIN depths USING (fips, ring_no)
JOIN county_boxes USING (fips)
GROUP BY fips, min_x, min_y, max_x, max_y
