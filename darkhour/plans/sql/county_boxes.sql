-- uses: county_edges
SELECT fips, min(ax) AS min_x, min(ay) AS min_y, max(ax) AS max_x, max(ay) AS max_y
FROM county_edges
GROUP BY fips
