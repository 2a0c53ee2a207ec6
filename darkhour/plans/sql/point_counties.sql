-- Each distinct point of the records with every county that strictly contains it.
-- uses: untagged_records, county_edges, county_boxes
WITH candidates AS MATERIALIZED (
    SELECT x, y, fips
    FROM (SELECT DISTINCT longitude AS x, latitude AS y FROM untagged_records WHERE has_point)
    JOIN county_boxes ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
)
SELECT x AS longitude, y AS latitude, fips
FROM candidates
JOIN county_edges USING (fips)
WHERE y BETWEEN least(ay, "by") AND greatest(ay, "by")
GROUP BY x, y, fips
HAVING count_if((ay > y) <> ("by" > y) AND x < ax + (bx - ax) * (y - ay) / ("by" - ay)) % 2 = 1
   AND NOT bool_or((bx - ax) * (y - ay) = ("by" - ay) * (x - ax) AND x BETWEEN least(ax, bx) AND greatest(ax, bx))
