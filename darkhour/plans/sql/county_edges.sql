-- Every edge of every ring, in the ring's own direction.
SELECT fips, ring_no, edge_no, a.x AS ax, a.y AS ay, b.x AS bx, b.y AS "by"
FROM (
    SELECT fips, ring_no, unnest(range(1, len(ring))) AS edge_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT fips, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM counties)
)
