-- uses: placed_rows
WITH votes AS (
    SELECT utility_id, lower(regexp_replace(area_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS area_key, fips,
           count(DISTINCT (latitude, longitude)) AS n
    FROM placed_rows
    WHERE placed_by = 'point' AND area_key <> ''
    GROUP BY ALL
)
SELECT utility_id, area_key, first(fips ORDER BY n DESC, fips) AS fips, sum(n)::BIGINT AS n_votes,
       count(*) AS n_counties, max(n) / sum(n) AS vote_share
FROM votes
GROUP BY ALL
