-- uses: untagged_records, point_counties, registry_effective_config
WITH tiled AS (
    SELECT utility_id, root_quadkeys, floor(256 * (longitude + 180) / 360)::INT AS col,
           floor(256 * (0.5 - ln(tan(pi() / 4 + radians(latitude) / 2)) / (2 * pi())))::INT AS line
    FROM untagged_records
    SEMI JOIN point_counties USING (longitude, latitude)
    JOIN registry_effective_config USING (utility_id)
    WHERE platform = 'kubra'
), counted AS (
    SELECT utility_id, root_quadkeys, count(*) AS n_records,
           array_to_string([((col >> b) & 1) + 2 * ((line >> b) & 1) FOR b IN range(7, -1, -1)], '') AS quadkey
    FROM tiled
    GROUP BY utility_id, root_quadkeys, col, line
)
SELECT utility_id, quadkey, n_records,
       list_bool_or([starts_with(quadkey, root) FOR root IN string_split(root_quadkeys, ',')]) AS covered
FROM counted
