SELECT platform, platform IN ('kubra', 'arcgis', 'countyjson') AS supported, count(*) AS n_entries,
       count(*) FILTER (enabled) AS n_enabled, count(DISTINCT utility_id) AS n_utilities
FROM (
    SELECT * REPLACE (coalesce(lower(regexp_replace(platform, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') AS platform)
    FROM registry
)
GROUP BY ALL
