-- The newest probe of each URL with its lower-cased text, its links and its platform.
SELECT url, http_status, error_kind, lower(body) AS text,
       regexp_extract_all(body, '[hH][tT][tT][pP][sS]?://[^\s\x0b\x85\pZ"''<>()]+') AS links,
       CASE WHEN contains(text, 'kubra') OR contains(text, 'stormcenter') THEN 'kubra'
            WHEN regexp_matches(text, 'arcgis|/featureserver|/mapserver') THEN 'arcgis' ELSE 'unknown' END AS platform
FROM (
    SELECT *, coalesce(if(http_status < 400, html, NULL), '') AS body
    FROM map_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY probed_at DESC, probe_id DESC) = 1
)
