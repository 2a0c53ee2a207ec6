-- uses: registry_effective_config
WITH requests AS (
    SELECT utility_id, http_status
    FROM polls JOIN registry_effective_config USING (utility_id)
    WHERE platform <> 'arcgis'
    UNION ALL
    SELECT utility_id, r.http_status
    FROM (
        SELECT DISTINCT response_id, poll_id, http_status FROM tile_payloads
        UNION ALL
        SELECT DISTINCT response_id, poll_id, http_status FROM feature_pages
    ) r
    JOIN polls USING (poll_id)
)
SELECT regexp_extract(coalesce(nullif(config.metadata_url, ''), config.service_url, ''), '://([^/?#]*)', 1) AS host,
       count(DISTINCT c.utility_id) AS n_utilities, count(requests.utility_id) AS n_requests,
       count(*) FILTER (http_status IN (429, 500, 502, 503, 504)) AS n_throttled
FROM registry_effective_config c
JOIN registry USING (entry_id)
LEFT JOIN requests ON requests.utility_id = c.utility_id
GROUP BY ALL
