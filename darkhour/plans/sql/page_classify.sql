-- uses: latest_pages
SELECT url, http_status, error_kind, platform,
       if(contains(text, 'kubra.io') OR (platform = 'arcgis' AND len(candidates) > 0), 'medium', 'low') AS confidence,
       len(candidates)::INT AS n_candidates, coalesce(array_to_string(candidates, ' | '), '') AS candidate_urls
FROM (
    SELECT *, list_sort(list_distinct([
        link FOR link IN links
        IF regexp_matches(lower(link), if(platform = 'kubra', 'kubra', '/featureserver|/mapserver'))
    ])) AS candidates
    FROM latest_pages
)
