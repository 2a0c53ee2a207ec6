-- uses: page_classify
WITH entries AS (SELECT *, coalesce(nullif(outage_map_url, ''), nullif(config.feed_url, '')) AS address FROM registry)
SELECT row_number() OVER (ORDER BY coalesce(priority_rank, 9999), entry_id) AS work_order, priority_rank,
       coalesce(utility_id, '?') AS utility_id, coalesce(utility_name, '') AS utility_name,
       coalesce(list_aggregate(states, 'string_agg', ','), '') AS states,
       coalesce(floor(customers_served / 1000), 0)::BIGINT AS customers_k, coalesce(address, '') AS url,
       if(address IS NULL, '', coalesce(p.http_status::VARCHAR, 'ERR')) AS http_status,
       coalesce(p.http_status < 400, false) AS url_alive, coalesce(p.platform, 'unknown') AS platform_guess,
       coalesce(confidence, 'low') AS confidence,
       coalesce(array_to_string(string_split(candidate_urls, ' | ')[:3], ' | '), '') AS candidate_urls,
       CASE WHEN address IS NULL THEN 'no URL in starter list'
            WHEN p.http_status IS NULL THEN 'could not reach: ' || coalesce(error_kind, 'unknown')
            WHEN NOT url_alive THEN 'URL returned ' || p.http_status || ' - find current URL'
            WHEN p.platform = 'unknown' THEN 'platform not identifiable from HTML - DevTools needed'
            ELSE p.platform || ' detected - confirm endpoints in DevTools' END AS note
FROM entries LEFT JOIN page_classify p ON p.url = address
