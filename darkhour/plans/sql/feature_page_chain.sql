-- uses: visited_pages
WITH unreached AS (
    SELECT poll_id, count(DISTINCT page_offset) AS n
    FROM feature_pages ANTI JOIN visited_pages USING (poll_id, page_offset)
    GROUP BY poll_id
)
SELECT poll_id, count(v.n_features) AS n_pages, coalesce(sum(v.n_features), 0)::BIGINT AS n_features,
       max(page_offset) FILTER (v.n_features IS NULL) AS bad_offset,
       sum(if(advances AND v.n_features < 2000, 2000 - v.n_features, 0))::BIGINT AS n_skipped,
       coalesce(max(n), 0) AS n_unreached, bad_offset IS NULL AND n_skipped = 0 AS is_complete
FROM visited_pages v LEFT JOIN unreached USING (poll_id)
GROUP BY poll_id
