-- The features of all chains without a bad page, with their raw JSON and their layer's settings.
-- uses: visited_pages, judged_polls
SELECT *, json_extract_string(feature, '$.attributes."' || customers_field || '"') AS raw,
       CASE WHEN regexp_full_match(raw, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(trunc(TRY_CAST(raw AS DOUBLE)) AS BIGINT) END AS customers_out
FROM (
    SELECT poll_id, page_offset, utility_id, observed_at, customers_field, area_field, id_field, row_filter,
           unnest(generate_series(1, n_features))::INT AS feature_no,
           unnest(json_extract(v.body, '$.features[*]')) AS feature
    FROM visited_pages v JOIN judged_polls USING (poll_id)
    WHERE outcome = 'ok'
)
