-- The pages that each feature-layer poll asks for, walked one after the other.
-- uses: registry_effective_config
WITH RECURSIVE landed AS MATERIALIZED (
    SELECT poll_id, page_offset, if(http_status < 400 AND json_valid(payload), payload, NULL)::JSON AS body,
           CASE WHEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.features'), 'ARRAY') = 'ARRAY'
                THEN coalesce(json_array_length(body, '$.features'), 0)::BIGINT END AS n_features,
           n_features > 0 AND (body -> '$.exceededTransferLimit')::VARCHAR = 'true' AS advances
    FROM feature_pages
    QUALIFY row_number() OVER (PARTITION BY poll_id, page_offset ORDER BY response_id DESC) = 1
), walk(poll_id, page_offset) AS (
    SELECT poll_id, 0::BIGINT FROM polls JOIN registry_effective_config USING (utility_id) WHERE platform = 'arcgis'
    UNION ALL
    SELECT poll_id, page_offset + 2000 FROM walk JOIN landed USING (poll_id, page_offset) WHERE advances
)
SELECT * FROM walk LEFT JOIN landed USING (poll_id, page_offset)
