-- Every poll with its settings, its parsed response and its outcome.
-- uses: current_entries, registry_effective_config, feature_page_chain
WITH parsed AS (
    SELECT poll_id, collector_id, timezone('UTC', pass_at) AS pass_at, utility_id,
           timezone('UTC', observed_at) AS observed_at, e.entry_id, enabled, config.tile_url_template, bad_offset,
           c.* EXCLUDE (utility_id, entry_id),
           if(http_status < 400 AND json_valid(payload), payload, NULL)::JSON AS body,
           coalesce(if(json_type(body, '$.directory') = 'VARCHAR', nullif(body ->> '$.directory', ''), NULL),
                    if(json_type(body, '$.data.directory') = 'VARCHAR', nullif(body ->> '$.data.directory', ''), NULL)
           ) AS data_dir,
           if(json_type(body) = 'OBJECT', '$."' || records_key || '"', '$') AS list_path
    FROM polls
    LEFT JOIN current_entries e USING (utility_id)
    LEFT JOIN registry_effective_config c USING (utility_id)
    LEFT JOIN feature_page_chain USING (poll_id)
)
SELECT *,
       CASE WHEN entry_id IS NULL THEN 'unregistered'
            WHEN enabled IS NOT TRUE THEN 'disabled'
            WHEN platform IS NULL THEN 'unknown_platform'
            WHEN platform = 'arcgis' THEN if(bad_offset IS NULL, NULL, 'bad_page')
            WHEN platform = 'countyjson' AND coalesce(state_code, '') = '' THEN 'no_state'
            WHEN body IS NULL THEN 'bad_response'
            WHEN platform = 'kubra' THEN if(data_dir IS NULL, 'no_directory', NULL)
            WHEN json_type(body, list_path) <> 'ARRAY' THEN 'bad_shape' END AS reason,
       CASE WHEN reason IS NULL THEN 'ok' WHEN platform IS NULL THEN 'skipped' ELSE 'failed' END AS outcome
FROM parsed
