WITH checked AS (
    SELECT entry_id, utility_id, config,
           coalesce(lower(regexp_replace(platform, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') AS kind,
           upper(regexp_replace(config.state_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS state,
           CASE kind WHEN 'kubra' THEN [config.metadata_url, config.tile_url_template]
                     WHEN 'arcgis' THEN [config.service_url] WHEN 'countyjson' THEN [config.feed_url] END AS required
    FROM registry
    WHERE enabled
), judged AS (
    SELECT entry_id, utility_id, unnest([
        if(utility_id IS NULL, 'no_id', NULL),
        if(entry_id < (SELECT max(entry_id) FROM registry r WHERE r.utility_id = c.utility_id), 'superseded', NULL),
        if(required IS NULL, 'unknown_platform', NULL),
        if(list_bool_or([coalesce(url, '') = '' OR url LIKE 'FILL-ME%' FOR url IN required]), 'no_endpoint', NULL),
        if(kind = 'kubra' AND required[2] <> '' AND required[2] NOT LIKE 'FILL-ME%'
           AND (required[2] NOT LIKE '%{quadkey}%' OR NOT contains(required[2], '{data_dir}')), 'bad_template', NULL),
        if(kind = 'kubra'
           AND list_bool_or([NOT regexp_full_match(coalesce(root, ''), '[0-3]+') FOR root IN config.root_quadkeys]),
           'bad_root', NULL),
        if(kind = 'countyjson' AND NOT EXISTS (
               FROM counties WHERE state_postal = state OR state_fp = repeat('0', 2 - length(state)) || state),
           'bad_state', NULL)
    ]) AS problem
    FROM checked c
)
SELECT entry_id, problem, utility_id FROM judged WHERE problem IS NOT NULL
