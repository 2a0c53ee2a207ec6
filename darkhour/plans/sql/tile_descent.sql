-- uses: judged_polls, latest_tiles, tile_items
WITH RECURSIVE clustered AS MATERIALIZED (
    SELECT DISTINCT poll_id, quadkey, true AS opens
    FROM tile_items JOIN judged_polls USING (poll_id)
    WHERE is_cluster AND length(quadkey) < max_zoom
), reached(poll_id, quadkey) AS (
    SELECT poll_id, unnest(string_split(root_quadkeys, ','))
    FROM judged_polls
    WHERE platform = 'kubra' AND outcome = 'ok'
    UNION
    SELECT poll_id, quadkey || unnest(['0', '1', '2', '3']) FROM reached JOIN clustered USING (poll_id, quadkey)
)
SELECT poll_id, quadkey, coalesce(tile_state, 'missing') AS tile_state, coalesce(opens, false) AS expanded,
       replace(replace(tile_url_template, '{quadkey}', quadkey), '{data_dir}', data_dir) AS tile_url
FROM reached
JOIN judged_polls USING (poll_id)
LEFT JOIN latest_tiles USING (poll_id, quadkey)
LEFT JOIN clustered USING (poll_id, quadkey)
