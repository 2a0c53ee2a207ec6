-- The last response of each tile, parsed if it can be used.
SELECT poll_id, quadkey, if(http_status < 400 AND json_valid(payload), payload, NULL)::JSON AS body,
       CASE WHEN http_status = 404 THEN 'empty' WHEN body IS NULL THEN 'bad' ELSE 'read' END AS tile_state
FROM tile_payloads
QUALIFY row_number() OVER (PARTITION BY poll_id, quadkey ORDER BY response_id DESC) = 1
