-- uses: parsed_items, tile_descent, judged_polls, polyline_vertices
SELECT poll_id, quadkey, item_no, utility_id, observed_at, customers_out, latitude, longitude,
       if(json_type(details, '$.title') = 'VARCHAR', details ->> 'title', NULL) AS area_name, raw_id
FROM parsed_items
JOIN tile_descent USING (poll_id, quadkey)
JOIN judged_polls USING (poll_id)
LEFT JOIN (FROM polyline_vertices WHERE geom_key = 'p' AND line_no = 1 AND vertex_no = 1)
    USING (poll_id, quadkey, item_no)
WHERE customers_out IS NOT NULL AND (NOT is_cluster OR length(quadkey) >= max_zoom)
