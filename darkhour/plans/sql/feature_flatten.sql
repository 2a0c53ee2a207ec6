-- uses: parsed_features
SELECT poll_id, page_offset, feature_no, utility_id, observed_at, customers_out,
       TRY_CAST((feature -> '$.geometry.y')::VARCHAR AS DOUBLE) AS latitude,
       TRY_CAST((feature -> '$.geometry.x')::VARCHAR AS DOUBLE) AS longitude,
       json_extract_string(feature, '$.attributes."' || nullif(area_field, '') || '"') AS area_name,
       if(json_exists(feature, '$.attributes."' || id_field || '"'),
          json_extract_string(feature, '$.attributes."' || id_field || '"'), '') AS raw_id
FROM parsed_features
WHERE customers_out IS NOT NULL
