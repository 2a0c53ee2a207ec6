SELECT row_number() OVER (ORDER BY customers_k DESC NULLS LAST, utility_name NULLS LAST, line_id) AS priority_rank,
       utility_id, utility_name, platform_guess AS platform, replace(states, ',', '|') AS state_list,
       customers_k * 1000 AS customers_served, false AS enabled, outage_map_url,
       if(platform = 'kubra', 'FILL-ME via DevTools', NULL) AS metadata_url, metadata_url AS tile_url_template,
       if(platform = 'kubra', 1, NULL) AS min_zoom, if(platform = 'kubra', 14, NULL) AS max_zoom,
       if(platform = 'kubra', NULL, 'FILL-ME via DevTools') AS service_url,
       if(platform = 'kubra', NULL, 'CustomersAffected') AS customers_field,
       if(platform = 'kubra', NULL, '1=1') AS row_filter
FROM roster
