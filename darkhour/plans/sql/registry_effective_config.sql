-- uses: current_entries
WITH collected AS (SELECT utility_id, entry_id, platform_key AS platform, config FROM current_entries WHERE enabled)
SELECT utility_id, entry_id, platform, coalesce(config.max_zoom, 14) AS max_zoom,
       coalesce(list_aggregate(list_sort(list_distinct(config.root_quadkeys)), 'string_agg', ','), '0,1,2,3')
           AS root_quadkeys
FROM collected WHERE platform = 'kubra'
UNION ALL BY NAME
SELECT utility_id, entry_id, platform, coalesce(config.customers_field, 'CustomersAffected') AS customers_field,
       coalesce(config.id_field, 'OBJECTID') AS id_field, coalesce(config.row_filter, '1=1') AS row_filter,
       config.area_field
FROM collected WHERE platform = 'arcgis'
UNION ALL BY NAME
SELECT utility_id, entry_id, platform, coalesce(config.customers_field, 'Customers Out') AS customers_field,
       coalesce(config.records_key, 'outages') AS records_key,
       coalesce(config.county_field, 'County Name') AS county_field, config.served_field, config.state_code
FROM collected WHERE platform = 'countyjson'
