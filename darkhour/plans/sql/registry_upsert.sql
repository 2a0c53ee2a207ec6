-- uses: edited_registry
SELECT entry_id AS entry_order, origin, source_id, utility_id, utility_name, platform, customers_served, enabled,
       config.max_zoom, config.state_code
FROM edited_registry
