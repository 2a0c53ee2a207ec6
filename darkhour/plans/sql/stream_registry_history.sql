-- uses: current_entries
SELECT utility_id, row_number() OVER in_time AS version_no, edit_id, valid_from,
       lead(valid_from) OVER in_time AS valid_to, platform, enabled, customers_served
FROM (
    SELECT utility_id, platform, enabled, customers_served FROM current_entries
    UNION ALL BY NAME
    SELECT DISTINCT utility_id, platform, enabled, customers_served, edit_id,
           timezone('UTC', submitted_at) AS valid_from
    FROM registry_edits
)
WINDOW in_time AS (PARTITION BY utility_id ORDER BY valid_from NULLS FIRST, edit_id)
