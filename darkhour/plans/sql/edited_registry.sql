-- The registry with the pending edits applied, renumbered and with all fields.
SELECT * REPLACE (row_number() OVER (ORDER BY submitted_at NULLS FIRST, source_id) AS entry_id)
FROM (
    SELECT *, 'registry' AS origin, entry_id AS source_id FROM registry ANTI JOIN registry_edits USING (utility_id)
    UNION ALL BY NAME
    SELECT *, 'edit' AS origin, edit_id AS source_id FROM registry_edits
    QUALIFY row_number() OVER (PARTITION BY utility_id ORDER BY submitted_at DESC, edit_id DESC) = 1
)
