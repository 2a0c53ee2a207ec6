-- Every poll is judged as a utility of its own, whose one entry is that which was in force.
-- uses: current_entries
WITH in_force AS MATERIALIZED (
    SELECT p.*, origin, source_id, enabled, platform, config
    FROM polls p LEFT JOIN (
        SELECT *, 'registry' AS origin, entry_id AS source_id FROM current_entries
        UNION ALL BY NAME SELECT *, 'edit' AS origin, edit_id AS source_id FROM registry_edits
    ) v ON v.utility_id = p.utility_id AND coalesce(submitted_at <= pass_at, true)
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY submitted_at DESC NULLS LAST, source_id DESC) = 1
), replayed AS (
    WITH polls AS (
        SELECT poll_id, collector_id, pass_at, poll_id::VARCHAR AS utility_id, observed_at, http_status, payload
        FROM in_force
    ), registry AS (
        SELECT poll_id AS entry_id, poll_id::VARCHAR AS utility_id, enabled, platform, config
        FROM in_force WHERE origin IS NOT NULL
    )
    SELECT poll_id, outcome, reason, count(customers_out) AS n_records, sum(customers_out) AS customers
    FROM (${poll_outcomes}) LEFT JOIN (${collect_pass}) USING (utility_id)
    GROUP BY ALL
)
SELECT poll_id, utility_id, origin, source_id, outcome, reason, n_records,
       coalesce(customers, 0)::BIGINT AS customers_out
FROM in_force JOIN replayed USING (poll_id)
