-- uses: placed_rows, current_entries
SELECT utility_id, fips, n_records, n_records / sum(n_records) OVER (PARTITION BY utility_id) AS record_share,
       first_seen, last_seen,
       CASE WHEN len(states) > 0 THEN list_contains(
           [upper(regexp_replace(code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) FOR code IN states], state_postal)
       END AS in_registered_state
FROM (
    SELECT utility_id, fips, count(*) AS n_records, min(observed_at) AS first_seen, max(observed_at) AS last_seen
    FROM placed_rows
    GROUP BY ALL
)
LEFT JOIN current_entries USING (utility_id)
LEFT JOIN counties USING (fips)
