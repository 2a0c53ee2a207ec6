-- uses: placed_collection, stream_payloads_to_labels, judged_polls
WITH hours AS (
    SELECT fips, unnest(generate_series(min(time_block), max(time_block), INTERVAL 1 HOUR)) AS time_block
    FROM placed_collection
    GROUP BY fips
), answers AS (
    SELECT fips, date_trunc('hour', observed_at) AS time_block,
           count(DISTINCT utility_id) FILTER (outcome = 'ok') AS answered,
           count(DISTINCT utility_id) - answered AS failed, if(failed = 0, 0, NULL) AS zero
    FROM (SELECT DISTINCT fips, utility_id FROM placed_collection) JOIN judged_polls USING (utility_id)
    WHERE outcome <> 'skipped'
    GROUP BY fips, time_block
)
SELECT fips, time_block, coalesce(l.customers_out, zero) AS customers_out, coalesce(l.outage_flag, zero) AS outage_flag,
       CASE WHEN l.outage_flag IS NOT NULL THEN 'reported'
            WHEN zero = 0 THEN 'quiet' ELSE 'unobserved' END AS hour_state,
       coalesce(answered, 0) AS n_answered, coalesce(failed, 0) AS n_failed
FROM hours
LEFT JOIN stream_payloads_to_labels l USING (fips, time_block)
LEFT JOIN answers USING (fips, time_block)
