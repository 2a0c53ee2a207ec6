-- uses: judged_polls, tile_items, tile_descent, parsed_features, parsed_feed_entries
WITH unparsed AS (
    SELECT poll_id
    FROM (
        SELECT poll_id, customers_out FROM tile_items JOIN tile_descent USING (poll_id, quadkey)
        UNION ALL SELECT poll_id, customers_out FROM parsed_features
        UNION ALL SELECT poll_id, customers_out FROM parsed_feed_entries
    )
    GROUP BY poll_id
    HAVING count(customers_out) = 0
), rated AS (
    SELECT poll_id, collector_id, utility_id, observed_at,
           if(poll_id IN (SELECT poll_id FROM unparsed), 'unparsed', outcome) AS health
    FROM judged_polls
    WHERE outcome <> 'skipped'
), counted AS (
    SELECT *,
           row_number() OVER (PARTITION BY collector_id, utility_id ORDER BY observed_at DESC, poll_id DESC) AS age,
           row_number() OVER (PARTITION BY collector_id, utility_id, health ORDER BY observed_at DESC, poll_id DESC)
               AS age_in_health
    FROM rated
)
SELECT arg_max(poll_id, age) AS first_poll_id, collector_id, utility_id, health, min(observed_at) AS first_at,
       max(observed_at) AS last_at, count(*) AS n_polls, min(age) = 1 AS ongoing
FROM counted
WHERE health <> 'ok'
GROUP BY collector_id, utility_id, health, age - age_in_health
