-- One utility is picked per step, and the targets that it sees are left out of the next.
-- uses: utility_hour_peak, reference_series_load
WITH RECURSIVE targets AS (SELECT fips, time_block FROM reference_series_load WHERE outage_flag = 1),
seen AS (SELECT utility_id, fips, time_block FROM utility_hour_peak NATURAL JOIN targets WHERE customers_out > 0),
uncovered AS (
    SELECT 1::BIGINT AS pick_order, * FROM seen
    UNION ALL
    SELECT pick_order + 1, utility_id, fips, time_block
    FROM (
        SELECT *, utility_id = first(utility_id) OVER (ORDER BY gain DESC, utility_id) AS is_pick
        FROM (SELECT *, count(*) OVER (PARTITION BY utility_id) AS gain FROM uncovered)
    )
    QUALIFY NOT bool_or(is_pick) OVER (PARTITION BY fips, time_block)
), picks AS (
    SELECT utility_id, pick_order, count(*) AS n_gained FROM uncovered GROUP BY utility_id, pick_order
    QUALIFY row_number() OVER (PARTITION BY pick_order ORDER BY n_gained DESC, utility_id) = 1
)
SELECT utility_id, pick_order, n_seen, n_gained, (sum(n_gained) OVER (ORDER BY pick_order))::BIGINT AS n_covered,
       n_covered / (SELECT count(*) FROM targets) AS covered_share
FROM picks JOIN (SELECT utility_id, count(*) AS n_seen FROM seen GROUP BY ALL) USING (utility_id)
