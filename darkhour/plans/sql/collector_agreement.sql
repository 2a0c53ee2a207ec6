WITH pooled AS MATERIALIZED (FROM outage_records UNION ALL BY NAME FROM standby_records),
timed AS MATERIALIZED (
    WITH outage_records AS (FROM pooled)
    SELECT *, date_trunc('hour', observed_at) AS time_block FROM (${snapshot_load})
), sides AS (
    SELECT utility_id, time_block, collector_id, count(DISTINCT observed_at) AS n_visits,
           max(total)::BIGINT AS customers,
           coalesce(list(DISTINCT raw_id) FILTER (raw_id <> ''), []) AS ids,
           coalesce(list(DISTINCT peak || ' ' || raw_id) FILTER (raw_id <> ''), []) AS peaks
    FROM (
        SELECT *, sum(customers_out) OVER (PARTITION BY utility_id, collector_id, observed_at) AS total,
               max(customers_out) OVER (PARTITION BY utility_id, collector_id, time_block, raw_id) AS peak
        FROM timed
    )
    GROUP BY utility_id, time_block, collector_id
)
SELECT utility_id, time_block, a.collector_id AS collector_a, b.collector_id AS collector_b,
       a.n_visits AS n_visits_a, b.n_visits AS n_visits_b, a.customers AS customers_a, b.customers AS customers_b,
       len(list_intersect(a.ids, b.ids)) AS n_shared, len(a.ids) - n_shared AS n_only_a,
       len(b.ids) - n_shared AS n_only_b, n_shared - len(list_intersect(a.peaks, b.peaks)) AS n_conflicts,
       n_shared / nullif(n_shared + n_only_a + n_only_b, 0) AS overlap
FROM (FROM sides QUALIFY collector_id = min(collector_id) OVER (PARTITION BY utility_id, time_block)) a
JOIN sides b USING (utility_id, time_block)
WHERE b.collector_id > a.collector_id
