-- uses: snapshot_load
WITH marked AS (
    SELECT utility_id, customers_out, raw_id <> '' AND row_number() OVER outage > 1 AS is_surplus,
           raw_id <> '' AND row_number() OVER outage = 1 AND min(customers_out) OVER outage < customers_out AS conflicts
    FROM snapshot_load
    WINDOW outage AS (
        PARTITION BY collector_id, utility_id, observed_at, raw_id ORDER BY customers_out DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT utility_id, count(*) AS n_records, sum(customers_out)::BIGINT AS customers_out,
       count(*) FILTER (is_surplus) AS n_surplus, sum(if(is_surplus, customers_out, 0))::BIGINT AS customers_surplus,
       count(*) FILTER (conflicts) AS n_conflicts
FROM marked
GROUP BY utility_id
