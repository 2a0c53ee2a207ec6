-- uses: snapshot_load
SELECT utility_id, observed_at, collector_id, count(*) AS n_records, sum(customers_out)::BIGINT AS customers_out,
       observed_at + INTERVAL 90 MINUTE < max(observed_at) OVER () AS silent
FROM snapshot_load
GROUP BY utility_id, observed_at, collector_id
QUALIFY row_number() OVER (PARTITION BY utility_id ORDER BY observed_at DESC, collector_id DESC) = 1
