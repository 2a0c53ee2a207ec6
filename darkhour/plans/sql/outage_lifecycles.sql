-- uses: snapshot_load
WITH sightings AS (
    SELECT utility_id, raw_id, observed_at, max(customers_out) AS customers,
           lag(observed_at) OVER (PARTITION BY utility_id, raw_id ORDER BY observed_at) AS previous_at
    FROM snapshot_load
    WHERE raw_id <> '' AND source_platform <> 'countyjson'
    GROUP BY utility_id, raw_id, observed_at
), numbered AS (
    SELECT *, count(*) FILTER (observed_at > previous_at + INTERVAL 6 HOUR)
                  OVER (PARTITION BY utility_id, raw_id ORDER BY observed_at) AS outage_no
    FROM sightings
)
SELECT utility_id, raw_id, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       (epoch_us(last_seen) - epoch_us(first_seen)) // 1000000 AS duration_seconds, count(*) AS n_sightings,
       max(customers) AS peak_customers, arg_max(customers, observed_at) AS last_customers
FROM numbered
GROUP BY utility_id, raw_id, outage_no
