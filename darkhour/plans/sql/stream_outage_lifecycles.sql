-- uses: outage_lifecycles
SELECT utility_id, raw_id, first_seen, last_seen, peak_customers,
       last_seen + INTERVAL 6 HOUR >= max(last_seen) OVER () AS is_open
FROM outage_lifecycles
