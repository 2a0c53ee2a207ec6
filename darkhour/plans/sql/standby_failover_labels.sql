-- uses: utility_hour_peak, snapshot_load
WITH standby_peaks AS (
    WITH outage_records AS (FROM standby_records)
    SELECT * FROM (${utility_hour_peak})
), visited AS (
    SELECT utility_id, date_trunc('hour', observed_at) AS time_block FROM snapshot_load
), peaks AS (
    SELECT fips, time_block, customers_out AS peak, 0 AS filled FROM utility_hour_peak
    UNION ALL
    SELECT fips, time_block, customers_out, 1 FROM standby_peaks ANTI JOIN visited USING (utility_id, time_block)
)
SELECT fips, time_block, sum(peak)::BIGINT AS customers_out, (sum(peak) >= 100)::INT AS outage_flag,
       sum(filled)::BIGINT AS n_standby_utilities
FROM peaks
GROUP BY ALL
