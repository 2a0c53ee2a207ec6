-- uses: cadence_gaps, placed_rows, reference_series_load
WITH watched AS (
    SELECT *
    FROM (SELECT DISTINCT collector_id, fips FROM placed_rows) JOIN reference_series_load USING (fips)
    WHERE outage_flag = 1
)
SELECT g.collector_id, gap_start, gap_end, count(fips) AS n_lost_hours, count(DISTINCT fips) AS n_counties,
       coalesce(sum(customers_out), 0) AS customer_hours
FROM cadence_gaps g
LEFT JOIN watched w
    ON g.collector_id = w.collector_id AND time_block >= gap_start AND time_block + INTERVAL 1 HOUR <= gap_end
GROUP BY ALL
