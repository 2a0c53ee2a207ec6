-- uses: stamped_files, current_entries
WITH spans AS (
    SELECT *, least(lead(stamp, 1, stamp) OVER (PARTITION BY collector_id ORDER BY stamp), stamp + INTERVAL 90 MINUTE)
               AS ends
    FROM stamped_files
), held AS (
    SELECT collector_id, file_name, dt,
           date_diff('second', greatest(stamp, dt::TIMESTAMP), least(ends, (dt + 1)::TIMESTAMP)) / 60 AS held_minutes
    FROM (SELECT *, unnest([stamp::DATE, stamp::DATE + 1]) AS dt FROM spans)
    WHERE held_minutes > 0
), levels AS (
    SELECT collector_id, file_name, utility_id, sum(customers_out) AS customers
    FROM outage_records WHERE customers_out > 0 GROUP BY ALL
)
SELECT collector_id, utility_id, dt, sum(customers * held_minutes) AS customer_minutes,
       max(customers)::BIGINT AS peak_customers, max(observed) AS observed_minutes,
       customer_minutes / max(customers_served) FILTER (customers_served > 0) AS minutes_per_customer
FROM levels
JOIN (SELECT *, sum(held_minutes) OVER (PARTITION BY collector_id, dt) AS observed FROM held)
    USING (collector_id, file_name)
LEFT JOIN current_entries USING (utility_id)
GROUP BY collector_id, utility_id, dt
