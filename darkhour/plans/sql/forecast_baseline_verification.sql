-- uses: county_hour_dense
WITH cases AS (
    SELECT lead_hours, earlier.outage_flag AS forecast, later.outage_flag AS observed
    FROM (SELECT *, unnest([1, 6, 12, 24, 48]) AS lead_hours FROM county_hour_dense) earlier
    JOIN county_hour_dense later
        ON later.fips = earlier.fips AND later.time_block = earlier.time_block + to_hours(lead_hours)
)
SELECT lead_hours,
       count(*) FILTER (forecast = 1 AND observed = 1) AS n_hits,
       count(*) FILTER (forecast = 0 AND observed = 1) AS n_misses,
       count(*) FILTER (forecast = 1 AND observed = 0) AS n_false_alarms,
       count(*) FILTER (forecast = 0 AND observed = 0) AS n_quiet,
       n_hits / nullif(n_hits + n_misses, 0) AS detection_rate,
       n_false_alarms / nullif(n_hits + n_false_alarms, 0) AS false_alarm_ratio,
       n_hits / nullif(n_hits + n_misses + n_false_alarms, 0) AS success_index
FROM (SELECT unnest([1, 6, 12, 24, 48]) AS lead_hours) LEFT JOIN cases USING (lead_hours)
GROUP BY lead_hours
