-- uses: standing_forecasts, county_hour_dense
WITH cases AS (
    SELECT unnest(['state_lead', 'state', 'lead', 'all']) AS scope,
           unnest([fips[:2], fips[:2], 'ALL', 'ALL']) AS state_fp,
           unnest([f.lead_hours, 0, f.lead_hours, 0]) AS lead_hours,
           forecast_flag, outage_flag
    FROM standing_forecasts f JOIN county_hour_dense USING (fips, time_block)
    WHERE outage_flag IS NOT NULL
)
SELECT scope, state_fp, lead_hours,
       count(*) FILTER (forecast_flag = 1 AND outage_flag = 1) AS n_hits,
       count(*) FILTER (forecast_flag = 0 AND outage_flag = 1) AS n_misses,
       count(*) FILTER (forecast_flag = 1 AND outage_flag = 0) AS n_false_alarms,
       count(*) FILTER (forecast_flag = 0 AND outage_flag = 0) AS n_quiet,
       n_hits / nullif(n_hits + n_misses, 0) AS detection_rate,
       n_false_alarms / nullif(n_hits + n_false_alarms, 0) AS false_alarm_ratio,
       n_hits / nullif(n_hits + n_misses + n_false_alarms, 0) AS success_index
FROM cases
GROUP BY scope, state_fp, lead_hours
