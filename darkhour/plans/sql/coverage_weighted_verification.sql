-- uses: standing_forecasts, county_hour_dense, crosscheck_by_county
WITH cases AS (
    SELECT unnest([f.lead_hours, 0]) AS lead_hours, forecast_flag, outage_flag,
           least(greatest(coalesce(coverage_ratio, 0), 0), 1) AS weight
    FROM standing_forecasts f JOIN county_hour_dense USING (fips, time_block)
    LEFT JOIN crosscheck_by_county USING (fips)
    WHERE outage_flag IS NOT NULL
)
SELECT lead_hours, count(*) AS n_cases, count(*) FILTER (weight > 0) AS n_weighted,
       sum(weight * forecast_flag * outage_flag) AS hits, sum(weight * (1 - forecast_flag) * outage_flag) AS misses,
       sum(weight * forecast_flag * (1 - outage_flag)) AS false_alarms,
       sum(weight * (1 - forecast_flag) * (1 - outage_flag)) AS quiet,
       hits / nullif(hits + misses, 0) AS detection_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
       hits / nullif(hits + misses + false_alarms, 0) AS success_index
FROM cases
GROUP BY lead_hours
