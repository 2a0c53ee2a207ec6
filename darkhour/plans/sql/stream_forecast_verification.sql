-- uses: standing_forecasts, county_hour_dense
SELECT fips,
       count(*) FILTER (forecast_flag = 1 AND outage_flag = 1) AS n_hits,
       count(*) FILTER (forecast_flag = 0 AND outage_flag = 1) AS n_misses,
       count(*) FILTER (forecast_flag = 1 AND outage_flag = 0) AS n_false_alarms,
       count(*) FILTER (forecast_flag = 0 AND outage_flag = 0) AS n_quiet,
       n_hits / nullif(n_hits + n_misses + n_false_alarms, 0) AS success_index,
       count(*) FILTER (outage_flag IS NULL) AS n_unscored
FROM standing_forecasts LEFT JOIN county_hour_dense USING (fips, time_block)
GROUP BY fips
