-- uses: standing_forecasts, county_outage_episodes
WITH issues AS (
    SELECT fips, first_hour, time_block - to_hours(lead_hours) AS issued_at, max(forecast_flag) = 1 AS warns
    FROM county_outage_episodes JOIN standing_forecasts USING (fips)
    WHERE time_block BETWEEN first_hour AND last_hour AND issued_at < first_hour
    GROUP BY ALL
)
SELECT fips, first_hour, n_hours, peak_customers, count(issued_at) AS n_issues, count(*) FILTER (warns) AS n_warnings,
       date_diff('hour', min(issued_at) FILTER (warns), first_hour)::INT AS warning_hours,
       CASE WHEN n_issues = 0 THEN 'unforecast' WHEN n_warnings = 0 THEN 'missed'
            WHEN max(issued_at) > max(issued_at) FILTER (warns) THEN 'withdrawn' ELSE 'warned' END AS verdict
FROM county_outage_episodes LEFT JOIN issues USING (fips, first_hour)
GROUP BY fips, first_hour, n_hours, peak_customers
