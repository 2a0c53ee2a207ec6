-- uses: county_hour_labels
SELECT scope, if(scope IN ('state_month', 'state'), fips[:2], 'ALL') AS state_fp,
       if(scope IN ('state_month', 'month'), strftime(time_block, '%Y-%m'), 'ALL') AS label_month,
       count(*) AS n_labels, sum(outage_flag)::BIGINT AS n_positive, count(DISTINCT fips) AS n_counties,
       avg(outage_flag) AS positive_rate, avg(outage_flag) / 0.136 AS rate_ratio
FROM (SELECT *, unnest(['state_month', 'state', 'month', 'all']) AS scope FROM county_hour_labels)
GROUP BY ALL
