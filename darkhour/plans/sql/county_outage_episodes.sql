-- uses: county_hour_labels, reference_series_load
WITH flagged AS (SELECT * FROM county_hour_labels WHERE outage_flag = 1),
starts AS (
    SELECT fips, time_block AS first_hour
    FROM flagged f ANTI JOIN flagged p ON p.fips = f.fips AND p.time_block = f.time_block - INTERVAL 1 HOUR
)
SELECT f.fips, first_hour, max(f.time_block) AS last_hour, count(*) AS n_hours, max(f.customers_out) AS peak_customers,
       sum(f.customers_out)::BIGINT AS customer_hours, count(*) FILTER (r.outage_flag = 1) AS n_confirmed_hours
FROM flagged f
ASOF JOIN starts s ON f.fips = s.fips AND f.time_block >= first_hour
LEFT JOIN reference_series_load r ON r.fips = f.fips AND r.time_block = f.time_block
GROUP BY ALL
