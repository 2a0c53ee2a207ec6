-- uses: utility_hour_peak
SELECT fips, time_block, sum(customers_out)::BIGINT AS customers_out, (sum(customers_out) >= 100)::INT AS outage_flag
FROM utility_hour_peak
GROUP BY ALL
