-- uses: county_hour_labels, padded_series
SELECT fips, time_block, customers_out AS customers_scraped, value AS customers_reference,
       if(value >= 100, if(outage_flag = 1, 'both', 'missed'), if(outage_flag = 1, 'false', 'neither')) AS verdict
FROM county_hour_labels JOIN padded_series USING (fips, time_block)
