-- The reference series as exported, with padded codes and only finite values.
SELECT repeat('0', 5 - length(fips)) || fips AS fips, timezone('UTC', time_block) AS time_block,
       if(isfinite(customers_out), customers_out, NULL) AS value
FROM reference_series
