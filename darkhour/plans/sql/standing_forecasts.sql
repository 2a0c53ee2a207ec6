SELECT repeat('0', 5 - length(f.fips)) || f.fips AS fips, timezone('UTC', f.time_block) AS time_block,
       lead_hours, forecast_flag, probability
FROM forecasts f
WHERE f.fips IS NOT NULL AND epoch_us(f.time_block) % 3600000000 = 0
  AND lead_hours BETWEEN 1 AND 48 AND forecast_flag IN (0, 1)
QUALIFY row_number() OVER (
    PARTITION BY repeat('0', 5 - length(f.fips)) || f.fips, f.time_block, lead_hours ORDER BY forecast_id DESC
) = 1
