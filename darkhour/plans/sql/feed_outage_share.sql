-- uses: parsed_feed_entries, county_name_lookup
WITH kept AS (
    SELECT fips, date_trunc('hour', observed_at) AS time_block, customers_out AS affected, customers_served AS served
    FROM parsed_feed_entries JOIN county_name_lookup USING (utility_id, county_text)
    WHERE affected > 0 AND served > 0 AND fips IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fips, time_block, utility_id ORDER BY affected DESC, served DESC) = 1
)
SELECT fips, time_block, count(*) AS n_utilities, sum(affected)::BIGINT AS customers_out,
       sum(served)::BIGINT AS customers_served, sum(affected) / sum(served) AS share_out
FROM kept
GROUP BY ALL
