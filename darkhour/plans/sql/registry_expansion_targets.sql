-- uses: current_entries, county_hour_labels, reference_series_load
WITH unseen AS (
    SELECT state_postal, sum(r.customers_out - if(l.customers_out > 0, l.customers_out, 0)) AS hours
    FROM reference_series_load r
    LEFT JOIN county_hour_labels l USING (fips, time_block)
    JOIN counties USING (fips)
    WHERE r.customers_out > if(l.customers_out > 0, l.customers_out, 0)
      AND time_block >= (SELECT min(time_block) FROM county_hour_labels)
      AND time_block <= (SELECT max(time_block) FROM county_hour_labels)
    GROUP BY state_postal
), waiting AS (
    SELECT utility_id, customers_served,
           list_distinct([upper(regexp_replace(code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) FOR code IN states]) AS codes
    FROM current_entries
    WHERE enabled IS NOT TRUE AND customers_served > 0
), shared AS (
    SELECT utility_id, hours * served / sum(served) OVER (PARTITION BY state_postal) AS share
    FROM (SELECT utility_id, customers_served / len(codes) AS served, unnest(codes) AS state_postal FROM waiting)
    JOIN unseen USING (state_postal)
)
SELECT utility_id, round(sum(share), 3) AS expected_customer_hours,
       row_number() OVER (ORDER BY expected_customer_hours DESC, utility_id) AS target_rank
FROM shared
GROUP BY utility_id
