-- uses: county_hour_labels, county_hour_summed, reference_series_load
WITH paired AS (
    SELECT definition, l.customers_out AS a, r.customers_out AS b
    FROM (
        SELECT 'peak' AS definition, * FROM county_hour_labels UNION ALL SELECT 'summed', * FROM county_hour_summed
    ) l
    JOIN reference_series_load r USING (fips, time_block)
)
SELECT definition, threshold,
       count(*) FILTER (a >= threshold AND b >= 100) AS n_both,
       count(*) FILTER (a < threshold AND b >= 100) AS n_missed,
       count(*) FILTER (a >= threshold AND b < 100) AS n_false,
       count(*) FILTER (a < threshold AND b < 100) AS n_neither,
       avg(((a >= threshold) = (b >= 100))::INT) AS flag_agreement, sum(a) / nullif(sum(b), 0) AS coverage_ratio
FROM (SELECT definition, unnest([25, 50, 100, 200, 500]) AS threshold FROM (VALUES ('peak'), ('summed')) v(definition))
LEFT JOIN paired USING (definition)
GROUP BY ALL
