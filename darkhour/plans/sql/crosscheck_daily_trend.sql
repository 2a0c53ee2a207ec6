-- uses: crosscheck_pairs
WITH seen_from AS (
    SELECT *, fips[:2] AS state_fp, (verdict IN ('both', 'neither'))::INT AS agrees, unnest(range(7))::INT AS age
    FROM crosscheck_pairs
)
SELECT state_fp, time_block::DATE + age AS dt, count(*) FILTER (age = 0) AS n_pairs,
       sum(customers_scraped) FILTER (age = 0) / nullif(sum(customers_reference) FILTER (age = 0), 0) AS coverage_ratio,
       avg(agrees) FILTER (age = 0) AS flag_agreement,
       sum(customers_scraped) / nullif(sum(customers_reference), 0) AS coverage_ratio_7d,
       avg(agrees) AS flag_agreement_7d
FROM seen_from
GROUP BY ALL
HAVING n_pairs > 0
