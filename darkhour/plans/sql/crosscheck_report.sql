-- uses: crosscheck_pairs
WITH ranked AS (
    SELECT rank() OVER (ORDER BY customers_scraped) + count(*) OVER (ORDER BY customers_scraped) AS a,
           rank() OVER (ORDER BY customers_reference) + count(*) OVER (ORDER BY customers_reference) AS b
    FROM crosscheck_pairs
    WHERE customers_reference IS NOT NULL
)
SELECT count(*) AS n_pairs, count(DISTINCT fips) AS n_counties,
       nullif(corr(customers_scraped, customers_reference), 'NaN') AS pearson,
       (SELECT nullif(corr(a, b), 'NaN') FROM ranked) AS spearman,
       avg(customers_scraped) AS mean_scraped, avg(customers_reference) AS mean_reference,
       sum(customers_scraped) / nullif(sum(customers_reference), 0) AS coverage_ratio,
       avg((verdict IN ('both', 'neither'))::INT) AS flag_agreement,
       count(*) FILTER (verdict = 'missed') AS n_missed, count(*) FILTER (verdict = 'false') AS n_false
FROM crosscheck_pairs
