-- uses: crosscheck_pairs
WITH ranked AS (
    SELECT fips, rank() OVER by_a + count(*) OVER by_a AS a, rank() OVER by_b + count(*) OVER by_b AS b
    FROM crosscheck_pairs
    WHERE customers_reference IS NOT NULL
    WINDOW by_a AS (PARTITION BY fips ORDER BY customers_scraped),
           by_b AS (PARTITION BY fips ORDER BY customers_reference)
)
SELECT fips, count(*) AS n_pairs, nullif(corr(customers_scraped, customers_reference), 'NaN') AS pearson, spearman,
       sum(customers_scraped) / nullif(sum(customers_reference), 0) AS coverage_ratio,
       avg((verdict IN ('both', 'neither'))::INT) AS flag_agreement,
       count(*) FILTER (verdict = 'missed') AS n_missed, count(*) FILTER (verdict = 'false') AS n_false,
       coalesce(coverage_ratio BETWEEN 0.8 AND 1.25, false) AS well_covered
FROM crosscheck_pairs
LEFT JOIN (SELECT fips, nullif(corr(a, b), 'NaN') AS spearman FROM ranked GROUP BY fips) USING (fips)
GROUP BY fips, spearman
